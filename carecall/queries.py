"""Ready-to-run reports over a folder of tracker tables.

Every function takes a SparkSession and the folder that holds the tables
(`<root>/<table>.parquet`) and returns a DataFrame. Reports that stand for a
job also write the next versions of the tables the job changes (see
`save_version`). Apart from a few scalars (a median seq, id bases, a logged
row count), nothing is collected to the driver. The dated parameters are the
defaults of the follow-up programme's runs and can be overridden.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import data_value, has_element, is_json_object
from carecall.functions.time import month_start, strict_stamp_day
from carecall.operators import changes as feed
from carecall.operators import cohorts
from carecall.operators.temporal import first_per_month, latest_by_key
from carecall.plans import attribution, follow_up, posted, reporting, working_list
from carecall.plans.context import program_ids
from carecall.sources import documents as docs
from carecall.session import shared_folder
from carecall.sources.runs import Run, with_paths
from carecall.sources.tables import EVENT_NAMES, SCHEMAS, TrackerTables, read_tracker_tables, with_payload
from carecall.streaming import feed_jobs

_log = logging.getLogger(__name__)

SNAPSHOT_AS_OF = dt.datetime(2024, 9, 30, 23, 0, 0)
FEED_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
YEAR_END_AS_OF = dt.datetime(2024, 12, 31, 23, 0, 0)
CALL_DAY = dt.date(2025, 1, 1)
SCHEDULE_CUTOFF = dt.date(2024, 7, 1)


def _tables(spark: SparkSession, root: str) -> TrackerTables:
    return read_tracker_tables(spark, root)


def save_version(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """Write and record the one table that a run of a job changes, and read it back."""
    with Run(spark, job) as run:
        return run.save(df, table)


def _typed(tables: TrackerTables) -> DataFrame:
    return with_payload(tables.events)


# ---------------------------------------------------------------- loading and validation

def load_tracker_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with the payload typed as a map; events whose payload is not a JSON object are left out."""
    objects = _tables(spark, root).events.where(is_json_object(F.col("data")))
    typed = with_payload(objects).select(*[c for c in EVENT_NAMES if c != "data"], F.col("payload").alias("data"),
                                         F.size("payload").alias("n_elements"))
    save_version(spark, invalid_payload_events(spark, root), "load_tracker_events", "quarantine")
    return save_version(spark, typed, "load_tracker_events", "tracker_events")


def invalid_payload_events(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the event load: payload NULL (`null`) or not a JSON object (`malformed`)."""
    bad = _tables(spark, root).events.where(~is_json_object(F.col("data")))
    return bad.select("event_id", "stage_id",
                        F.when(F.col("data").isNull(), F.lit("null")).otherwise(F.lit("malformed")).alias("reason"))


def unresolved_event_refs(spark: SparkSession, root: str) -> DataFrame:
    """Event rows (snapshot and feed) whose enrollment or stage does not exist."""
    t = _tables(spark, root)
    snap = t.events.select(F.lit("snapshot").alias("source"), "event_id", F.lit(None).cast("bigint").alias("seq"),
                           "enrollment_id", "stage_id")
    fed = feed.clean_change_feed(t.changes).select(F.lit("feed").alias("source"), "event_id", "seq",
                                                   "enrollment_id", "stage_id")
    rows = snap.unionByName(fed)
    known_enr = t.enrollments.select("enrollment_id", F.lit(True).alias("_enr"))
    known_stage = t.stages.select("stage_id", F.lit(True).alias("_stage"))
    joined = rows.join(known_enr, "enrollment_id", "left").join(F.broadcast(known_stage), "stage_id", "left")
    problem = (F.when(F.col("_enr").isNull() & F.col("_stage").isNull(), F.lit("unknown_enrollment_and_stage"))
               .when(F.col("_enr").isNull(), F.lit("unknown_enrollment"))
               .when(F.col("_stage").isNull(), F.lit("unknown_stage")))
    return joined.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "source", "event_id", "seq", "problem")


def explode_data_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and payload element."""
    return cohorts.explode_data_values(_typed(_tables(spark, root)))


def payload_element_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per stage and data element: how many events carry it and how many with a NULL value."""
    t = _tables(spark, root)
    exploded = explode_data_values(spark, root)
    counts = exploded.groupBy("stage_id", "data_element").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    stage_uids = t.stages.select("stage_id", F.col("uid").alias("stage_uid"))
    # Unknown stages all report under a NULL stage uid.
    return (counts.join(F.broadcast(stage_uids), "stage_id", "left")
            .groupBy("stage_uid", "data_element")
            .agg(F.sum("events").alias("events"), F.sum("null_values").alias("null_values")))


# ---------------------------------------------------------------- cohorts and joins

def attended_visits(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    return cohorts.attended_visits(t.events, ids.visit_stage).select(
        "event_id", "enrollment_id", "status", "occurred_at", "deleted")


def scheduled_visits(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    return cohorts.scheduled_visits(t.events, ids.visit_stage).select("event_id", "enrollment_id", "due_at")


def open_events(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cohorts.open_events(t.events).select("event_id", "enrollment_id", "stage_id", "status", "due_at")


def call_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each call's result and removal reason, text kept exactly."""
    t = _tables(spark, root)
    ids = program_ids(t)
    calls = cohorts.with_call_fields(cohorts.calls(_typed(t), ids.call_stage))
    return calls.select("event_id", "enrollment_id", "occurred_at", "call_result", "removal_reason")


def normalize_overdue_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visit-stage OVERDUE events rewritten as SCHEDULE (the changed rows)."""
    t = _tables(spark, root)
    ids = program_ids(t)
    changed = t.events.where(cohorts.id_is("stage_id", ids.visit_stage)
                             & (F.col("status") == DEFAULT_CONFIG.overdue_status))
    return cohorts.normalize_overdue(changed, stage=ids.visit_stage, all_stages=False).select(
        "event_id", "enrollment_id", "status")


def normalize_overdue_all(spark: SparkSession, root: str) -> DataFrame:
    """Every OVERDUE event, of any stage, rewritten as SCHEDULE (the changed rows)."""
    t = _tables(spark, root)
    changed = t.events.where(F.col("status") == DEFAULT_CONFIG.overdue_status)
    return cohorts.normalize_overdue(changed.withColumn("old_status", F.col("status"))).select(
        "event_id", "stage_id", "old_status", "status")


def became_overdue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cohorts.became_overdue(feed.clean_change_feed(t.changes)).select(
        "seq", "event_id", "enrollment_id", "stage_id", "old_status")


def latest_open_due(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.latest_open_due(_tables(spark, root).events)


def past_due_enrollments(spark: SparkSession, root: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return working_list.past_due_enrollments(t.events, t.enrollments, as_of)


def events_with_patient(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cohorts.with_patient(t.events, t.enrollments, t.patients).select(
        "event_id", "enrollment_id", "patient_id", "patient_uid", "enrollment_status", "enrollment_created_at")


def events_in_active_enrollments(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cohorts.in_active_enrollments(t.events, t.enrollments).select(
        "event_id", "enrollment_id", "stage_id", "status", "due_at")


def events_on_working_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    return cohorts.on_working_list(cohorts.open_events(t.events), t.enrollments, t.attribute_values,
                                   ids.working_list).select("event_id", "enrollment_id", "patient_id", "due_at")


def posted_patient_uids(tables: TrackerTables) -> DataFrame:
    """Patient uids named by posted documents: the patients a client is about to re-post."""
    parsed = tables.documents.select(F.from_json("body", docs.DOCUMENT_TYPE)["trackedEntityInstance"].alias("uid"))
    return parsed.where(F.col("uid").isNotNull()).distinct()


def events_for_patients(spark: SparkSession, root: str, uids: DataFrame | None = None) -> DataFrame:
    """Events of the listed patients (by default, the patients named in posted documents)."""
    t = _tables(spark, root)
    uids = posted_patient_uids(t) if uids is None else uids
    return cohorts.events_for_patients(t.events, t.enrollments, t.patients, uids).select(
        "event_id", "patient_uid", "enrollment_id", "stage_id", "status", "due_at", "occurred_at", "deleted")


def purge_patient_events(spark: SparkSession, root: str, uids: DataFrame | None = None) -> DataFrame:
    """The events table without the listed patients' events (by default, those named in posted documents)."""
    t = _tables(spark, root)
    uids = posted_patient_uids(t) if uids is None else uids
    kept = cohorts.purge_patient_events(t.events, t.enrollments, t.patients, uids).select(*EVENT_NAMES)
    return save_version(spark, kept, "purge_patient_events", "tracker_events")


# ---------------------------------------------------------------- calls and visits in time


def previous_visit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    return attribution.previous_visits(t.events, ids).select(
        "visit_id", "enrollment_id", "visit_at", "previous_visit_at")


def calls_between_visits(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    return attribution.calls_between_visits(_typed(t), ids).select(
        "visit_id", "call_id", "call_at", month_start("call_at").alias("call_month"))


def first_call_per_month(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    calls = cohorts.calls(t.events, ids.call_stage).select(
        "enrollment_id", F.col("event_id").alias("call_id"), F.col("occurred_at").alias("call_at"))
    return first_per_month(calls, ["enrollment_id"]).select("enrollment_id", "month", "call_id", "call_at", "calls")


def latest_scheduled_visit(spark: SparkSession, root: str, cutoff: dt.date = SCHEDULE_CUTOFF) -> DataFrame:
    """Each enrollment's latest scheduled visit due on a day before the cut-off."""
    t = _tables(spark, root)
    ids = program_ids(t)
    visits = cohorts.scheduled_visits(t.events, ids.visit_stage).where(
        F.col("due_at").cast("date") < F.lit(cutoff))
    top = latest_by_key(visits, ["enrollment_id"], F.struct("due_at", "event_id"), ["event_id", "due_at"])
    return top.select("enrollment_id", F.col("event_id").alias("visit_id"), "due_at")


def visit_call_attribution(spark: SparkSession, root: str) -> DataFrame:
    """For each attended visit, the call that brought the patient back."""
    t = _tables(spark, root)
    ids = program_ids(t)
    return attribution.visit_call_attribution(_typed(t), ids).select(
        "visit_id", "enrollment_id", "previous_visit_at", "visit_at", "call_id", "call_at", "call_result")


# ---------------------------------------------------------------- first-call stamp

def stamp_days(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ids = program_ids(t)
    element = DEFAULT_CONFIG.first_call_element
    stamped = _typed(t).where(cohorts.id_is("stage_id", ids.visit_stage) & has_element("payload", element))
    value = data_value("payload", element)
    return stamped.select("event_id", "status", value.alias("stamp_value"), strict_stamp_day(value).alias("stamp_day")
                          ).withColumn("valid", F.col("stamp_day").isNotNull())


# ---------------------------------------------------------------- enrichment and backfill

def _enriched(run: Run, t: TrackerTables, all_stages: bool) -> tuple[DataFrame, DataFrame]:
    """The events that enrichment changes, from which the next events table is written too, and the attributed calls."""
    ids = program_ids(t)
    attributed = run.save(attribution.attributed_calls(t.events, ids), "attributed_calls")
    enriched = attribution.enrich_visits(t.events, ids, all_stages=all_stages, attributed=attributed)
    changes = run.save(attribution.enrichment_changes(enriched), "changed_events")
    calls = cohorts.calls(t.events, ids.call_stage)
    run.save(attribution.events_with_calls(t.events, attribution.with_call_data(changes, calls)), "tracker_events")
    return changes, attributed


def enrich_visits(spark: SparkSession, root: str) -> DataFrame:
    """Changed visits; the next events table (updated_at unchanged) is written."""
    with Run(spark, "enrich_visits") as run:
        changes, _ = _enriched(run, _tables(spark, root), all_stages=False)
    return changes.select("event_id", "status", "call_id", "first_call_date", "data_keys")


def backfill_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return attribution.backfill_decisions(_typed(t), program_ids(t))


def call_outcomes_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Monthly overdue-call funnel per facility: calls, calls reaching an overdue visit, results, returns."""
    t = _tables(spark, root)
    return reporting.call_outcomes_by_facility(t, _typed(t), program_ids(t)).select(
        "org_unit_uid", "month", "calls", "reached_overdue", "agreed", "reminded", "removed", "returned")


def overdue_call_coverage(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF.date()) -> DataFrame:
    """Monthly share of overdue visits per facility that received a call before the next visit."""
    t = _tables(spark, root)
    return reporting.overdue_call_coverage(t, program_ids(t), as_of)


def backfill_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Element values that `backfill_call_data` would replace, for review before it runs."""
    t = _tables(spark, root)
    return attribution.backfill_overwrites(_typed(t), program_ids(t))


# ---------------------------------------------------------------- change feed

def change_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Changes that do not follow from their event's state before them."""
    t = _tables(spark, root)
    return feed.feed_gaps(t.events, t.changes)


def clean_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.clean_change_feed(_tables(spark, root).changes).select(
        "seq", "op", "old_status", "event_id", "stage_id", "status", "first_captured_at", "copies")


def apply_event_changes(spark: SparkSession, root: str) -> DataFrame:
    """The events table with the feed applied, written as the next version."""
    t = _tables(spark, root)
    return save_version(spark, feed.apply_event_changes(t.events, t.changes), "apply_event_changes", "tracker_events")


def events_as_of_seq(spark: SparkSession, root: str, max_seq: int | None = None) -> DataFrame:
    """The events table as of a commit position (by default the lower median of the feed's seqs)."""
    t = _tables(spark, root)
    if max_seq is None:
        max_seq = feed.lower_median(spark, t.changes, "seq")
    return feed.apply_event_changes(t.events, t.changes, max_seq=max_seq if max_seq is not None else -1)


# ---------------------------------------------------------------- working list

def _wl_out(df: DataFrame) -> DataFrame:
    return df.select("patient_id", "value", "created_at", "updated_at", "stored_by")


def _rules(spark: SparkSession, root: str, rules: tuple[str, ...], job: str, as_of: dt.datetime = FEED_AS_OF):
    t = _tables(spark, root)
    ids = program_ids(t)
    next_values, written = working_list.apply_working_list_rules(t, feed.clean_change_feed(t.changes), ids, as_of,
                                                                 rules=rules)
    return (save_version(spark, next_values, job, "attribute_values"), written), ids


def mark_overdue(spark: SparkSession, root: str) -> DataFrame:
    (_next, written), _ = _rules(spark, root, ("overdue",), "mark_overdue")
    return _wl_out(written)


def mark_upcoming(spark: SparkSession, root: str) -> DataFrame:
    (_next, written), _ = _rules(spark, root, ("upcoming",), "mark_upcoming")
    return _wl_out(written)


def mark_called(spark: SparkSession, root: str) -> DataFrame:
    (_next, written), _ = _rules(spark, root, ("called",), "mark_called")
    return _wl_out(written)


def working_list_state(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's working-list row after the change feed has been replayed through all rules."""
    (next_values, _written), ids = _rules(spark, root, ("overdue", "upcoming", "called"), "working_list")
    return working_list.working_list_rows(next_values, ids)


def working_list_counts(spark: SparkSession, root: str) -> DataFrame:
    return working_list_state(spark, root).groupBy("value").agg(F.count(F.lit(1)).alias("patients"))


def sweep_overdue(spark: SparkSession, root: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    next_values, written = working_list.sweep_overdue(t, t.events, program_ids(t), as_of)
    save_version(spark, next_values, "sweep_overdue", "attribute_values")
    return written.select("patient_id", "old_value", "value", "updated_at", "stored_by")


def sweep_decisions(spark: SparkSession, root: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return working_list.sweep_decisions(t, t.events, program_ids(t), as_of)


def seed_candidates(spark: SparkSession, root: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    cands = working_list.seed_candidates(t, t.events, program_ids(t), as_of)
    return cands.where(F.col("_value").isNull()).select(
        "patient_id", "latest_due_at", F.col("_has_row").isNotNull().alias("has_null_row"))


def seed_decisions(spark: SparkSession, root: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return working_list.seed_decisions(t, t.events, program_ids(t), as_of)


def seed_working_list(spark: SparkSession, root: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    next_values, written = working_list.seed_working_list(t, t.events, program_ids(t), as_of)
    save_version(spark, next_values, "seed_working_list", "attribute_values")
    inserted = _wl_out(written).cache()
    _log.info("first load of the working list: %d rows inserted or filled", inserted.count())
    return inserted


def _maintained(spark: SparkSession, root: str) -> follow_up.Maintained:
    t = _tables(spark, root)
    with Run(spark, "maintain_working_list") as run:
        return follow_up.maintain_working_list(t, program_ids(t), run.save, SNAPSHOT_AS_OF, FEED_AS_OF, YEAR_END_AS_OF)


def maintain_working_list(spark: SparkSession, root: str) -> DataFrame:
    """Seed on the snapshot, replay the feed's rules, then sweep the updated events."""
    t = _maintained(spark, root).tables
    return working_list.working_list_rows(t.attribute_values, program_ids(t))


def working_list_history(spark: SparkSession, root: str) -> DataFrame:
    """Every write to the working list over its full cycle, with the value before it."""
    t = _tables(spark, root)
    return follow_up.working_list_history(t, _maintained(spark, root), program_ids(t))


def overdue_call_sheet(spark: SparkSession, root: str, call_day: dt.date = CALL_DAY) -> DataFrame:
    """The patients that staff should call, from the tables the working-list job leaves; the sheet is written too."""
    t = _maintained(spark, root).tables
    return save_version(spark, follow_up.call_sheet(t, program_ids(t), call_day), "overdue_call_sheet", "call_sheet")


def working_list_conflicts(spark: SparkSession, root: str, call_day: dt.date = CALL_DAY) -> DataFrame:
    """Patients on the finished working list for no reason, and missed patients whom nobody is told to call."""
    t = _maintained(spark, root).tables
    return follow_up.list_conflicts(t, program_ids(t), call_day)


def working_list_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Patients per facility and working-list state at the end of each day of the feed."""
    t = _tables(spark, root)
    return follow_up.working_list_by_day(t, program_ids(t))


# ---------------------------------------------------------------- documents

def _classified(spark: SparkSession, root: str):
    t = _tables(spark, root)
    return t, docs.classify_documents(t.documents, t.stages, t.patients, t.enrollments)


def ingest_event_documents(spark: SparkSession, root: str) -> DataFrame:
    t, classified = _classified(spark, root)
    accepted = save_version(spark, docs.ingest_event_documents(classified), "ingest_event_documents", "accepted")
    save_version(spark, docs.rejected_event_documents(classified), "ingest_event_documents", "quarantine")
    save_version(spark, t.events.unionByName(docs.as_events(accepted)), "ingest_event_documents", "tracker_events")
    return accepted


def rejected_event_documents(spark: SparkSession, root: str) -> DataFrame:
    _t, classified = _classified(spark, root)
    return docs.rejected_event_documents(classified)


def export_event_documents(spark: SparkSession, root: str) -> DataFrame:
    """Events as client documents; also written as a folder of JSON-lines files."""
    t = _tables(spark, root)
    rendered = docs.export_event_documents(_typed(t), t.stages, t.enrollments, t.patients)
    docs.write_event_documents(rendered, f"{shared_folder(spark)}/documents/export-{uuid.uuid4().hex}")
    return rendered


# ---------------------------------------------------------------- streams over the change feed

def _stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream run's checkpoint and state, under the shared folder."""
    return f"{shared_folder(spark)}/streams/{name}-{uuid.uuid4().hex}"
