"""What posted event documents cause, one after another.

Each accepted document becomes an event and at once acts on the tables: a
scheduled visit puts its patient on the working list, a call marks the patient
as called, stamps the visit it belongs to, and may end the patient's follow-up.
A call sees the visits of the snapshot and those posted before it, with the
stamps that earlier posted calls left.

The documents are one more list of changes in commit order, so the rules of
`as_committed` apply to them. Nothing is worked through row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import element_entry
from carecall.functions.rules import status_for_reason
from carecall.functions.time import wall_micros
from carecall.operators.cohorts import attribute_rows
from carecall.operators.history import BEFORE_FEED, History, in_commit_order
from carecall.operators.merge import update_attributes, upsert_attributes
from carecall.plans.as_committed import decide_calls
from carecall.plans.context import ProgramIds
from carecall.plans.first_call import UPDATED, events_with_stamps
from carecall.plans.working_list import last_write_per_patient
from carecall.sources.documents import as_events
from carecall.sources.tables import TrackerTables, id_is

_READ = ["event_id", "enrollment_id", "stage_id", "status", "due_at", "occurred_at", "created_at", "updated_at", "deleted", "stamp"]


def document_effects(tables: TrackerTables, accepted: DataFrame, ids: ProgramIds, keep: Callable[[DataFrame], DataFrame],
                     cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per accepted document (as `ingest_event_documents` gives them) with all that it writes.

    `position` is the document's place among those of its enrollment. A patient's
    documents all belong to one enrollment, so it orders the patient's too.
    """
    def with_stamp(events: DataFrame) -> DataFrame:
        stamp = F.when(id_is("stage_id", ids.visit_stage), element_entry(F.col("data"), cfg.first_call_element))
        return events.withColumn("stamp", stamp).select(*_READ)

    posted = with_stamp(as_events(accepted)).withColumn("op", F.lit("INSERT")).withColumn("seq", wall_micros("created_at"))
    numbered = keep(in_commit_order(posted.withColumn("_document", -F.col("event_id")), "_document")
                    .withColumn("seq", F.col("position")).withColumn("from_seq", F.lit(0)))
    visits = tables.events.where(id_is("stage_id", ids.visit_stage)).join(
        numbered.select("enrollment_id").distinct(), "enrollment_id", "left_semi")
    decisions = decide_calls(History.of(with_stamp(visits), numbered, keep), None, ids, cfg, ties=("visit_seq", "visit_id")).select(
        F.col("call_id").alias("event_id"), "outcome", F.col("visit_id").alias("_visit_id"), "visit_seq")

    is_call = id_is("stage_id", ids.call_stage)
    state = (F.when(is_call, cfg.called)
             .when(id_is("stage_id", ids.visit_stage) & (F.col("status") == cfg.scheduled_status), cfg.upcoming_visit))
    values = F.col("data_values")
    removed = is_call & (F.try_element_at(values, F.lit(cfg.call_result_element)) == cfg.removal_result)
    reason = F.try_element_at(values, F.lit(cfg.removal_reason_element))
    has_status = attribute_rows(tables.attribute_values, ids.patient_status).select("patient_id", F.lit(True).alias("_has_status"))
    posted_visit = F.col("visit_seq") != BEFORE_FEED
    return (accepted.join(numbered.select("event_id", "position"), "event_id").join(decisions, "event_id", "left")
            .join(tables.enrollments.select("enrollment_id", "patient_id"), "enrollment_id")
            .join(has_status, "patient_id", "left")
            .select("document_id", "enrollment_id", "patient_id", "position", state.alias("list_state"),
                    F.when(removed & F.col("_has_status"), status_for_reason(reason, cfg)).alias("patient_status"), "outcome",
                    F.when(~posted_visit, F.col("_visit_id")).alias("visit_id"), F.when(posted_visit, -F.col("_visit_id")).alias("visit_document_id"),
                    F.col("occurred_at").alias("call_at"), F.col("created_at").alias("call_created_at"), F.col("updated_at").alias("call_updated_at")))


def events_after(tables: TrackerTables, accepted: DataFrame, effects: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next events table: the accepted documents' events, and each visit with the last stamp it received."""
    stamps = effects.where(F.col("outcome") == UPDATED).groupBy(F.coalesce("visit_id", -F.col("visit_document_id")).alias("visit_id")).agg(
        F.max_by(F.struct("call_at", "call_created_at", "call_updated_at"), "position").alias("_c")).select("visit_id", "_c.*")
    return events_with_stamps(tables.events.unionByName(as_events(accepted)), stamps, cfg)


def attributes_after(tables: TrackerTables, effects: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next patient attributes: each patient's last working-list state and last patient status."""
    writes = effects.where(F.col("list_state").isNotNull()).select(
        F.col("position").alias("seq"), "enrollment_id", F.col("list_state").alias("value"), F.col("call_created_at").alias("written_at"))
    listed, _ = upsert_attributes(tables.attribute_values, ids.working_list, last_write_per_patient(writes, tables.enrollments), None, cfg.writer)
    statuses = effects.where(F.col("patient_status").isNotNull()).groupBy("patient_id").agg(
        F.max_by("patient_status", "position").alias("value"))
    return update_attributes(listed, ids.patient_status, statuses)[0]
