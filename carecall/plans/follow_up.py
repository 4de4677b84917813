"""Reports on the finished working list: its history, the call sheet, conflicts and the daily backlog.

Facts about a patient (the visit they missed, their last call and visit) are
reduced per enrollment first, so a very large enrollment sends one row to the
join with its patient.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import data_value, parse_payload
from carecall.functions.time import to_day
from carecall.operators import changes as feed
from carecall.operators import cohorts
from carecall.operators.temporal import value_before
from carecall.plans import patient_status, working_list
from carecall.plans.context import ProgramIds
from carecall.sources.tables import TrackerTables, id_is, with_payload


@dataclass(frozen=True)
class Maintained:
    """The working list's full cycle: the tables at the end and what each step wrote."""

    tables: TrackerTables
    seeded: DataFrame  # attribute values after the first load
    seed_writes: DataFrame
    sweep_writes: DataFrame


def maintain_working_list(tables: TrackerTables, ids: ProgramIds, save: Callable[[DataFrame, str], DataFrame], seed_as_of: dt.datetime,
                          feed_as_of: dt.datetime, sweep_as_of: dt.datetime, cfg: ProgramConfig = DEFAULT_CONFIG) -> Maintained:
    """First load on the snapshot, the feed's rules, then the sweep over the updated events; each step is saved."""
    seeded, seed_writes = working_list.seed_working_list(tables, tables.events, ids, seed_as_of, cfg)
    seeded = save(seeded, "attribute_values_seeded")
    ruled, _ = working_list.apply_working_list_rules(tables.with_attribute_values(seeded), feed.clean_change_feed(tables.changes), ids, feed_as_of, cfg)
    ruled = tables.with_attribute_values(save(ruled, "attribute_values_feed"))
    events = save(feed.apply_event_changes(tables.events, tables.changes), "tracker_events")
    swept, sweep_writes = working_list.sweep_overdue(ruled, events, ids, sweep_as_of, cfg)
    return Maintained(tables.with_events(events).with_attribute_values(save(swept, "attribute_values")), seeded, seed_writes, sweep_writes)


def working_list_history(tables: TrackerTables, done: Maintained, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every write of the cycle with the value before it. `tables` are those the cycle started from."""
    rule = F.when(F.col("value") == cfg.overdue_pending_call, "mark_overdue").when(F.col("value") == cfg.upcoming_visit, "mark_upcoming").otherwise("mark_called")
    owners = tables.enrollments.select("enrollment_id", "patient_id")
    writes = working_list.working_list_writes(feed.clean_change_feed(tables.changes), ids, cfg).join(owners, "enrollment_id").select(
        "patient_id", rule.alias("rule"), "seq", "event_id", "value")
    started = working_list.working_list_rows(done.seeded, ids).select("patient_id", F.col("value").alias("_start"))
    changed = value_before(writes, "patient_id", "seq", "value", "_before").join(started, "patient_id", "left").withColumn(
        "old_value", F.coalesce("_before", "_start"))

    def of_job(written: DataFrame, job: str) -> DataFrame:
        nothing = F.lit(None).cast("long")
        return written.select("patient_id", F.lit(job).alias("rule"), nothing.alias("seq"), nothing.alias("event_id"), "old_value", "value")

    seeds = of_job(done.seed_writes.withColumn("old_value", F.lit(None).cast("string")), "seed")
    return seeds.unionByName(changed.select(*seeds.columns)).unionByName(of_job(done.sweep_writes, "sweep"))


def patient_facts(events: DataFrame, enrollments: DataFrame, ids: ProgramIds, call_day: dt.date, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per patient with events: the missed visit, the last call, the last visit, and the calls since the missed visit was due."""
    visit, call = id_is("stage_id", ids.visit_stage), id_is("stage_id", ids.call_stage) & F.col("occurred_at").isNotNull()
    missed = visit & ~F.col("deleted") & F.col("status").isin(*cfg.open_statuses) & (to_day("due_at") < F.lit(call_day))
    attended = visit & ~F.col("deleted") & F.col("status").isin(*cfg.attended_statuses)
    owners = enrollments.select("enrollment_id", "patient_id")
    facts = {"missed": F.when(missed, F.struct("due_at", "event_id")), "called": F.when(call, F.struct("occurred_at", "event_id")),
             "last_visit_at": F.when(attended, F.col("occurred_at"))}
    per_patient = (events.groupBy("enrollment_id").agg(*[F.max(fact).alias(name) for name, fact in facts.items()])
                   .join(owners, "enrollment_id").groupBy("patient_id").agg(*[F.max(name).alias(name) for name in facts]))
    calls = events.where(call).groupBy("enrollment_id", to_day("occurred_at").alias("day")).count().join(owners, "enrollment_id")
    since = (calls.join(per_patient.select("patient_id", to_day("missed.due_at").alias("due")), "patient_id").where(F.col("day") > F.col("due"))
             .groupBy("patient_id").agg(F.sum("count").alias("calls_since_due")))
    return per_patient.join(since, "patient_id", "left").select(
        "patient_id", F.col("missed.event_id").alias("visit_id"), "missed.due_at", F.col("called.event_id").alias("call_id"),
        F.col("called.occurred_at").alias("last_call_at"), "last_visit_at", F.coalesce("calls_since_due", F.lit(0)).alias("calls_since_due"))


def status_after_feed(tables: TrackerTables, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each patient's status row after the removal calls that the feed inserted."""
    inserted = feed.clean_change_feed(tables.changes).where((F.col("op") == "INSERT") & id_is("stage_id", ids.call_stage))
    calls = cohorts.removal_calls(cohorts.with_call_fields(with_payload(inserted), cfg), cfg)
    values, _ = patient_status.apply_patient_status(tables, inserted, ids, cfg, order="seq", calls=calls)
    return cohorts.attribute_rows(values, ids.patient_status).select("patient_id", F.col("value").alias("patient_status"))


def call_sheet(tables: TrackerTables, ids: ProgramIds, call_day: dt.date, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every patient waiting for a call: facility, status, the missed visit and the last call."""
    waiting = working_list.working_list_rows(tables.attribute_values, ids).where(F.col("value") == cfg.overdue_pending_call).select("patient_id")
    people = tables.patients.select("patient_id", F.col("uid").alias("patient_uid"), "org_unit_uid")
    facts = waiting.join(patient_facts(tables.events, tables.enrollments, ids, call_day, cfg), "patient_id", "left")
    last_calls = tables.events.where(id_is("stage_id", ids.call_stage)).select(F.col("event_id").alias("call_id"), F.col("data").alias("_data"))
    return (facts.join(last_calls, "call_id", "left").withColumn("last_call_result", data_value(parse_payload("_data"), cfg.call_result_element))
            .join(people, "patient_id", "left").join(status_after_feed(tables, ids, cfg), "patient_id", "left")
            .select("patient_id", "patient_uid", "org_unit_uid", "patient_status", "visit_id", "due_at", "last_call_at", "last_call_result",
                    F.coalesce("calls_since_due", F.lit(0)).alias("calls_since_due")))


def list_conflicts(tables: TrackerTables, ids: ProgramIds, call_day: dt.date, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients whom staff would call for nothing, and missed patients whom nobody is told to call."""
    listed = working_list.working_list_rows(tables.attribute_values, ids).select("patient_id", "value")
    known = listed.join(patient_facts(tables.events, tables.enrollments, ids, call_day, cfg), "patient_id", "full").join(
        status_after_feed(tables, ids, cfg), "patient_id", "left")
    left = F.coalesce(F.col("patient_status").isin(cfg.died_status, cfg.transfer_status), F.lit(False))
    missed = F.col("due_at").isNotNull()
    returned = F.coalesce(to_day("last_visit_at") >= to_day("due_at"), F.lit(False))
    to_call = F.col("value").eqNullSafe(F.lit(cfg.overdue_pending_call))
    problem = (F.when(to_call & left, "left_care").when(to_call & ~missed, "nothing_missed").when(to_call & returned, "returned")
               .when(~to_call & missed & ~returned & (F.col("calls_since_due") == 0) & ~left, "not_listed"))
    return known.select("patient_id", problem.alias("problem"), "value", "patient_status", "due_at", "last_visit_at").where(
        F.col("problem").isNotNull())


def working_list_by_day(tables: TrackerTables, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients of each facility in each working-list state at the end of every day of the feed.

    A patient's states over the days are summed as moves: one patient more in
    the new state and one less in the old. The running total of the moves is
    the number of patients, with no row per patient and day.
    """
    changes = feed.clean_change_feed(tables.changes)
    first, last = map(F.lit, tables.changes.agg(to_day(F.min("captured_at")), to_day(F.max("captured_at"))).first())
    known = changes.select("seq", to_day("first_captured_at").alias("day"))
    writes = working_list.working_list_writes(changes, ids, cfg).join(known, "seq")
    owners = tables.enrollments.select("enrollment_id", "patient_id")
    daily = (writes.groupBy("enrollment_id", "day").agg(F.max(F.struct("seq", "value")).alias("write")).join(owners, "enrollment_id")
             .groupBy("patient_id", "day").agg(F.max("write").alias("write")))
    start = working_list.working_list_rows(tables.attribute_values, ids).select(
        "patient_id", first.cast("date").alias("day"), F.struct(F.lit(-1).cast("long").alias("seq"), "value").alias("write"))
    patient = Window.partitionBy("patient_id").orderBy("day", "write.seq")
    states = start.unionByName(daily).withColumn("state", F.max("write").over(patient.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    states = states.withColumn("before", F.lag("state").over(patient))
    move = F.explode(F.array(F.struct(F.col("state.value").alias("value"), F.lit(1).alias("n")),
                             F.struct(F.col("before.value").alias("value"), F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("n"))))
    facilities = tables.patients.select("patient_id", "org_unit_uid")
    moves = (states.select("patient_id", "day", move.alias("m")).where("m.n <> 0").join(facilities, "patient_id", "left")
             .groupBy("org_unit_uid", "m.value", "day").agg(F.sum("m.n").alias("n")))
    every_day = moves.select("org_unit_uid", "value").distinct().select(
        "org_unit_uid", "value", F.explode(F.sequence(first.cast("date"), last.cast("date"))).alias("day"), F.lit(0).cast("long").alias("n"))
    totals = Window.partitionBy("org_unit_uid", "value").orderBy("day")
    return (moves.unionByName(every_day).groupBy("org_unit_uid", "value", "day").agg(F.sum("n").alias("n"))
            .withColumn("patients", F.sum("n").over(totals)).where("patients > 0 and day is not null").select("day", "org_unit_uid", "value", "patients"))
