"""The working list: each patient's follow-up state as a patient attribute.

States are UPCOMING_VISIT, OVERDUE_PENDING_CALL and CALLED; any state can
follow any other. Three change rules write it:

* an update of any event from another, non-NULL status to OVERDUE writes
  OVERDUE_PENDING_CALL;
* an insert of a visit as SCHEDULE writes UPCOMING_VISIT (even one already due);
* an insert of a call, whatever its result, writes CALLED.

Per patient the last write by commit order wins. An existing row keeps its
`created_at`; a new row takes the `created_at` of the enrollment of the
patient's first writing change. Two batch jobs complete it: the first load
(seed) and the periodic sweep, both driven by each enrollment's latest open
due time.

Writes are reduced per enrollment before the join to enrollments, then per
patient, so a very large enrollment sends one row to each later stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.operators import cohorts
from carecall.operators.merge import fill_missing_attributes, update_attributes, upsert_attributes
from carecall.plans.context import ProgramIds
from carecall.sources.tables import TrackerTables, id_is


def working_list_writes(changes: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG,
                        rules: tuple[str, ...] = ("overdue", "upcoming", "called")) -> DataFrame:
    """The state each committed change writes (`seq`, `event_id`, `enrollment_id`, `value`); others are dropped."""
    became_overdue = ((F.col("op") == "UPDATE") & (F.col("status") == cfg.overdue_status)
                      & F.col("old_status").isNotNull() & (F.col("old_status") != cfg.overdue_status))
    upcoming = ((F.col("op") == "INSERT") & id_is("stage_id", ids.visit_stage)
                & (F.col("status") == cfg.scheduled_status))
    called = (F.col("op") == "INSERT") & id_is("stage_id", ids.call_stage)
    value = F.lit(None).cast("string")
    # Rules are exclusive (update vs insert, visit vs call stage), so their order does not matter.
    for rule, condition, state in [("overdue", became_overdue, cfg.overdue_pending_call),
                                   ("upcoming", upcoming, cfg.upcoming_visit),
                                   ("called", called, cfg.called)]:
        if rule in rules:
            value = F.when(condition, F.lit(state)).otherwise(value)
    return changes.select("seq", "event_id", "enrollment_id", value.alias("value")).where(F.col("value").isNotNull())


def last_write_per_patient(writes: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per patient: the value of the last write by `seq` and the `created_at` a new row would take.

    With a `written_at` column on the writes, the last write's time comes along.
    """
    last_fields = [F.col("seq").alias("seq"), F.col("value").alias("value")]
    if "written_at" in writes.columns:
        last_fields.append(F.col("written_at").alias("written_at"))
    per_enrollment = writes.groupBy("enrollment_id").agg(
        F.max(F.struct(*last_fields)).alias("_last"), F.min("seq").alias("_first_seq"))
    enr = enrollments.select("enrollment_id", "patient_id", F.col("created_at").alias("_enr_created"))
    per_patient = per_enrollment.join(enr, "enrollment_id").groupBy("patient_id").agg(
        F.max("_last").alias("_last"),
        F.min(F.struct(F.col("_first_seq").alias("s"), F.col("_enr_created").alias("c"))).alias("_first"))
    cols = ["patient_id", F.col("_last.value").alias("value"), F.col("_first.c").alias("insert_created_at"),
            F.col("_last.seq").alias("last_seq"), F.col("_first.s").alias("first_seq")]
    if "written_at" in writes.columns:
        cols.append(F.col("_last.written_at").alias("written_at"))
    return per_patient.select(*cols)


def apply_working_list_rules(tables: TrackerTables, changes: DataFrame, ids: ProgramIds, as_of: dt.datetime,
                             cfg: ProgramConfig = DEFAULT_CONFIG,
                             rules: tuple[str, ...] = ("overdue", "upcoming", "called")) -> tuple[DataFrame, DataFrame]:
    """Replay committed changes through the rules. Returns (next attribute_values, written rows)."""
    writes = last_write_per_patient(working_list_writes(changes, ids, cfg, rules), tables.enrollments)
    return upsert_attributes(tables.attribute_values, ids.working_list, writes, as_of, cfg.writer)


def working_list_rows(values: DataFrame, ids: ProgramIds) -> DataFrame:
    """The working-list rows of an attribute table."""
    return cohorts.attribute_rows(values, ids.working_list).select(
        "patient_id", "value", "created_at", "updated_at", "stored_by")


def past_due_enrollments(events: DataFrame, enrollments: DataFrame, as_of: dt.datetime,
                         cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enrollments whose latest open due time is before `as_of` plus the look-ahead, with patient and status."""
    due = cohorts.past_due(cohorts.latest_open_due(events, cfg), as_of, cfg)
    enr = enrollments.select("enrollment_id", "patient_id", F.col("status").alias("enrollment_status"))
    return due.join(enr, "enrollment_id", "left").select(
        "enrollment_id", "patient_id", "enrollment_status", "latest_due_at")


def sweep_decisions(tables: TrackerTables, events: DataFrame, ids: ProgramIds, as_of: dt.datetime,
                    cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per patient with a past-due enrollment: `updated` if on the working list, else `skipped`."""
    patients = (past_due_enrollments(events, tables.enrollments, as_of, cfg)
                .where(F.col("patient_id").isNotNull()).select("patient_id").distinct())
    listed = working_list_rows(tables.attribute_values, ids).select("patient_id", F.lit(True).alias("_listed"))
    return patients.join(listed, "patient_id", "left").select(
        "patient_id", F.when(F.col("_listed").isNotNull(), F.lit("updated")).otherwise(F.lit("skipped")).alias(
            "outcome"))


def sweep_overdue(tables: TrackerTables, events: DataFrame, ids: ProgramIds, as_of: dt.datetime,
                  cfg: ProgramConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Reset to OVERDUE_PENDING_CALL every listed patient with a past-due enrollment (even CALLED).

    Returns (next attribute_values, written rows with `old_value`).
    """
    patients = (past_due_enrollments(events, tables.enrollments, as_of, cfg)
                .where(F.col("patient_id").isNotNull()).select("patient_id").distinct())
    writes = patients.withColumn("value", F.lit(cfg.overdue_pending_call))
    return update_attributes(tables.attribute_values, ids.working_list, writes, as_of, cfg.writer)


def seed_candidates(tables: TrackerTables, events: DataFrame, ids: ProgramIds, as_of: dt.datetime,
                    cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients with a past-due ACTIVE enrollment: greatest latest due time and working-list row state."""
    due = past_due_enrollments(events, tables.enrollments, as_of, cfg).where(
        F.col("enrollment_status") == "ACTIVE")
    per_patient = due.groupBy("patient_id").agg(F.max("latest_due_at").alias("latest_due_at"))
    rows = working_list_rows(tables.attribute_values, ids).select(
        "patient_id", F.lit(True).alias("_has_row"), F.col("value").alias("_value"))
    return per_patient.join(rows, "patient_id", "left")


def seed_decisions(tables: TrackerTables, events: DataFrame, ids: ProgramIds, as_of: dt.datetime,
                   cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per patient with a past-due active enrollment: inserted, updated (NULL value) or skipped."""
    cands = seed_candidates(tables, events, ids, as_of, cfg)
    outcome = (F.when(F.col("_has_row").isNull(), F.lit("inserted"))
               .when(F.col("_value").isNull(), F.lit("updated")).otherwise(F.lit("skipped")))
    return cands.select("patient_id", outcome.alias("outcome"))


def seed_working_list(tables: TrackerTables, events: DataFrame, ids: ProgramIds, as_of: dt.datetime,
                      cfg: ProgramConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """First load: OVERDUE_PENDING_CALL for past-due active patients without a working-list value."""
    cands = seed_candidates(tables, events, ids, as_of, cfg).where(F.col("_value").isNull())
    return fill_missing_attributes(tables.attribute_values, ids.working_list, cands, as_of,
                                   cfg.overdue_pending_call, cfg.writer)
