"""Event cohorts (filters), dimension joins and the open-due aggregate.

Stage and attribute ids are resolved once from the small metadata tables and
applied as literal filters, so Parquet scans prune row groups by them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import data_value
from carecall.functions.rules import status_for_reason
from carecall.sources.tables import id_is


def attended_visits(events: DataFrame, visit_stage: int | None, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visit-stage events the patient attended: status exactly ACTIVE or COMPLETED (deleted kept)."""
    return events.where(id_is("stage_id", visit_stage) & F.col("status").isin(*cfg.attended_statuses))


def scheduled_visits(events: DataFrame, visit_stage: int | None, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits a call can be attached to: status exactly SCHEDULE and not deleted (OVERDUE excluded)."""
    return events.where(
        id_is("stage_id", visit_stage) & (F.col("status") == cfg.scheduled_status) & ~F.col("deleted")
    )


def open_events(events: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events of any stage that keep a patient due: SCHEDULE or OVERDUE, deleted or not."""
    return events.where(F.col("status").isin(*cfg.open_statuses))


def calls(events: DataFrame, call_stage: int | None) -> DataFrame:
    """Call-stage events, whatever their status or deleted flag."""
    return events.where(id_is("stage_id", call_stage))


def with_call_fields(call_events: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG,
                     payload: str = "payload") -> DataFrame:
    """Add the call result and removal reason read from the typed payload."""
    return call_events.withColumn("call_result", data_value(payload, cfg.call_result_element)).withColumn(
        "removal_reason", data_value(payload, cfg.removal_reason_element)
    )


def removal_calls(call_events: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calls whose result is exactly REMOVE_FROM_OVERDUE, with the reason and the status it implies.

    Expects the columns added by `with_call_fields`.
    """
    return call_events.where(F.col("call_result") == cfg.removal_result).withColumn(
        "mapped_status", status_for_reason("removal_reason", cfg)
    )


def normalize_overdue(events: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG,
                      stage: int | None = None, all_stages: bool = True) -> DataFrame:
    """Rewrite OVERDUE as SCHEDULE, for every stage or only for one stage; nothing else changes."""
    target = F.col("status") == cfg.overdue_status
    if not all_stages:
        target = target & id_is("stage_id", stage)
    return events.withColumn("status", F.when(target, F.lit(cfg.scheduled_status)).otherwise(F.col("status")))


def became_overdue(changes: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Updates that move an event from another, non-NULL status to OVERDUE."""
    return changes.where(
        (F.col("op") == "UPDATE")
        & (F.col("status") == cfg.overdue_status)
        & F.col("old_status").isNotNull()
        & (F.col("old_status") != cfg.overdue_status)
    )


def latest_open_due(events: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per enrollment with open events: the latest non-NULL open due time and the open-event count.

    A plain partial aggregation, so a very large enrollment is combined map-side.
    """
    return open_events(events, cfg).groupBy("enrollment_id").agg(
        F.max("due_at").alias("latest_due_at"), F.count(F.lit(1)).alias("open_events")
    )


def due_cutoff(as_of: dt.datetime, look_ahead: dt.timedelta):
    """The instant before which a due time counts as past: `as_of` plus the look-ahead."""
    return F.lit(as_of).cast("timestamp_ntz") + F.lit(look_ahead)


def past_due(latest_due: DataFrame, as_of: dt.datetime, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enrollments whose latest open due time is strictly before `as_of` plus the look-ahead."""
    return latest_due.where(F.col("latest_due_at") < due_cutoff(as_of, cfg.look_ahead))


def with_patient(events: DataFrame, enrollments: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """Inner join from event to enrollment (and patient): patient id, enrollment status and creation time."""
    enr = enrollments.select(
        "enrollment_id", "patient_id",
        F.col("status").alias("enrollment_status"),
        F.col("created_at").alias("enrollment_created_at"),
    )
    out = events.join(enr, "enrollment_id")
    if patients is not None:
        out = out.join(patients.select("patient_id", F.col("uid").alias("patient_uid")), "patient_id")
    return out


def in_active_enrollments(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Semi-join: events whose enrollment has status exactly ACTIVE."""
    active = enrollments.where(F.col("status") == "ACTIVE").select("enrollment_id")
    return events.join(active, "enrollment_id", "left_semi")


def attribute_rows(values: DataFrame, attribute: int | None) -> DataFrame:
    """Rows of one patient attribute."""
    return values.where(id_is("attribute_id", attribute))


def on_working_list(events: DataFrame, enrollments: DataFrame, values: DataFrame,
                    working_list_attribute: int | None) -> DataFrame:
    """Events whose patient has a working-list row, whatever its value (NULL included)."""
    listed = attribute_rows(values, working_list_attribute).select("patient_id")
    return (events.join(enrollments.select("enrollment_id", "patient_id"), "enrollment_id")
            .join(listed, "patient_id", "left_semi"))


def patients_by_uid(patients: DataFrame, uids: DataFrame) -> DataFrame:
    """Patients whose uid is in `uids` (one string column `uid`), compared exactly."""
    return patients.join(uids.select("uid").distinct(), "uid", "left_semi")


def events_for_patients(events: DataFrame, enrollments: DataFrame, patients: DataFrame,
                        uids: DataFrame) -> DataFrame:
    """Events of the listed patients, with the patient uid."""
    chosen = patients_by_uid(patients, uids).select("patient_id", F.col("uid").alias("patient_uid"))
    enr = enrollments.select("enrollment_id", "patient_id").join(chosen, "patient_id")
    return events.join(enr, "enrollment_id")


def purge_patient_events(events: DataFrame, enrollments: DataFrame, patients: DataFrame,
                         uids: DataFrame) -> DataFrame:
    """The events table without any event of the listed patients."""
    chosen = patients_by_uid(patients, uids).select("patient_id")
    enr = enrollments.select("enrollment_id", "patient_id").join(chosen, "patient_id", "left_semi")
    return events.join(enr.select("enrollment_id"), "enrollment_id", "left_anti")


def explode_data_values(events: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per event and payload element (the typed payload's last copy of each key)."""
    return events.select("event_id", "stage_id", F.explode(payload).alias("data_element", "_e")).select(
        "event_id", "stage_id", "data_element", F.col("_e.value").alias("value"),
        F.col("_e.created").alias("created"), F.col("_e.lastUpdated").alias("last_updated"),
        F.col("_e.providedElsewhere").alias("provided_elsewhere"))
