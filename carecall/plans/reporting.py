"""Programme indicators built from the follow-up jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import data_value
from carecall.functions.time import month_start, to_day
from carecall.operators import cohorts
from carecall.operators.temporal import earliest_point_from, latest_point_before_day
from carecall.plans.attribution import visit_call_attribution
from carecall.plans.context import ProgramIds
from carecall.plans.first_call import call_rows
from carecall.sources.tables import TrackerTables, id_is


def call_outcomes_by_facility(tables: TrackerTables, events: DataFrame, ids: ProgramIds,
                              cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per facility and calendar month of the call: the overdue-call funnel.

    `calls` made (with an occurred time), `reached_overdue` (calls made while
    the patient had missed the latest visit due before that day), the results
    (`agreed`, `reminded`, `removed`), and `returned`: patients whom a call of
    that month brought back to a visit. The facility is the patient's org unit.
    Counts are combined by (enrollment, month) before the join to patients.
    """
    visits = events.where(id_is("stage_id", ids.visit_stage) & ~F.col("deleted") & F.col("due_at").isNotNull())
    came = F.when(F.col("status").isin(*cfg.attended_statuses), F.col("occurred_at"))
    calls = call_rows(events, ids).where(F.col("call_at").isNotNull())
    met = latest_point_before_day(calls, visits, "enrollment_id", to_day("call_at"), to_day("due_at"),
                                  F.struct("due_at", "event_id", came.alias("came_at")), "_visit")
    missed = F.col("_visit").isNotNull() & F.coalesce(F.col("_visit.came_at") > F.col("call_at"), F.lit(True))
    result = data_value("call_payload", cfg.call_result_element)
    counts = met.groupBy("enrollment_id", month_start("call_at").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(missed).alias("reached_overdue"),
        F.count_if(result == "AGREE_TO_VISIT").alias("agreed"), F.count_if(result == "REMIND_TO_CALL").alias("reminded"),
        F.count_if(result == cfg.removal_result).alias("removed"))
    back = visit_call_attribution(events, ids, cfg).select("enrollment_id", month_start("call_at").alias("month"), F.lit(True).alias("back")).distinct()
    per_patient = (counts.join(back, ["enrollment_id", "month"], "left").join(tables.enrollments.select("enrollment_id", "patient_id"), "enrollment_id", "left")
                   .groupBy("patient_id", "month").agg(*[F.sum(c).alias(c) for c in counts.columns[2:]], F.count_if("back").alias("_back")))
    return (per_patient.join(tables.patients.select("patient_id", "org_unit_uid"), "patient_id", "left").groupBy("org_unit_uid", "month")
            .agg(*[F.sum(c).alias(c) for c in counts.columns[2:]], F.count_if(F.col("_back") > 0).alias("returned")))


def overdue_call_coverage(tables: TrackerTables, ids: ProgramIds, as_of: dt.date,
                          cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per facility and month: visits that became overdue before `as_of`, and how many got a call in time.

    A visit is overdue when its patient did not attend by the end of the due
    day. A call counts for the latest such visit due before the call's day,
    unless the patient came to a visit in between. An earlier due visit has no
    later next visit, so the latest one alone decides.
    """
    visits = tables.events.where(id_is("stage_id", ids.visit_stage))
    due, attended = to_day("due_at"), F.coalesce(F.col("status").isin(*cfg.attended_statuses), F.lit(False))
    late = F.when(F.col("occurred_at").isNull(), ~attended).otherwise(to_day("occurred_at") > due)
    overdue = visits.where(~F.col("deleted") & (due < F.lit(as_of)) & late).select(
        "event_id", "enrollment_id", "due_at", F.date_add(due, 1).cast("timestamp_ntz").alias("_from"))
    overdue = earliest_point_from(overdue, visits.select("enrollment_id", "occurred_at"), "enrollment_id", "_from",
                                  "occurred_at", F.col("occurred_at"), "next_at")
    calls = cohorts.calls(tables.events, ids.call_stage).where(F.col("occurred_at").isNotNull()).select(
        "enrollment_id", F.col("occurred_at").alias("call_at"))
    reached = latest_point_before_day(calls, overdue, "enrollment_id", to_day("call_at"), due,
                                      F.struct("due_at", "event_id", "next_at"), "_visit")
    reached = reached.where(F.col("_visit").isNotNull() & F.coalesce(F.col("_visit.next_at") > F.col("call_at"), F.lit(True)))
    called = reached.select(F.col("_visit.event_id").alias("event_id")).distinct().withColumn("_called", F.lit(1))
    counts = (overdue.join(called, "event_id", "left").groupBy("enrollment_id", month_start("due_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("overdue_visits"), F.count("_called").alias("called_visits")))
    facility = (tables.enrollments.select("enrollment_id", "patient_id")
                .join(tables.patients.select("patient_id", "org_unit_uid"), "patient_id"))
    return (counts.join(facility, "enrollment_id", "left").groupBy("org_unit_uid", "month")
            .agg(F.sum("overdue_visits").alias("overdue_visits"), F.sum("called_visits").alias("called_visits"))
            .withColumn("coverage", F.col("called_visits") / F.col("overdue_visits")))
