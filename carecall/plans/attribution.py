"""Which call brought a patient back to a visit, and the visit enrichment built on it.

For an attended visit (ACTIVE or COMPLETED with an occurred time) the
previous time is the latest earlier occurred time of any visit-stage event of
the enrollment. The calls that count lie in `[previous time, visit time)`, and
the attributed call is the first call of the latest month among them.

Plan: every call gets its *floor instant* (the latest visit-stage time at or
before it) through a day-segmented as-of join. The calls of one interval are
then exactly the calls whose floor instant equals the visit's previous time,
so the attributed call is one aggregation keyed by (enrollment, floor
instant), joined to the visits on (enrollment, previous time). There is no
per-visit window and no range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import (
    PAYLOAD_TYPE,
    bind_once,
    data_value,
    members_text,
    merge_payloads,
    merged_text,
    parse_payload,
    payload_element,
    sorted_keys,
)
from carecall.functions.time import iso_text
from carecall.operators import cohorts
from carecall.operators.temporal import attributed_call, latest_instant_before
from carecall.plans.context import ProgramIds
from carecall.sources.tables import id_is


def _visit_instants(events: DataFrame, ids: ProgramIds) -> DataFrame:
    return events.where(id_is("stage_id", ids.visit_stage) & F.col("occurred_at").isNotNull()).select(
        "enrollment_id", "occurred_at")


def previous_visits(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG,
                    extra: list[str] | None = None) -> DataFrame:
    """Attended visits with their previous visit time (NULL for a first visit)."""
    attended = (cohorts.attended_visits(events, ids.visit_stage, cfg).where(F.col("occurred_at").isNotNull())
                .select(F.col("event_id").alias("visit_id"), "enrollment_id",
                        F.col("occurred_at").alias("visit_at"), *(extra or [])))
    return latest_instant_before(attended, _visit_instants(events, ids), "enrollment_id", "visit_at",
                                 "occurred_at", "previous_visit_at", inclusive=False)


def calls_with_floor(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calls with an occurred time, each with the latest visit-stage time at or before it."""
    call_rows = (cohorts.calls(events, ids.call_stage).where(F.col("occurred_at").isNotNull())
                 .select(F.col("event_id").alias("call_id"), "enrollment_id",
                         F.col("occurred_at").alias("call_at"),
                         F.col("created_at").alias("call_created_at"),
                         F.col("updated_at").alias("call_updated_at")))
    return latest_instant_before(call_rows, _visit_instants(events, ids), "enrollment_id", "call_at",
                                 "occurred_at", "floor_at", inclusive=True)


def calls_between_visits(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Interval join: (attended visit, call) pairs with previous time <= call time < visit time."""
    visits = previous_visits(events, ids, cfg).where(F.col("previous_visit_at").isNotNull())
    floored = calls_with_floor(events, ids, cfg).where(F.col("floor_at").isNotNull())
    return visits.join(
        floored.withColumnRenamed("floor_at", "previous_visit_at"), ["enrollment_id", "previous_visit_at"])


def attributed_calls(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG,
                     visit_extra: list[str] | None = None) -> DataFrame:
    """Attended visits with the id and times of their attributed call (visits without one are dropped).

    Only times decide, so no payload is read or moved.
    """
    visits = previous_visits(events, ids, cfg, visit_extra).where(F.col("previous_visit_at").isNotNull())
    floored = calls_with_floor(events, ids, cfg).where(F.col("floor_at").isNotNull())
    winners = attributed_call(floored, ["enrollment_id", "floor_at"], carry=["call_created_at", "call_updated_at"])
    return visits.join(winners.withColumnRenamed("floor_at", "previous_visit_at"), ["enrollment_id", "previous_visit_at"])


def visit_call_attribution(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG,
                           visit_extra: list[str] | None = None) -> DataFrame:
    """`attributed_calls` with the call's payload and result."""
    payloads = cohorts.calls(events, ids.call_stage).select(F.col("event_id").alias("call_id"), F.col("payload").alias("call_payload"))
    return attributed_calls(events, ids, cfg, visit_extra).join(payloads, "call_id").withColumn(
        "call_result", data_value("call_payload", cfg.call_result_element))


def first_call_stamp(time, created, updated):
    """The first-call entry: the call's time, creation and update as ISO text, not provided elsewhere."""
    return F.struct(iso_text(time).alias("value"), iso_text(created).alias("created"),
                    iso_text(updated).alias("lastUpdated"), F.lit(False).alias("providedElsewhere"))


def _same_payload(a, b):
    return F.coalesce(F.array_sort(F.map_entries(a)) == F.array_sort(F.map_entries(b)), F.lit(False)) | (
        a.isNull() & b.isNull())


def enrich_visits(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG,
                  all_stages: bool = False, attributed: DataFrame | None = None) -> DataFrame:
    """Visit enrichment over the events table.

    OVERDUE visits (or events of every stage, with `all_stages`) become
    SCHEDULE. Each attended visit with an attributed call whose payload is a
    JSON object gets the visit's elements, then all the call's elements, then
    the first-call stamp (later ones win). Returns every event with `status`,
    `payload` as they are afterwards, plus `call_id`, `first_call_date` and a
    `changed` flag; `updated_at` is left alone. `attributed` has the events'
    `attributed_calls` where they are known already.
    """
    attributed = attributed_calls(events, ids, cfg) if attributed is None else attributed
    texts = cohorts.calls(events, ids.call_stage).select(F.col("event_id").alias("call_id"), F.col("data").alias("_call_data"))
    matched = attributed.join(texts, "call_id").select(
        F.col("visit_id").alias("event_id"), F.col("call_id").alias("_call_id"), "call_at", "call_created_at", "call_updated_at", "_call_data")
    stamp = F.create_map(F.lit(cfg.first_call_element),
                         first_call_stamp(F.col("call_at"), F.col("call_created_at"), F.col("call_updated_at")))

    def merged(old: Column) -> Column:
        new = bind_once(parse_payload("_call_data"), lambda call: F.when(
            call.isNotNull(), merge_payloads(merge_payloads(old, call), stamp).cast(PAYLOAD_TYPE)))
        return bind_once(new, lambda p: F.when(p.isNotNull(), F.struct(p.alias("payload"), (~_same_payload(p, old)).alias("changed"))))

    # Payloads are read after the join, for visits with a call only. As the output of a generator they are
    # not computed again in filters.
    joined = events.drop("payload").join(matched, "event_id", "left").withColumn("_merged", F.explode_outer(F.array(
        F.when(F.col("_call_id").isNotNull(), bind_once(parse_payload("data"), merged)))))
    hit = F.col("_merged").isNotNull()
    normalized = cohorts.normalize_overdue(joined.withColumn("old_status", F.col("status")), cfg, ids.visit_stage, all_stages)
    return (normalized.withColumn("payload", F.when(hit, F.col("_merged.payload")).otherwise(parse_payload("data")))
            .withColumn("call_id", F.when(hit, F.col("_call_id")))
            .withColumn("first_call_date", F.when(hit, iso_text("call_at")))
            .withColumn("payload_changed", F.coalesce("_merged.changed", F.lit(False)))
            .withColumn("changed", ~F.col("status").eqNullSafe(F.col("old_status")) | F.col("payload_changed"))
            .drop("call_at", "call_created_at", "call_updated_at", "_call_id", "_call_data", "_merged"))


def enrichment_changes(enriched: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per changed event: status, the merged call, its date, the sorted payload keys, and the
    `stamp` as JSON text (NULL where the payload stays)."""
    stamp = F.when(F.col("payload_changed"), F.to_json(payload_element("payload", cfg.first_call_element)))
    keys = F.coalesce(sorted_keys(F.col("payload")), F.array().cast("array<string>"))
    return enriched.where("changed").select("event_id", "stage_id", "status", "call_id", "first_call_date",
                                            keys.alias("data_keys"), stamp.alias("stamp"))


def backfill_decisions(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per attended visit: `updated` when its attributed call has a JSON-object payload, else `no_call`."""
    visits = previous_visits(events, ids, cfg)
    attributed = visit_call_attribution(events, ids, cfg).select("visit_id", "call_id", "call_payload")
    return visits.join(attributed, "visit_id", "left").select(
        "visit_id", "call_id",
        F.when(F.col("call_payload").isNotNull(), F.lit("updated")).otherwise(F.lit("no_call")).alias("outcome"))


def backfill_overwrites(events: DataFrame, ids: ProgramIds, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """The element values of visits that enrichment would replace, one row per visit and element."""
    matched = visit_call_attribution(events, ids, cfg, ["payload"]).where(F.col("call_payload").isNotNull())
    stamp = first_call_stamp(F.col("call_at"), F.col("call_created_at"), F.col("call_updated_at"))["value"]
    held = matched.select("visit_id", "call_id", "call_payload", stamp.alias("_stamp"),
                          F.explode("payload").alias("data_element", "_old"))
    is_stamp = F.col("data_element") == cfg.first_call_element
    written = held.where(is_stamp | F.map_contains_key("call_payload", F.col("data_element"))).select(
        "visit_id", "call_id", "data_element", F.col("_old.value").alias("old_value"),
        F.when(is_stamp, F.col("_stamp")).otherwise(F.col("call_payload")[F.col("data_element")]["value"]).alias("new_value"))
    return written.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def with_call_data(changes: DataFrame, events: DataFrame) -> DataFrame:
    """`changes` with `call_data`, the payload text of the merged call."""
    return changes.join(events.select(F.col("event_id").alias("call_id"), F.col("data").alias("call_data")), "call_id", "left")


def events_with_calls(events: DataFrame, changes: DataFrame, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next events table: changed events get their new status, the call's members and the stamp.

    `changes` has event_id, status, stamp (JSON text, NULL where the payload
    stays) and call_data. Members of both payloads stay as they were written,
    and so does the rest of the table.
    """
    members = F.map_filter(members_text(F.col("call_data")), lambda k, _v: k != cfg.first_call_element)
    patch = F.when(F.col("stamp").isNotNull(), F.map_concat(members, F.create_map(F.lit(cfg.first_call_element), F.col("stamp"))))
    new = changes.select("event_id", F.lit(True).alias("_hit"), F.col("status").alias("_status"), patch.alias("_patch"))
    return (events.join(new, "event_id", "left")
            .withColumn("status", F.when(F.col("_hit").isNotNull(), F.col("_status")).otherwise(F.col("status")))
            .withColumn("data", F.when(F.col("_patch").isNotNull(), merged_text(F.col("data"), F.col("_patch")))
                        .otherwise(F.col("data")))
            .select(*events.columns))
