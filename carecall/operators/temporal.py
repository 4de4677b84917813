"""As-of and interval joins over each enrollment's irregular event series.

Spark has no native as-of join, and a range condition inside an equi-join is
quadratic per key. These operators instead cut each key's timeline into
time segments:

* the distinct times of one (key, segment) are ordered inside a small window,
  where a segment is a calendar day (day-grain rules) or a fixed time bucket, an
  hour by default (time-grain rules);
* what earlier segments contribute is carried in from a per-(key, segment)
  aggregate, whose size per key is bounded by the number of segments in the
  time span, not by the number of rows.

So a key that holds a large share of all rows is spread over (key, segment)
partitions, and no single task ever holds a whole key's history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecall.functions.time import month_index

_PROBE, _POINT = 0, 1


def latest_point_before_day(probes: DataFrame, points: DataFrame, key: str, probe_day: Column,
                            point_day: Column, point_value: Column, out: str) -> DataFrame:
    """Backward as-of join at day grain.

    For each probe row, `out` is the greatest `point_value` among points of the
    same key whose day is strictly before the probe's day (NULL when none).
    Make `point_value` a struct that starts with the ordering field (for
    example `struct(due_at, event_id)`) to pick the latest point.
    """
    point_days = (points.select(F.col(key), point_day.alias("_day"), point_value.alias("_v"))
                  .where(F.col("_day").isNotNull())
                  .groupBy(key, "_day").agg(F.max("_v").alias("_v")))
    probe_rows = probes.withColumn("_day", probe_day)
    probe_days = probe_rows.where(F.col("_day").isNotNull()).select(key, "_day").distinct()
    timeline = (point_days.withColumn("_kind", F.lit(_POINT))
                .unionByName(probe_days.withColumn("_v", F.lit(None).cast(point_days.schema["_v"].dataType))
                             .withColumn("_kind", F.lit(_PROBE))))
    # Probes sort before points of the same day, so the frame ends on strictly earlier days.
    earlier = Window.partitionBy(key).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    answers = (timeline.withColumn(out, F.max("_v").over(earlier))
               .where(F.col("_kind") == _PROBE).select(key, "_day", out))
    return probe_rows.join(answers, [key, "_day"], "left").drop("_day")


def time_segment(ts: Column, minutes: int) -> Column:
    """Integer bucket of `minutes` width; a pure function of the wall-clock time (no zone)."""
    per_day = 1440 // minutes
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return F.unix_date(ts.cast("date")).cast("bigint") * per_day + F.floor(minute_of_day / minutes).cast("bigint")


def _at_instants(probes: DataFrame, probe_time: str, points: DataFrame, key: str, out: str, pick: Callable[[str], Column],
                 backward: bool, inclusive: bool, segment_minutes: int) -> DataFrame:
    """`probes` with `out`: the `pick` of the values `_v` of all points (key, _t, _v) on one side of the probe time.

    Only distinct (key, instant) rows are ordered, and the answers are joined
    back, so neither repeated times nor wide rows make a window larger. Rows are
    dealt by (key, segment) once, which serves every step within a segment.
    """
    asked = probes.select(key, F.col(probe_time).alias("_t"), F.lit(None).cast(points.schema["_v"].dataType).alias("_v"),
                          F.lit(True).alias("_asked"))
    instants = (points.withColumn("_asked", F.lit(False)).unionByName(asked).where(F.col("_t").isNotNull())
                .withColumn("_seg", time_segment(F.col("_t"), segment_minutes)).repartition(key, "_seg")
                .groupBy(key, "_seg", "_t").agg(pick("_v").alias("_v"), F.max("_asked").alias("_asked")))

    def along(column: str) -> Column:
        return F.col(column).asc() if backward else F.col(column).desc()

    in_segment = Window.partitionBy(key, "_seg").orderBy(along("_t")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    other_segments = Window.partitionBy(key).orderBy(along("_seg")).rowsBetween(Window.unboundedPreceding, -1)
    carry = (instants.groupBy(key, "_seg").agg(pick("_v").alias("_v"))
             .select(key, "_seg", pick("_v").over(other_segments).alias("_carry")))
    answers = (instants.withColumn("_here", pick("_v").over(in_segment)).where("_asked").join(carry, [key, "_seg"], "left")
               .select(key, F.col("_t").alias(probe_time), F.coalesce("_here", "_carry").alias(out)))
    return probes.join(answers, [key, probe_time], "left").select(*probes.columns, out)


def latest_instant_before(probes: DataFrame, points: DataFrame, key: str, probe_time: str,
                          point_time: str, out: str, inclusive: bool = False,
                          segment_minutes: int = 60) -> DataFrame:
    """Backward as-of join at full time precision.

    For each probe row, `out` is the latest point time of the same key that is
    strictly before the probe time (or at or before it when `inclusive`).
    Probes with a NULL time get NULL.
    """
    instants = points.select(F.col(key), F.col(point_time).alias("_t"), F.col(point_time).alias("_v"))
    return _at_instants(probes, probe_time, instants, key, out, F.max, True, inclusive, segment_minutes)


def earliest_point_from(probes: DataFrame, points: DataFrame, key: str, probe_time: str, point_time: str,
                        point_value: Column, out: str, segment_minutes: int = 60) -> DataFrame:
    """Forward as-of join: for each probe, the least `point_value` among points of the same key
    at or after the probe time (make `point_value` a struct that starts with the time)."""
    instants = points.select(F.col(key), F.col(point_time).alias("_t"), point_value.alias("_v"))
    return _at_instants(probes, probe_time, instants, key, out, F.min, False, True, segment_minutes)


def first_per_month(call_rows: DataFrame, keys: list[str], time: str = "call_at", id_col: str = "call_id") -> DataFrame:
    """Earliest call per key and calendar month (ties: lowest id), with the month's call count."""
    month = F.trunc(F.col(time).cast("date"), "month")
    return (call_rows.where(F.col(time).isNotNull()).withColumn("month", month)
            .groupBy(*keys, "month")
            .agg(F.min(F.struct(F.col(time).alias("at"), F.col(id_col).alias("id"))).alias("_first"),
                 F.count(F.lit(1)).alias("calls"))
            .select(*keys, "month", F.col("_first.id").alias(id_col), F.col("_first.at").alias(time), "calls"))


def attributed_call(call_rows: DataFrame, keys: list[str], carry: list[str], time: str = "call_at",
                    id_col: str = "call_id") -> DataFrame:
    """The first call of the latest month per key: one partial aggregation.

    Orders calls by (month descending, time, id) and keeps the first; the
    `carry` columns of the winning call come along in a struct.
    """
    month = month_index(F.col(time).cast("date"))
    order = F.struct((-month).alias("m"), F.col(time).alias("at"), F.col(id_col).alias("id"))
    payload = F.struct(*[F.col(c) for c in [id_col, time] + carry])
    return (call_rows.where(F.col(time).isNotNull())
            .groupBy(*keys).agg(F.min_by(payload, order).alias("_call"))
            .select(*keys, *[F.col("_call")[c].alias(c) for c in [id_col, time] + carry]))


def latest_by_key(rows: DataFrame, keys: list[str], order: Column, value_cols: list[str]) -> DataFrame:
    """Top-1 per key by `order` (largest wins), as an aggregation rather than a window."""
    value = F.struct(*[F.col(c) for c in value_cols])
    return (rows.groupBy(*keys).agg(F.max_by(value, order).alias("_top"))
            .select(*keys, *[F.col("_top")[c].alias(c) for c in value_cols]))


def value_before(rows: DataFrame, key: str, order: str, value: str, out: str, slice_bits: int = 10) -> DataFrame:
    """`rows` with `out`: the `value` of the key's row before, by the whole number `order`; NULL for its first.

    `value` is never NULL. The range of `order` is cut into up to 2^slice_bits
    slices, and only rows of one slice are ordered together, so a key with very
    many rows is spread out.
    """
    low, high = rows.agg(F.min(order), F.max(order)).first()
    sliced = rows.withColumn("_slice", F.shiftright(F.col(order) - F.lit(low or 0), max(((high or 0) - (low or 0)).bit_length() - slice_bits, 0)))
    last = sliced.groupBy(key, "_slice").agg(F.max_by(value, order).alias("_last"))
    carried = last.select(key, "_slice", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice")).alias("_carried"))
    here = sliced.withColumn("_here", F.lag(value).over(Window.partitionBy(key, "_slice").orderBy(order)))
    return here.join(carried, [key, "_slice"]).withColumn(out, F.coalesce("_here", "_carried")).drop("_slice", "_here", "_carried")
