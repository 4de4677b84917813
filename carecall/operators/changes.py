"""The change feed: repeated deliveries removed, commit order restored, row images upserted.

Rows of the feed with the same `seq` are deliveries of one committed change.
Upserting the highest-seq image per event is commutative, so the result does
not depend on delivery order or on how the feed is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecall.sources.tables import EVENT_NAMES

CHANGE_COLUMNS = ["seq", "op", "old_status", *EVENT_NAMES]


def clean_change_feed(changes: DataFrame, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """One row per committed change: the change, its first delivery time and the number of copies.

    Copies describe one change, so a field one copy lost (NULL) is taken from
    the earliest other copy that has it.
    """
    fields = [c for c in columns if c != "seq"]
    first_known = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("captured_at"))).alias(c) for c in fields]
    return (changes.groupBy("seq")
            .agg(*first_known, F.min("captured_at").alias("first_captured_at"), F.count(F.lit(1)).alias("copies"))
            .select("seq", *fields, "first_captured_at", "copies"))


def latest_images(changes: DataFrame, max_seq: int | None = None) -> DataFrame:
    """Per event, the row image of its highest-seq change (up to `max_seq` when given), with that
    seq and its first delivery time.

    Takes the delivered feed: copies of a change are merged first. Both steps
    group by event, so one shuffle on `event_id` serves them.
    """
    if max_seq is not None:
        changes = changes.where(F.col("seq") <= F.lit(max_seq))
    fields = [c for c in EVENT_NAMES if c != "event_id"]
    first_known = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("captured_at"))).alias(c) for c in fields]
    merged = changes.repartition("event_id").groupBy("event_id", "seq").agg(
        *first_known, F.min("captured_at").alias("captured_at"))
    image = F.struct(*[F.col(c) for c in fields + ["captured_at"]])
    return (merged.groupBy("event_id").agg(F.max_by(image, F.col("seq")).alias("_i"), F.max("seq").alias("seq"))
            .select("event_id", *[F.col("_i")[c].alias(c) for c in fields], "seq", F.col("_i.captured_at")))


def apply_images(events: DataFrame, images: DataFrame) -> DataFrame:
    """Upsert row images into the events table by event id."""
    kept = events.join(images.select("event_id"), "event_id", "left_anti")
    return kept.select(*EVENT_NAMES).unionByName(images.select(*EVENT_NAMES))


def apply_event_changes(events: DataFrame, changes: DataFrame, max_seq: int | None = None) -> DataFrame:
    """The events table with the feed applied (up to `max_seq` when given)."""
    return apply_images(events, latest_images(changes, max_seq))


def feed_gaps(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that do not continue their event's history, the sign that the feed lost a change.

    An insert of an event that is known, an update of one that is not, or an
    update from another status than the one the event last had. One event has
    few changes, so each window is small.
    """
    history = Window.partitionBy("event_id").orderBy("seq")
    snapshot = events.groupBy("event_id").agg(F.max(F.struct("status")).alias("_snapshot"))
    checked = (clean_change_feed(changes).select("seq", "op", "event_id", "old_status", "status")
               .join(snapshot, "event_id", "left")
               .withColumn("_before", F.coalesce(F.lag(F.struct("status")).over(history), F.col("_snapshot")))
               .withColumn("known_status", F.col("_before.status")))
    known, insert, update = F.col("_before").isNotNull(), F.col("op") == "INSERT", F.col("op") == "UPDATE"
    problem = (F.when(insert & known, F.lit("known_event")).when(update & ~known, F.lit("unknown_event"))
               .when(update & ~F.col("old_status").eqNullSafe(F.col("known_status")), F.lit("status_gap")))
    return checked.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "seq", "event_id", "problem", "old_status", "known_status")


def lower_median(spark: SparkSession, values: DataFrame, column: str, relative_error: float = 1e-4) -> int | None:
    """Exact lower median of the distinct values of a column, without sorting them in one task.

    Approximate quantiles bracket the target rank; only the values inside the
    bracket (about `4 * relative_error` of them) are ranked exactly.
    """
    distinct = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    n = distinct.count()
    if n == 0:
        return None
    k = (n - 1) // 2  # 0-based rank of the lower median
    p = (k + 0.5) / n
    margin = 2 * relative_error
    while True:
        lo, hi = distinct.approxQuantile("v", [max(0.0, p - margin), min(1.0, p + margin)], relative_error)
        below = distinct.where(F.col("v") < F.lit(lo)).count()
        window = distinct.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        inside = window.count()
        if below <= k < below + inside:
            row = (window.orderBy("v").offset(k - below).limit(1).collect())
            return row[0][0]
        if margin >= 1.0:
            raise RuntimeError("could not bracket the median")
        margin = min(1.0, margin * 4)


def update_event_payloads(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Replace the payload text of events by id (`patches`: event_id, data); every other column,
    `updated_at` included, stays."""
    new = patches.select("event_id", F.col("data").alias("_patch"), F.lit(True).alias("_hit"))
    return (events.join(new, "event_id", "left")
            .withColumn("data", F.when(F.col("_hit").isNotNull(), F.col("_patch")).otherwise(F.col("data")))
            .select(*EVENT_NAMES))
