"""Streams whose result is a commutative reduction of the changes (last by seq wins).

Because the reductions (max by seq, min by seq) are commutative and
idempotent, late, repeated and reordered deliveries give the same state as
the whole feed in commit order. They run as streaming aggregations in update
mode: Spark's state store holds the per-key state, and each batch writes only
the keys it changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.functions.payload import data_value, parse_payload
from carecall.functions.rules import status_for_reason
from carecall.operators import changes as feed
from carecall.sources.tables import EVENT_NAMES
from carecall.operators.merge import update_attributes, upsert_attributes
from carecall.plans import working_list
from carecall.plans.context import ProgramIds
from carecall.sources import documents as docs
from carecall.sources.tables import SCHEMAS, TrackerTables, id_is
from carecall.streaming.state import VersionedTable, latest_rows, run_to_end, save_current

_NTZ = T.TimestampNTZType()


def stream_apply_event_changes(spark: SparkSession, tables: TrackerTables, changes: DataFrame,
                               folder: str) -> DataFrame:
    """Merge the streamed feed into the events table; returns the final events table.

    A streaming aggregation per event keeps, in Spark's state store, the image
    of its highest seq (a field one copy lost is taken from another copy of
    that seq). Each batch emits only the events it changed, written as an
    append-only delta, so batch cost follows the batch, not the table. A late
    copy with a lower seq never overwrites a higher one.
    """
    fields = [c for c in EVENT_NAMES if c != "event_id"]
    latest = changes.groupBy("event_id").agg(
        F.max("seq").alias("seq"),
        *[F.max_by(F.col(c), F.struct(F.col("seq"), F.col(c).isNotNull())).alias(c) for c in fields])
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("seq", T.LongType())]
                          + [f for f in SCHEMAS["tracker_events"].fields if f.name != "event_id"])
    deltas = VersionedTable(spark, f"{folder}/images", schema)
    run_to_end(latest, lambda batch, batch_id: deltas.write(batch, batch_id), f"{folder}/checkpoint", "update")
    events = save_current(spark, folder, "stream_apply_event_changes", deltas, {
        "tracker_events": lambda: feed.apply_images(tables.events, latest_rows(deltas.read_all(), "event_id"))})
    return events.get("tracker_events", tables.events)


def stream_working_list(spark: SparkSession, tables: TrackerTables, changes: DataFrame, ids: ProgramIds,
                        folder: str, cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep each patient's working-list state from the streamed feed; returns the final rows.

    Per patient the state store keeps the last write by seq and the first
    write's enrollment creation time. A row's `updated_at` is the time of the
    batch that last wrote it.
    """
    writes = working_list.working_list_writes(changes, ids, cfg).join(
        tables.enrollments.select("enrollment_id", "patient_id", F.col("created_at").alias("enr_created")),
        "enrollment_id")
    state = writes.groupBy("patient_id").agg(
        F.max(F.struct("seq", "value")).alias("_l"),
        F.min(F.struct("seq", "enr_created")).alias("_f"))
    schema = T.StructType([
        T.StructField("patient_id", T.LongType()), T.StructField("last_seq", T.LongType()),
        T.StructField("value", T.StringType()), T.StructField("written_at", _NTZ),
        T.StructField("first_seq", T.LongType()), T.StructField("insert_created_at", _NTZ)])
    deltas = VersionedTable(spark, f"{folder}/writes", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The keys a batch emits are the ones it wrote; the batch's processing time is their write time.
        now = F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
        deltas.write(batch.select("patient_id", F.col("_l.seq").alias("last_seq"), "_l.value", now.alias("written_at"),
                                  F.col("_f.seq").alias("first_seq"),
                                  F.col("_f.enr_created").alias("insert_created_at")), batch_id)

    run_to_end(state, handle, f"{folder}/checkpoint", "update")
    # A later batch may only repeat a write; the first batch that reported it made it.
    final_writes = (deltas.read_all().groupBy("patient_id").agg(
        F.min_by(F.struct("last_seq", "value", "written_at"), F.struct(-F.col("last_seq"), F.col("version"))).alias("_l"),
        F.max_by(F.struct("first_seq", "insert_created_at"), F.col("version")).alias("_f"))
        .select("patient_id", "_l.*", "_f.*"))
    next_values, _ = upsert_attributes(tables.attribute_values, ids.working_list, final_writes, None, cfg.writer)
    saved = save_current(spark, folder, "stream_working_list", deltas, {"attribute_values": lambda: next_values})
    return working_list.working_list_rows(saved.get("attribute_values", tables.attribute_values), ids)


def stream_patient_status(spark: SparkSession, tables: TrackerTables, changes: DataFrame, ids: ProgramIds,
                          folder: str, ops: tuple[str, ...] = ("INSERT",),
                          cfg: ProgramConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patient status from removal calls on the streamed feed (inserted, or also updated).

    Returns one row per written patient: patient_id, old_value (before the
    stream), new_value. The state store keeps each patient's mapped call of
    highest seq.
    """
    calls = changes.where(F.col("op").isin(*ops) & id_is("stage_id", ids.call_stage)).withColumn(
        "payload", parse_payload("data"))
    mapped = (calls.where(data_value("payload", cfg.call_result_element) == cfg.removal_result)
              .withColumn("value", status_for_reason(data_value("payload", cfg.removal_reason_element), cfg))
              .where(F.col("value").isNotNull())
              .join(tables.enrollments.select("enrollment_id", "patient_id"), "enrollment_id"))
    state = mapped.groupBy("patient_id").agg(F.max(F.struct("seq", "value")).alias("_l"))
    schema = T.StructType([T.StructField("patient_id", T.LongType()), T.StructField("seq", T.LongType()),
                           T.StructField("value", T.StringType())])
    deltas = VersionedTable(spark, f"{folder}/status", schema)
    run_to_end(state, lambda batch, batch_id: deltas.write(batch.select("patient_id", "_l.seq", "_l.value"), batch_id),
               f"{folder}/checkpoint", "update")
    next_values, written = update_attributes(tables.attribute_values, ids.patient_status,
                                             latest_rows(deltas.read_all(), "patient_id"))
    save_current(spark, folder, "stream_patient_status", deltas, {"attribute_values": lambda: next_values})
    return written.select("patient_id", "old_value", F.col("value").alias("new_value"))


_CANDIDATE = T.StructType([
    T.StructField("document_id", T.LongType()), T.StructField("received_at", _NTZ),
    T.StructField("body", T.StringType()), T.StructField("enrollment_id", T.LongType()),
    T.StructField("stage_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("due_at", _NTZ), T.StructField("occurred_at", _NTZ),
    T.StructField("data_values", T.MapType(T.StringType(), T.StringType()))])
_REJECTED = T.StructType([T.StructField("document_id", T.LongType()), T.StructField("reason", T.StringType())])


def stream_ingest_documents(spark: SparkSession, tables: TrackerTables, documents: DataFrame,
                            folder: str) -> tuple[DataFrame, DataFrame]:
    """Ingest streamed documents; returns (accepted rows, quarantine with reasons).

    Each batch appends the documents that pass every check (candidates) and
    the rejected ones; per body the earliest received candidate is accepted
    and later copies are retries, whichever batch each copy came in.
    """
    candidates = VersionedTable(spark, f"{folder}/candidates", _CANDIDATE)
    rejected = VersionedTable(spark, f"{folder}/rejected", _REJECTED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = docs.classify_documents(batch, tables.stages, tables.patients, tables.enrollments,
                                          detect_retries=False).cache()
        fresh = checked.where(F.col("reason").isNull()).select(
            "document_id", "received_at", "body", "enrollment_id", "stage_id", F.col("doc.status").alias("status"),
            "due_at", "occurred_at", docs.data_values_map(F.col("doc")).alias("data_values"))
        candidates.write(fresh, batch_id)
        rejected.write(checked.where(F.col("reason").isNotNull()).select("document_id", "reason"), batch_id)
        checked.unpersist()

    run_to_end(documents, handle, f"{folder}/checkpoint")
    all_candidates = candidates.read_all().drop("version")
    first = all_candidates.groupBy("body").agg(F.min(F.struct("received_at", "document_id")).alias("_first"))
    ranked = all_candidates.join(first, "body").withColumn(
        "_retry", F.struct("received_at", "document_id") != F.col("_first"))
    accepted = ranked.where(~F.col("_retry"))
    retries = ranked.where("_retry").select("document_id", F.lit("retry").alias("reason"))
    quarantine = rejected.read_all().drop("version").unionByName(retries)
    saved = save_current(spark, folder, "stream_ingest_documents", candidates, {
        "tracker_events": lambda: tables.events.unionByName(docs.as_events(docs.event_fields(accepted))), "quarantine": lambda: quarantine})
    return accepted.select("document_id", "enrollment_id", "stage_id", "status", "due_at", "occurred_at", "data_values"), saved.get(
        "quarantine", quarantine)
