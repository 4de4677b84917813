"""Event documents as a client posts and reads them, turned into and out of event rows.

A posted document names a stage uid, a patient uid, dates as text and a list
of data values. Ingestion resolves the uids to ids, types the dates and
the values, and sets aside every document that cannot become an event,
with the first reason that applies:

``malformed`` (not a JSON object), ``unknown_stage``, ``unknown_patient``,
``no_active_enrollment``, ``bad_date`` and ``retry`` (the same body as an
earlier-received document).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecall.functions.payload import PAYLOAD_TYPE, is_json_object, quoted_numbers
from carecall.sources.tables import EVENT_NAMES

DOCUMENT_TYPE = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("programStage", T.StringType()),
        T.StructField("trackedEntityInstance", T.StringType()),
        T.StructField("orgUnit", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("eventDate", T.StringType()),
        T.StructField("dueDate", T.StringType()),
        T.StructField("dataValues", T.ArrayType(T.StructType([
            T.StructField("dataElement", T.StringType()),
            T.StructField("value", T.StringType()),
        ]))),
    ]
)

_DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,3})?)?$"

REASONS = ("malformed", "unknown_stage", "unknown_patient", "no_active_enrollment", "bad_date", "retry")


def parse_date_text(text: Column) -> Column:
    """`yyyy-MM-dd` with an optional `THH:mm:ss[.fff]` as a zone-less timestamp; NULL if invalid."""
    day = F.try_to_date(F.regexp_extract(text, _DATE_TEXT, 1), "yyyy-MM-dd")
    has_time = F.regexp_extract(text, _DATE_TEXT, 2) != ""
    hour = F.regexp_extract(text, _DATE_TEXT, 3).cast("int")
    minute = F.regexp_extract(text, _DATE_TEXT, 4).cast("int")
    fraction = F.regexp_extract(text, _DATE_TEXT, 6)
    seconds = F.concat(F.regexp_extract(text, _DATE_TEXT, 5), fraction)
    time_ok = (hour < 24) & (minute < 60) & (F.regexp_extract(text, _DATE_TEXT, 5).cast("int") < 60)
    at_midnight = day.cast("timestamp_ntz")
    with_time = at_midnight + F.make_dt_interval(F.lit(0), hour, minute, seconds.cast("decimal(18,6)"))
    return (F.when(~text.rlike(_DATE_TEXT) | day.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(~has_time, at_midnight)
            .when(time_ok, with_time))


def _parsed(documents: DataFrame) -> DataFrame:
    return documents.select(
        "document_id", "received_at", "body",
        F.from_json(quoted_numbers(F.col("body")), DOCUMENT_TYPE).alias("doc"),
        is_json_object(F.col("body")).alias("_is_object"))


def _active_enrollments(enrollments: DataFrame) -> DataFrame:
    """Each patient's latest ACTIVE enrollment (by created_at, ties: highest id)."""
    return (enrollments.where(F.col("status") == "ACTIVE").groupBy("patient_id")
            .agg(F.max(F.struct("created_at", "enrollment_id")).alias("_e"))
            .select("patient_id", F.col("_e.enrollment_id").alias("enrollment_id")))


def classify_documents(documents: DataFrame, stages: DataFrame, patients: DataFrame,
                       enrollments: DataFrame, detect_retries: bool = True) -> DataFrame:
    """Every document with its resolved ids, typed fields and `reason` (NULL when accepted).

    Without `detect_retries`, copies of an accepted document are accepted too.
    """
    docs = _parsed(documents)
    stage_ids = stages.select(F.col("uid").alias("_stage_uid"), "stage_id")
    patient_ids = patients.select(F.col("uid").alias("_patient_uid"), "patient_id")
    resolved = (docs.withColumn("_stage_uid", F.col("doc.programStage"))
                .withColumn("_patient_uid", F.col("doc.trackedEntityInstance"))
                .join(F.broadcast(stage_ids), "_stage_uid", "left")  # fixed metadata table of a few rows
                .join(patient_ids, "_patient_uid", "left")
                .join(_active_enrollments(enrollments), "patient_id", "left"))
    event_date, due_text = F.col("doc.eventDate"), F.coalesce(F.col("doc.dueDate"), F.col("doc.eventDate"))
    typed = (resolved.withColumn("occurred_at", parse_date_text(event_date))
             .withColumn("due_at", parse_date_text(due_text)))
    dates_ok = due_text.isNotNull() & F.col("due_at").isNotNull() & (
        event_date.isNull() | F.col("occurred_at").isNotNull())
    reason = (F.when(~F.col("_is_object") | F.col("doc").isNull(), F.lit("malformed"))
              .when(F.col("stage_id").isNull(), F.lit("unknown_stage"))
              .when(F.col("patient_id").isNull(), F.lit("unknown_patient"))
              .when(F.col("enrollment_id").isNull(), F.lit("no_active_enrollment"))
              .when(~dates_ok, F.lit("bad_date")))
    checked = typed.withColumn("reason", reason)
    if not detect_retries:
        return checked
    # Among copies of one accepted body, the first received (then lowest id) is kept.
    first = (checked.where(F.col("reason").isNull()).groupBy("body")
             .agg(F.min(F.struct("received_at", "document_id")).alias("_first")))
    checked = checked.join(first, "body", "left")
    is_retry = F.col("_first").isNotNull() & (F.struct("received_at", "document_id") != F.col("_first"))
    return checked.withColumn("reason", F.when(F.col("reason").isNull() & is_retry, F.lit("retry"))
                              .otherwise(F.col("reason")))


def data_values_map(doc: Column) -> Column:
    """`dataValues` as a map from element to value text; the last repeat of an element wins."""
    entries = F.filter(F.coalesce(doc["dataValues"], F.array()), lambda e: e["dataElement"].isNotNull())
    keys = F.transform(entries, lambda e: e["dataElement"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))),
                                                              e["dataElement"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["dataElement"], e["value"])))


def event_fields(documents: DataFrame) -> DataFrame:
    """Accepted documents with the fields that their events get besides those posted.

    A document's event has the negative of the document's id. The tracker itself
    only gives out positive ids, so neither its events nor those that its change
    feed brings later can take the same one, and a rerun gives the same ids.
    """
    return documents.select(
        "document_id", (-F.col("document_id")).alias("event_id"), "enrollment_id", "stage_id", "status", "due_at", "occurred_at",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"), F.lit(False).alias("deleted"), "data_values")


def ingest_event_documents(classified: DataFrame) -> DataFrame:
    """Accepted documents as event rows."""
    accepted = classified.where(F.col("reason").isNull())
    return event_fields(accepted.withColumn("status", F.col("doc.status")).withColumn("data_values", data_values_map(F.col("doc"))))


def as_events(accepted: DataFrame) -> DataFrame:
    """Accepted documents as rows of the events table, with their values as payload text."""
    data = F.to_json(F.transform_values("data_values", lambda _k, v: F.struct(v.alias("value"))))
    return accepted.select(*[c for c in EVENT_NAMES if c != "data"], data.alias("data"))


def rejected_event_documents(classified: DataFrame) -> DataFrame:
    """The quarantine: every document that does not become an event, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select("document_id", "reason")


def export_event_documents(events: DataFrame, stages: DataFrame, enrollments: DataFrame,
                           patients: DataFrame) -> DataFrame:
    """Events rendered as the documents a client reads back (expects the typed `payload`)."""
    stage_uids = stages.select("stage_id", F.col("uid").alias("program_stage"))
    owners = enrollments.select("enrollment_id", "patient_id").join(
        patients.select("patient_id", F.col("uid").alias("tracked_entity_instance")), "patient_id")
    values = F.array_sort(F.transform(
        F.map_entries(F.coalesce(F.col("payload"), F.create_map().cast(PAYLOAD_TYPE))),
        lambda e: F.struct(e["key"].alias("dataElement"), e["value"]["value"].alias("value"))))
    rendered = events.join(F.broadcast(stage_uids), "stage_id", "left").select(  # fixed metadata table of a few rows
        "event_id", "enrollment_id", "program_stage", "status", F.date_format("occurred_at", "yyyy-MM-dd").alias("event_date"),
        F.date_format("due_at", "yyyy-MM-dd").alias("due_date"), values.alias("data_values"))
    # Only the short owner rows are held in memory; a sort would hold the documents of a large enrollment.
    return rendered.join(owners.hint("shuffle_hash"), "enrollment_id", "left").select(
        "event_id", "program_stage", "tracked_entity_instance", "status", "event_date", "due_date", "data_values")


def write_event_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document per event into a new folder of JSON-lines files."""
    documents.write.mode("errorifexists").json(path)
