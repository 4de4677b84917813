"""Declared schemas of the tracker tables and their Parquet reader.

Schemas are always declared, never inferred. Times are wall-clock times
without a zone (`timestamp_ntz`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecall.functions.payload import with_parsed_payload

_NTZ = T.TimestampNTZType()

EVENT_COLUMNS = [
    T.StructField("event_id", T.LongType(), False),
    T.StructField("enrollment_id", T.LongType(), False),
    T.StructField("stage_id", T.LongType(), False),
    T.StructField("status", T.StringType()),
    T.StructField("due_at", _NTZ),
    T.StructField("occurred_at", _NTZ),
    T.StructField("created_at", _NTZ),
    T.StructField("updated_at", _NTZ),
    T.StructField("deleted", T.BooleanType(), False),
    T.StructField("data", T.StringType()),
]
EVENT_NAMES = [f.name for f in EVENT_COLUMNS]

SCHEMAS: dict[str, T.StructType] = {
    "tracker_events": T.StructType(EVENT_COLUMNS),
    "event_changes": T.StructType(
        [
            T.StructField("seq", T.LongType(), False),
            T.StructField("op", T.StringType(), False),
            T.StructField("old_status", T.StringType()),
            T.StructField("captured_at", _NTZ, False),
        ]
        + EVENT_COLUMNS
    ),
    "event_documents": T.StructType(
        [
            T.StructField("document_id", T.LongType(), False),
            T.StructField("received_at", _NTZ, False),
            T.StructField("body", T.StringType(), False),
        ]
    ),
    "enrollments": T.StructType(
        [
            T.StructField("enrollment_id", T.LongType(), False),
            T.StructField("patient_id", T.LongType(), False),
            T.StructField("status", T.StringType(), False),
            T.StructField("created_at", _NTZ, False),
        ]
    ),
    "patients": T.StructType(
        [
            T.StructField("patient_id", T.LongType(), False),
            T.StructField("uid", T.StringType(), False),
            T.StructField("org_unit_uid", T.StringType(), False),
            T.StructField("created_at", _NTZ, False),
        ]
    ),
    "attribute_values": T.StructType(
        [
            T.StructField("patient_id", T.LongType(), False),
            T.StructField("attribute_id", T.LongType(), False),
            T.StructField("value", T.StringType()),
            T.StructField("created_at", _NTZ, False),
            T.StructField("updated_at", _NTZ, False),
            T.StructField("stored_by", T.StringType()),
        ]
    ),
    "program_stages": T.StructType(
        [
            T.StructField("stage_id", T.LongType(), False),
            T.StructField("uid", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("program_uid", T.StringType(), False),
        ]
    ),
    "tracked_attributes": T.StructType(
        [
            T.StructField("attribute_id", T.LongType(), False),
            T.StructField("uid", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
        ]
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One tracker table from `<root>/<name>.parquet` (a file or a folder of files)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TrackerTables:
    """The tracker tables of one database snapshot, plus its change feed."""

    events: DataFrame
    changes: DataFrame
    documents: DataFrame
    enrollments: DataFrame
    patients: DataFrame
    attribute_values: DataFrame
    stages: DataFrame
    attributes: DataFrame

    def with_events(self, events: DataFrame) -> "TrackerTables":
        return TrackerTables(events, self.changes, self.documents, self.enrollments, self.patients,
                             self.attribute_values, self.stages, self.attributes)

    def with_attribute_values(self, values: DataFrame) -> "TrackerTables":
        return TrackerTables(self.events, self.changes, self.documents, self.enrollments, self.patients,
                             values, self.stages, self.attributes)


def read_tracker_tables(spark: SparkSession, root: str) -> TrackerTables:
    """All tracker tables under `root`, with declared schemas. Nothing is read until used."""
    return TrackerTables(
        events=read_table(spark, root, "tracker_events"),
        changes=read_table(spark, root, "event_changes"),
        documents=read_table(spark, root, "event_documents"),
        enrollments=read_table(spark, root, "enrollments"),
        patients=read_table(spark, root, "patients"),
        attribute_values=read_table(spark, root, "attribute_values"),
        stages=read_table(spark, root, "program_stages"),
        attributes=read_table(spark, root, "tracked_attributes"),
    )


def resolve_id(dimension: DataFrame, uid: str, id_column: str) -> int | None:
    """Id of a stage or attribute uid, from a metadata table of a handful of rows.

    The uid-to-id lookup runs once on the small, fixed metadata table, so the
    event scans can filter on a literal id that Parquet pushes down to its row
    groups. An unknown uid gives None, which matches nothing.
    """
    rows = dimension.where(F.col("uid") == F.lit(uid)).select(id_column).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"uid {uid!r} names more than one row")
    return rows[0][0] if rows else None


def id_is(column: str, value: int | None):
    """Filter on a resolved id; an unresolved (None) id keeps no row."""
    if value is None:
        return F.lit(False)
    return F.col(column) == F.lit(value)


def with_payload(events: DataFrame, text_column: str = "data", name: str = "payload") -> DataFrame:
    """Add the typed payload map parsed from the JSON text column."""
    return with_parsed_payload(events, text_column, name)
