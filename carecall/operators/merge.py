"""Keyed merges into the patient-attribute table (an entity-attribute-value table).

Each function returns the next version of the whole `attribute_values` table
together with the rows it wrote; the caller saves the version. Writes are
reduced to one per (patient, attribute) before they meet the table, so every
merge is a single join on the patient id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.sources.tables import id_is

_VALUE_COLS = ["patient_id", "attribute_id", "value", "created_at", "updated_at", "stored_by"]


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def _others(values: DataFrame, attribute: int | None) -> DataFrame:
    return values.where(~id_is("attribute_id", attribute)) if attribute is not None else values


def upsert_attributes(values: DataFrame, attribute: int | None, writes: DataFrame, as_of: dt.datetime | None,
                      writer: str) -> tuple[DataFrame, DataFrame]:
    """Insert or update one attribute per patient.

    `writes` has one row per patient: `patient_id`, `value`, `insert_created_at`
    (the `created_at` a new row gets) and optionally `written_at` (the update
    time, else `as_of`). An update keeps `created_at`; both set `updated_at`
    and `stored_by`. Returns (next table, written rows).
    """
    if attribute is None:
        return values, values.limit(0)
    current = values.where(id_is("attribute_id", attribute)).select(
        "patient_id", F.col("value").alias("_old_value"), F.col("created_at").alias("_old_created"),
        F.col("updated_at").alias("_old_updated"), F.col("stored_by").alias("_old_by"), F.lit(True).alias("_exists"))
    written_at = F.col("written_at") if "written_at" in writes.columns else _ts(as_of)
    w = writes.select("patient_id", F.col("value").alias("_new_value"), F.col("insert_created_at"),
                      written_at.alias("_written_at"), F.lit(True).alias("_write"))
    joined = current.join(w, "patient_id", "full")
    wrote = F.col("_write").isNotNull()
    merged = joined.select(
        "patient_id", F.lit(attribute).cast("bigint").alias("attribute_id"),
        F.when(wrote, F.col("_new_value")).otherwise(F.col("_old_value")).alias("value"),
        F.when(F.col("_exists").isNotNull(), F.col("_old_created")).otherwise(F.col("insert_created_at")).alias(
            "created_at"),
        F.when(wrote, F.col("_written_at")).otherwise(F.col("_old_updated")).alias("updated_at"),
        F.when(wrote, F.lit(writer)).otherwise(F.col("_old_by")).alias("stored_by"),
        wrote.alias("_wrote"))
    next_values = _others(values, attribute).select(*_VALUE_COLS).unionByName(merged.select(*_VALUE_COLS))
    return next_values, merged.where("_wrote").select(*_VALUE_COLS)


def update_attributes(values: DataFrame, attribute: int | None, writes: DataFrame, as_of: dt.datetime | None = None,
                      writer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Update existing rows of one attribute; never insert.

    With `as_of`, `updated_at` and `stored_by` are set; without it the audit
    columns stay as they were. Returns (next table, written rows with `old_value`).
    """
    if attribute is None:
        return values, values.limit(0).withColumn("old_value", F.col("value"))
    current = values.where(id_is("attribute_id", attribute))
    w = writes.select("patient_id", F.col("value").alias("_new_value"), F.lit(True).alias("_write"))
    joined = current.join(w, "patient_id", "left")
    wrote = F.col("_write").isNotNull()
    audit = as_of is not None
    merged = joined.select(
        "patient_id", "attribute_id",
        F.when(wrote, F.col("_new_value")).otherwise(F.col("value")).alias("value"),
        "created_at",
        (F.when(wrote, _ts(as_of)).otherwise(F.col("updated_at")) if audit else F.col("updated_at")).alias(
            "updated_at"),
        (F.when(wrote, F.lit(writer)).otherwise(F.col("stored_by")) if audit else F.col("stored_by")).alias(
            "stored_by"),
        F.col("value").alias("old_value"), wrote.alias("_wrote"))
    next_values = _others(values, attribute).select(*_VALUE_COLS).unionByName(merged.select(*_VALUE_COLS))
    return next_values, merged.where("_wrote").select(*_VALUE_COLS, "old_value")


def fill_missing_attributes(values: DataFrame, attribute: int | None, patients: DataFrame, as_of: dt.datetime,
                            value: str, writer: str) -> tuple[DataFrame, DataFrame]:
    """Give `value` to patients with no row of the attribute (a new row, created now) or a NULL
    value (filled, `created_at` kept); rows with a value are left alone."""
    if attribute is None:
        return values, values.limit(0)
    current = values.where(id_is("attribute_id", attribute))
    targets = patients.select("patient_id").distinct()
    joined = current.join(targets.withColumn("_target", F.lit(True)), "patient_id", "full")
    take = F.col("_target").isNotNull() & F.col("value").isNull()
    merged = joined.select(
        "patient_id", F.lit(attribute).cast("bigint").alias("attribute_id"),
        F.when(take, F.lit(value)).otherwise(F.col("value")).alias("value"),
        F.coalesce(F.col("created_at"), _ts(as_of)).alias("created_at"),
        F.when(take, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(take, F.lit(writer)).otherwise(F.col("stored_by")).alias("stored_by"),
        take.alias("_wrote"))
    next_values = _others(values, attribute).select(*_VALUE_COLS).unionByName(merged.select(*_VALUE_COLS))
    return next_values, merged.where("_wrote").select(*_VALUE_COLS)
