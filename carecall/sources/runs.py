"""The table versions that jobs write, and where the next job finds them.

A run writes each table it changes into a folder of its own under the session's
shared folder. When all are written, it adds one small record that names them.
So a reader sees all tables of a run or none, and a run that failed leaves no
record.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.session import shared_folder
from carecall.sources.tables import SCHEMAS, TrackerTables

_RECORD = "job string, finished_at string, table string, path string"


class Run:
    """One run of a job: `with Run(spark, "job") as run: run.save(events, "tracker_events")`."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.name = spark, job, f"{job}-{uuid.uuid4().hex}"
        self.folder, self.paths = f"{shared_folder(spark)}/tables/{self.name}", {}

    def save(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table and read it back, so that later steps start from files and not from its plan."""
        path = f"{self.folder}/{table}"
        df.write.mode("errorifexists").parquet(path)
        self.paths[table] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, failed, *_details) -> None:
        if failed is None and self.paths:
            record_tables(self.spark, self.job, self.name, self.paths)


def record_tables(spark: SparkSession, job: str, run: str, paths: dict[str, str]) -> None:
    """Name the tables of a finished run. A stream that goes on later is recorded again."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    rows = spark.createDataFrame([(job, now, table, path) for table, path in paths.items()], _RECORD)
    rows.coalesce(1).write.mode("errorifexists").json(
        f"{shared_folder(spark)}/tables/records/{run}-{uuid.uuid4().hex[:8]}")


def recorded_paths(spark: SparkSession, job: str | None = None) -> dict[str, str]:
    """The newest recorded path of each table, of one job's last run or of all runs together."""
    records = spark.read.schema(_RECORD).json(f"{shared_folder(spark)}/tables/records/*")
    if job is not None:
        records = records.where(F.col("job") == job)
        records = records.join(records.agg(F.max("finished_at").alias("finished_at")), "finished_at", "left_semi")
    newest = records.groupBy("table").agg(F.max_by("path", "finished_at").alias("path"))
    return {r["table"]: r["path"] for r in newest.collect()}


def continued(spark: SparkSession, tables: TrackerTables, job: str | None = None) -> TrackerTables:
    """`tables` with the events and patient attributes that the last run wrote, as the next job's input."""
    return with_paths(spark, tables, recorded_paths(spark, job))


def with_paths(spark: SparkSession, tables: TrackerTables, paths: dict[str, str]) -> TrackerTables:
    """`tables` with the events and patient attributes read from where a run wrote them."""
    def newest(table: str, before: DataFrame) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(paths[table]) if table in paths else before

    return tables.with_events(newest("tracker_events", tables.events)).with_attribute_values(
        newest("attribute_values", tables.attribute_values))
