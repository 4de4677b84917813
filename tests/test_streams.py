"""Streams: same final tables for any split into batches, after a restart, and as a step-by-step replay."""

import json
import random
import uuid

import pytest

from carecall import queries as q
from carecall.plans.context import program_ids
from carecall.sources.tables import SCHEMAS, read_tracker_tables
from carecall.streaming import feed_jobs
from oracle import diff, spark_rows


@pytest.fixture(scope="module")
def feed_files(spark, data_dir, tmp_path_factory):
    """The sf0.001 feed split into five files in a shuffled delivery order."""
    root = str(data_dir / "sf0.001")
    rows = read_tracker_tables(spark, root).changes.collect()
    random.Random(7).shuffle(rows)
    folder = tmp_path_factory.mktemp("feed")
    for i in range(5):
        part = rows[i::5]
        spark.createDataFrame(part, SCHEMAS["event_changes"]).coalesce(1).write.parquet(str(folder / f"part={i}"))
    return root, folder


def split_stream(spark, folder, parts):
    return (spark.readStream.schema(SCHEMAS["event_changes"]).option("maxFilesPerTrigger", 1)
            .parquet(str(folder) + "/part=[" + "".join(str(p) for p in parts) + "]"))


def fresh(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_working_list_stream_survives_a_restart(spark, feed_files, tmp_path):
    root, folder = feed_files
    t = read_tracker_tables(spark, root)
    ids = program_ids(t)
    state = fresh(tmp_path)
    feed_jobs.stream_working_list(spark, t, split_stream(spark, folder, [0, 1]), ids, state)
    final = feed_jobs.stream_working_list(spark, t, split_stream(spark, folder, range(5)), ids, state)
    cols = ["patient_id", "value", "created_at", "stored_by"]
    assert diff(spark_rows(final.select(*cols)), spark_rows(q.working_list_state(spark, root).select(*cols))) == ""
    again = feed_jobs.stream_working_list(spark, t, split_stream(spark, folder, range(5)), ids, state)
    assert diff(spark_rows(again), spark_rows(final)) == ""


def _stage_ids(t):
    return {r.uid: r.stage_id for r in t.stages.collect()}
