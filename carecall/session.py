"""Spark session defaults and the shared folder for checkpoints and table versions."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and splits
# skewed partitions at run time; stream state (one entry per event or patient,
# never expired) lives in RocksDB on local disk rather than in executor memory;
# the Spark UI stays off for batch runs.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "carecall",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the defaults above; on a cluster, pass the cluster's master.

    Without `shuffle_partitions` the cluster's own setting holds. `driver_memory`
    matters in local mode, where the driver JVM runs every task.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints, stream state and table versions.

    It is the session's `spark.checkpoint.dir`, a folder every executor can
    reach. Only a local session without one gets a fresh temporary folder,
    which is then registered as its checkpoint folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="carecall-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
