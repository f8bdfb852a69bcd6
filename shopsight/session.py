"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shopsight",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Get or create a session with the settings every job here relies on.

    UTC session time (dates and hours are UTC), adaptive execution with skew-join splitting,
    RocksDB streaming state, and no web UI. ``master``, ``shuffle_partitions`` and
    ``driver_memory`` are only for local runs; on a cluster they come from the submit
    configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               # Streaming state (one row per order in the status stream) lives in RocksDB off
               # the JVM heap, and each batch checkpoints only its changes.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configured_dir(spark: SparkSession) -> str | None:
    """The shared folder as ``spark.checkpoint.dir`` names it."""
    return (spark.conf.get(CHECKPOINT_CONF, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (every executor must reach it), and jobs here
    never fall back to a machine-local folder there. A session running in local mode with no
    folder configured gets a fresh temporary one, since its only executor is this machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = configured_dir(spark)
        if not folder and sc.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="shopsight-checkpoints-")
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach")
    return folder.rstrip("/")


def work_dir(spark: SparkSession, purpose: str, token: str | None = None) -> str:
    """A folder below the shared checkpoint folder for one job's intermediate or durable state.

    ``token`` names a stable folder (so a rerun finds its earlier progress); without it a fresh
    unique folder is returned.
    """
    return f"{shared_dir(spark)}/shopsight/{purpose}/{token or uuid.uuid4().hex}"


def table_dir(spark: SparkSession, purpose: str, location: str) -> str:
    """The folder in which a job keeps what it stores for the tables at ``location``.

    ``SparkContext.setCheckpointDir`` adds a folder of its own per application; what a later run
    has to find again goes beside these.
    """
    folder = configured_dir(spark) or shared_dir(spark)
    name = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:16]
    return f"{folder.rstrip('/')}/shopsight/{purpose}/{name}"
