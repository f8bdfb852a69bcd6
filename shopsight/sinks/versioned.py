"""Tables replaced atomically by committed versions.

A table lives in a root folder: each version's rows in its own new folder ``v=<n>-<id>/`` and a
small commit log in ``_commits/``. A version becomes visible only when its log row has been
appended, after all of its files are written, so a stopped job leaves readers on the previous
version, never on a partial one; a retry writes a fresh folder and nothing is ever deleted or
overwritten. The log also records a ``token``
per commit (e.g. a batch id or a high-water mark), which is how a rerun recognises work that is
already committed. Writers are expected to take turns (one job per table at a time).

Old versions are kept; removing them is left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "_commits"
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def version_path(root: str, version: int) -> str:
    """A fresh folder for one write attempt of ``version``."""
    return f"{root.rstrip('/')}/v={version:010d}-{uuid.uuid4().hex}"


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a table (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{LOG}")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The latest commit's log row as a dict, or None."""
    row = commit_log(spark, root).orderBy(F.desc("version")).limit(1).collect()
    return row[0].asDict() if row else None


def table_state(*tables: DataFrame) -> str:
    """A short text that changes when any row of the tables does, whatever their order.

    It takes one scan of each table and lets a job tell whether stored results are still current.
    """
    state = hashlib.sha256()
    for table in tables:
        # The sum of hashes is exact, so the order of rows and tasks does not matter.
        rows = table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).first()
        state.update(f"{table.columns} {rows[0]} {rows[1]};".encode())
    return state.hexdigest()[:16]


def has_token(spark: SparkSession, root: str, token: str) -> bool:
    return commit_log(spark, root).filter(F.col("token") == token).limit(1).count() > 0


def read_version(spark: SparkSession, root: str, schema: T.StructType | None = None,
                 version: int | None = None) -> DataFrame | None:
    """Rows of a committed version (the latest by default), or None before the first commit."""
    log = commit_log(spark, root)
    if version is not None:
        log = log.filter(F.col("version") == version)
    row = log.orderBy(F.desc("version")).limit(1).collect()
    if not row:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(row[0]["path"])


def commit(df: DataFrame, root: str, token: str = "", partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the next version of the table at ``root`` and publish it. Returns it."""
    spark = df.sparkSession
    last = last_commit(spark, root)
    version = 1 if last is None else last["version"] + 1
    path = version_path(root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()  # answered from the files' row-group metadata
    entry = spark.createDataFrame(
        [(version, path, token, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LOG}")
    return version
