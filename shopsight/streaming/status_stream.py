"""Structured Streaming over the order status feed.

Both jobs read feed files as they land in a folder, keep their state in the checkpoint folder
(progress and operator state survive a stop), and write each micro-batch's changed rows to a
change table partitioned by batch id. A replayed batch overwrites its own partition, so a
restart never double-counts. The current result is the latest change per key;
:func:`compact_changes` folds finished batches into a committed snapshot so that reads stay
proportional to the recent changes, not to the stream's whole history.

* Order status: events are first de-duplicated on their event id (that state is spread over the
  event ids, so an order with a huge share of the events never becomes one huge state row), then
  each order keeps a running count and the maximum of (event time, lifecycle stage, event id).
  Neither depends on arrival order, so late events, however late, still update the order. The
  de-duplication has no watermark because a copy may be re-delivered at any time; its state holds
  one key per event id, in the RocksDB state store.
* Hourly counts: events are de-duplicated on (event id, event time) under a 60-day event-time
  watermark, then counted per tumbling UTC hour and status. Late events revise their hour's count
  (update mode); hours older than the watermark are final and their state is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.operators.feed import latest_event_key
from shopsight.sinks.versioned import commit, last_commit, read_version
from shopsight.sources.schemas import ORDER_STATUS_LOG

LATE_ALLOWANCE = "60 days"
ORDER_KEYS = ["order_id"]
HOUR_KEYS = ["window_start", "order_status"]


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """The status feed files landing in ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(ORDER_STATUS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def order_status_changes(events: DataFrame) -> DataFrame:
    """Per order: current status, when it changed, and how many distinct events were seen."""
    unique = events.dropDuplicates(["event_id"])
    agg = unique.groupBy("order_id").agg(F.max(latest_event_key()).alias("_best"),
                                         F.count(F.lit(1)).alias("_events"))
    return agg.select("order_id", F.col("_best.order_status").alias("order_status"),
                      F.col("_best.event_time").alias("status_changed_at"),
                      F.col("_events").cast("bigint").alias("events"))


def hourly_status_changes(events: DataFrame, late_allowance: str = LATE_ALLOWANCE) -> DataFrame:
    """Distinct events per tumbling UTC hour of event time and status."""
    unique = (events.withWatermark("event_time", late_allowance)
              .dropDuplicates(["event_id", "event_time"]))
    return (unique.groupBy(F.window("event_time", "1 hour"), "order_status")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("window.start").alias("window_start"), "order_status",
                    F.col("events").cast("bigint").alias("events")))


def _change_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
    return write


def start_change_stream(changes: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Run ``changes`` in update mode into the change table at ``sink``."""
    writer = (changes.writeStream.outputMode("update")
              .foreachBatch(_change_writer(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_order_status_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, glob: str | None = None,
                              available_now: bool = True) -> StreamingQuery:
    return start_change_stream(
        order_status_changes(feed_stream(spark, source, max_files_per_trigger, glob)),
        sink, checkpoint, available_now)


def start_hourly_status_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, glob: str | None = None,
                               available_now: bool = True) -> StreamingQuery:
    return start_change_stream(
        hourly_status_changes(feed_stream(spark, source, max_files_per_trigger, glob)),
        sink, checkpoint, available_now)


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the highest ``batch_id`` that changed it (``batch_id`` kept)."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in ["batch_id", *values]])


def _folded_upto(spark: SparkSession, snapshot: str | None) -> tuple[DataFrame | None, int]:
    last = last_commit(spark, snapshot) if snapshot else None
    if last is None:
        return None, -1
    return read_version(spark, snapshot), int(last["token"])


def compact_changes(spark: SparkSession, sink: str, snapshot: str, keys: list[str]) -> int | None:
    """Fold finished micro-batches of the change table into a committed snapshot.

    Without it every read of the current result aggregates the whole change history. The newest
    batch is left out because it may still be in flight (a micro-batch starts only after the
    previous one committed, so every older batch is final). The snapshot's commit token is the
    last folded batch id; a stop before the commit leaves the previous snapshot, and a rerun folds
    the same batches again. Returns the new snapshot version, or None when nothing was folded.
    """
    base, done = _folded_upto(spark, snapshot)
    changes = spark.read.parquet(sink)
    newest = changes.agg(F.max("batch_id")).first()[0]  # one value
    if newest is None or newest - 1 <= done:
        return None
    window = changes.filter((F.col("batch_id") > done) & (F.col("batch_id") < newest))
    merged = window if base is None else base.unionByName(window)
    return commit(_latest(merged, keys), snapshot, token=str(newest - 1))


def latest_changes(spark: SparkSession, sink: str, keys: list[str],
                   snapshot: str | None = None) -> DataFrame:
    """The current result: for each key, its row from the latest batch that changed it.

    With a ``snapshot`` folder (see :func:`compact_changes`), only batches after the snapshot are
    read from the change table; the batch-id folders before it are pruned.
    """
    base, done = _folded_upto(spark, snapshot)
    changes = spark.read.parquet(sink).filter(F.col("batch_id") > done)
    merged = changes if base is None else base.unionByName(changes)
    return _latest(merged, keys).drop("batch_id")


def read_order_status(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    return latest_changes(spark, sink, ORDER_KEYS, snapshot).select(
        "order_id", "order_status", "status_changed_at", "events")


def read_hourly_status_counts(spark: SparkSession, sink: str,
                              snapshot: str | None = None) -> DataFrame:
    return latest_changes(spark, sink, HOUR_KEYS, snapshot).select(
        "window_start", "order_status", "events")
