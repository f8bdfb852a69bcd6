"""In-place updates of stored tables: merging order-line batches and applying the status feed.

Both write a new committed version of the table (see :mod:`shopsight.sinks.versioned`), so a
stopped merge leaves the table as it was, and both are idempotent: a batch already committed
under its token is skipped, and applying the same rows again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import quality
from shopsight.operators.feed import latest_event_key
from shopsight.sinks.versioned import commit, has_token, last_commit, read_version, table_state
from shopsight.sources.schemas import ORDER_HEADERS, ORDER_ITEMS
from shopsight.sources.tables import ShopTables

LINE_FIELDS = [f.name for f in ORDER_ITEMS.fields]


def merge_lines(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Lines after merging ``batch`` into ``existing`` by ``order_item_id``.

    Batch lines replace existing lines with the same id and add new ids; re-delivered copies on
    either side count once. Both sides are shuffled on the key once, for the anti-join.
    """
    incoming = batch.select(*LINE_FIELDS).dropDuplicates(["order_item_id"])
    if existing is None:
        return incoming
    kept = (existing.select(*LINE_FIELDS).dropDuplicates(["order_item_id"])
            .join(incoming.select("order_item_id"), "order_item_id", "left_anti"))
    return kept.unionByName(incoming)


def upsert_order_lines(spark: SparkSession, table_root: str, batch: DataFrame,
                       batch_id: str) -> int | None:
    """Merge ``batch`` into the stored line table; returns the new version, None if already done."""
    if has_token(spark, table_root, batch_id):
        return None
    current = read_version(spark, table_root, ORDER_ITEMS)
    return commit(merge_lines(current, batch), table_root, token=batch_id)


def read_lines(spark: SparkSession, table_root: str) -> DataFrame | None:
    return read_version(spark, table_root, ORDER_ITEMS)


def apply_feed_in_place(spark: SparkSession, table_root: str, feed: DataFrame,
                        feed_id: str) -> int | None:
    """Update the stored order snapshot with the feed's current statuses.

    Feeds may come in parts and in any order: each order keeps its current event
    (``status_changed_at``, ``status_event_id``), and a new event only replaces it if it is later.
    Orders without events keep their status. Rerunning with the same feed changes nothing.
    """
    if has_token(spark, table_root, feed_id):
        return None
    current = read_version(spark, table_root)
    if current is None:
        raise ValueError(f"no committed order table at {table_root}")
    header_cols = [f.name for f in ORDER_HEADERS.fields]
    events = feed.select("event_id", "order_id", "order_status", "event_time")
    if "status_event_id" in current.columns:
        events = events.unionByName(current.filter("status_event_id is not null").select(
            F.col("status_event_id").alias("event_id"), "order_id", "order_status",
            F.col("status_changed_at").alias("event_time")))
    best = events.groupBy("order_id").agg(F.max(latest_event_key()).alias("_best"))
    status = F.when(F.col("_best").isNotNull(), F.col("_best.order_status")).otherwise(
        F.col("order_status"))
    updated = (current.select(*header_cols).join(best, "order_id", "left")
               .withColumn("order_status", status)
               .select(*header_cols, F.col("_best.event_time").alias("status_changed_at"),
                       F.col("_best.event_id").alias("status_event_id")))
    return commit(updated, table_root, token=feed_id)


def store_distinct_lines(t: ShopTables, table_root: str) -> DataFrame:
    """Replace the stored line table by the raw lines without re-delivered copies; return it."""
    spark = t.order_items.sparkSession
    version = commit(quality.deduplicate_order_lines(t), table_root)
    return read_version(spark, table_root, version=version)


def store_checked_lines(t: ShopTables, clean_root: str, quarantine_root: str) -> DataFrame:
    """Put accepted lines into one table and rejected ones, with their reason, into another.

    Returns ``order_item_id, accepted, reason`` from what was stored.
    """
    spark = t.order_items.sparkSession
    checked = quality.classify_order_lines(t).persist()
    clean = commit(checked.filter("reason is null").select(*LINE_FIELDS), clean_root)
    rejected = commit(checked.filter("reason is not null").select(*LINE_FIELDS, "reason"),
                      quarantine_root)
    checked.unpersist()
    return (read_version(spark, clean_root, version=clean)
            .select("order_item_id", F.lit(True).alias("accepted"),
                    F.lit(None).cast("string").alias("reason"))
            .union(read_version(spark, quarantine_root, version=rejected)
                   .select("order_item_id", F.lit(False), "reason")))


def store_current_statuses(t: ShopTables, table_root: str) -> DataFrame:
    """Store the order snapshot unless it is there already, update it from the feed unless that was
    applied already, and return ``order_id, order_status, status_changed_at`` from the stored table.
    """
    spark = t.order_headers.sparkSession
    snapshot, last = table_state(t.order_headers), last_commit(spark, table_root)
    base = last["token"].split("/")[0] if last else ""
    if not base.startswith(snapshot):
        base = f"{snapshot}-{last['version'] if last else 0}"
        commit(t.order_headers, table_root, token=base)
    apply_feed_in_place(spark, table_root, t.order_status_log,
                        f"{base}/{table_state(t.order_status_log)}")
    return read_version(spark, table_root).select("order_id", "order_status", "status_changed_at")
