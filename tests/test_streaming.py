"""The status streams give the batch answer whatever the file batches, stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsight.operators.feed import current_events
from shopsight.sources.schemas import ORDER_STATUS_LOG
from shopsight.sources.tables import read_table
from shopsight.streaming import status_stream


def _land(spark, feed, landing: str, parts: int):
    """Append the feed to ``landing`` as ``parts`` files in arrival order."""
    ordered = feed.withColumn("_k", F.unix_micros("ingested_at"))
    cuts = ordered.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = ordered
        if bounds[i] is not None:
            part = part.filter(F.col("_k") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("_k") <= bounds[i + 1])
        yield part.drop("_k").coalesce(1)


def _run_in_two_sessions(spark, feed, root: str, start):
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    files = list(_land(spark, feed, landing, 6))
    for phase in (files[:3], files[3:]):
        for part in phase:
            part.write.mode("append").parquet(landing)
        start(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    return sink


def test_order_status_stream_equals_batch(spark, scratch, sf0001):
    feed = read_table(spark, sf0001, "order_status_log")
    sink = _run_in_two_sessions(spark, feed, scratch, status_stream.start_order_status_stream)
    got = status_stream.read_order_status(spark, sink)
    expected = current_events(feed).join(
        feed.groupBy("order_id").agg(F.count_distinct("event_id").alias("events")), "order_id")
    assert sorted(got.collect()) == sorted(
        expected.select("order_id", "order_status", "status_changed_at", "events").collect())


def test_restart_with_no_new_files_changes_nothing(spark, scratch, sf0001):
    feed = read_table(spark, sf0001, "order_status_log")
    sink = _run_in_two_sessions(spark, feed, scratch, status_stream.start_order_status_stream)
    before = sorted(status_stream.read_order_status(spark, sink).collect())
    status_stream.start_order_status_stream(spark, f"{scratch}/landing", sink,
                                            f"{scratch}/ckpt").awaitTermination()
    assert sorted(status_stream.read_order_status(spark, sink).collect()) == before


def test_hourly_counts_equal_batch_with_late_and_repeated_events(spark, scratch):
    t0 = dt.datetime(2025, 3, 1, 10, 15)
    rows = []
    # Made-up feed: events arrive in order, one 50 days late, copies re-delivered later.
    for i in range(40):
        et = t0 + dt.timedelta(hours=i)
        rows.append((i, i % 7, "Shipped" if i % 2 else "Completed", et,
                     et + dt.timedelta(minutes=5), "web"))
    late_time = t0 + dt.timedelta(hours=3)
    rows.append((100, 3, "Returned", late_time, late_time + dt.timedelta(days=50), "support"))
    rows += [r for r in rows[:5]]
    feed = spark.createDataFrame(rows, ORDER_STATUS_LOG)
    sink = _run_in_two_sessions(spark, feed, scratch, status_stream.start_hourly_status_stream)
    got = sorted(status_stream.read_hourly_status_counts(spark, sink).collect())
    expected = (feed.select("event_id", "event_time", "order_status").distinct()
                .groupBy(F.date_trunc("hour", "event_time").alias("window_start"),
                         "order_status").agg(F.count(F.lit(1)).cast("bigint").alias("events")))
    assert got == sorted(expected.collect())


def test_order_status_stream_with_hot_order_late_and_redelivered_events(spark, scratch):
    t0 = dt.datetime(2025, 5, 1, 8, 0)
    statuses = ["Shipped", "Completed", "Cancelled", "Returned"]
    rows = []
    # Made-up feed: order 1 holds most events; copies of early events arrive again much later,
    # and one event for order 2 arrives three weeks after it happened.
    for i in range(60):
        order = 1 if i % 4 else 2 + i % 3
        et = t0 + dt.timedelta(minutes=30 * i)
        rows.append((i, order, statuses[i % 4], et, et + dt.timedelta(minutes=1), "web"))
    late = t0 - dt.timedelta(days=2)
    rows.append((500, 2, "Returned", late, t0 + dt.timedelta(days=21), "support"))
    redelivered = t0 + dt.timedelta(days=30)
    rows += [(e, o, s, et, redelivered, "web") for e, o, s, et, _, _ in rows[:10]]
    # Equal event times on one order: the later lifecycle stage must win.
    tie = t0 + dt.timedelta(days=40)
    rows.append((900, 3, "Returned", tie, tie, "web"))
    rows.append((901, 3, "Shipped", tie, tie, "web"))
    feed = spark.createDataFrame(rows, ORDER_STATUS_LOG)
    sink = _run_in_two_sessions(spark, feed, scratch, status_stream.start_order_status_stream)
    got = sorted(status_stream.read_order_status(spark, sink).collect())
    expected = current_events(feed).join(
        feed.groupBy("order_id").agg(F.count_distinct("event_id").alias("events")), "order_id")
    assert got == sorted(
        expected.select("order_id", "order_status", "status_changed_at", "events").collect())
    by_order = {r["order_id"]: r for r in got}
    assert by_order[1]["events"] == 45
    assert by_order[3]["order_status"] == "Returned"


def test_compacted_snapshot_reads_the_same_result(spark, scratch, sf0001):
    feed = read_table(spark, sf0001, "order_status_log")
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    snapshot = f"{scratch}/snapshot"
    files = list(_land(spark, feed, landing, 6))
    versions = []
    for phase in (files[:3], files[3:]):
        for part in phase:
            part.write.mode("append").parquet(landing)
        status_stream.start_order_status_stream(spark, landing, sink, ckpt,
                                                max_files_per_trigger=1).awaitTermination()
        versions.append(status_stream.compact_changes(spark, sink, snapshot,
                                                      status_stream.ORDER_KEYS))
    assert versions == [1, 2]
    # Nothing new to fold: the newest batch stays in the change table.
    assert status_stream.compact_changes(spark, sink, snapshot, status_stream.ORDER_KEYS) is None
    full = sorted(status_stream.read_order_status(spark, sink).collect())
    assert sorted(status_stream.read_order_status(spark, sink, snapshot).collect()) == full
    expected = current_events(feed).join(
        feed.groupBy("order_id").agg(F.count_distinct("event_id").alias("events")), "order_id")
    assert full == sorted(
        expected.select("order_id", "order_status", "status_changed_at", "events").collect())
