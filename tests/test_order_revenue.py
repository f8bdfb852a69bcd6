"""Revenue streams give the same rows whatever arrives first and wherever they are stopped."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopsight.sources.schemas import ORDER_HEADERS, ORDER_ITEMS, ORDER_STATUS_LOG
from shopsight.sources.tables import read_table
from shopsight.streaming import order_revenue as rev
from shopsight.streaming.status_stream import ORDER_KEYS, compact_changes
from tests.oracle import assert_same, reference_sql


def follow(spark, start, folder, name, first, lines, steps, fold=False):
    """Land parts of both tables in the given steps, and run the stream anew after each."""
    for step, (some, others) in enumerate(steps):
        for part, where in ((some and first[some - 1], "first"), (others and lines[others - 1], "lines")):
            if part:
                part.write.mode("append").parquet(f"{folder}/{where}")
        streams = (rev.table_stream(spark, f"{folder}/first", name, 1),
                   rev.table_stream(spark, f"{folder}/lines", "order_items", 1))
        start(*streams, f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()
        if fold and step == 1:
            compact_changes(spark, f"{folder}/sink", f"{folder}/snapshot", ORDER_KEYS)
    return f"{folder}/sink"


def halves(table, key):
    """Two parts of a table, with copies of a row in both."""
    return [table.filter(f"{key} % 3 <> 0").coalesce(2), table.filter(f"{key} % 3 < 2").coalesce(1)]


@pytest.mark.parametrize("steps", [[(1, 1), (2, 2)], [(1, 2), (2, 0), (0, 1)]])
def test_streams_match_reference_sql(spark, scratch, odd, steps):
    lines = halves(read_table(spark, odd, "order_items"), "order_item_id")
    events = halves(read_table(spark, odd, "order_status_log"), "event_id")
    sink = follow(spark, rev.start_completed_revenue_stream, f"{scratch}/a", "order_status_log",
                  events, lines, steps, fold=True)
    assert_same(rev.read_completed_revenue(spark, sink, f"{scratch}/a/snapshot"),
                reference_sql("stream_completed_revenue"), odd)


def test_spells_match_reference_sql(spark, scratch, odd):
    lines = halves(read_table(spark, odd, "order_items"), "order_item_id")
    headers = read_table(spark, odd, "order_headers")
    parts = [headers.filter("order_id % 2 = 0").coalesce(1), headers.filter("order_id % 2 = 1").coalesce(1)]
    sink = follow(spark, rev.start_purchase_stream, scratch, "order_headers", parts, lines,
                  [(1, 1), (2, 2)])
    assert_same(rev.read_buying_spells(spark, sink), reference_sql("buying_spells"), odd)


def test_late_rows_move_revenue_and_join_spells(spark, scratch):
    day = dt.datetime(2025, 3, 1, 12)
    items = [spark.createDataFrame([(k, k, 7, 2, Decimal(5), Decimal(1), day)], ORDER_ITEMS).coalesce(1)
             for k in (1, 2, 3)]

    def event(i, order, days):
        at = day + dt.timedelta(days=days)
        return spark.createDataFrame([(i, order, "Completed", at, at, "web")], ORDER_STATUS_LOG).coalesce(1)

    events = [event(10, 1, 5), event(11, 1, 2)]
    sink = follow(spark, rev.start_completed_revenue_stream, f"{scratch}/a", "order_status_log",
                  events, items, [(1, 2), (0, 1)])
    assert rev.read_completed_revenue(spark, sink).collect() == [(dt.date(2025, 3, 6), 1, Decimal(9))]
    follow(spark, rev.start_completed_revenue_stream, f"{scratch}/a", "order_status_log", events, items,
           [(2, 0)])
    assert rev.read_completed_revenue(spark, sink).collect() == [(dt.date(2025, 3, 3), 1, Decimal(9))]

    def header(order, days):
        date = day.date() + dt.timedelta(days=days)
        return spark.createDataFrame([(order, 4, date, None, "Completed", None, None, day)],
                                     ORDER_HEADERS).coalesce(1)

    headers = [header(1, 0).union(header(2, 60)).coalesce(1), header(3, 30)]
    sink = follow(spark, rev.start_purchase_stream, f"{scratch}/b", "order_headers", headers, items,
                  [(1, 1)])
    assert rev.read_buying_spells(spark, sink).count() == 2
    follow(spark, rev.start_purchase_stream, f"{scratch}/b", "order_headers", headers, items, [(2, 3)])
    assert rev.read_buying_spells(spark, sink).collect() == [
        (4, dt.date(2025, 3, 1), dt.date(2025, 4, 30), 3, Decimal(18))]
