"""Incremental monthly KPIs equal a full recomputation after any sequence of refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsight.operators.kpi import monthly_metrics
from shopsight.plans.incremental import (months_of_new_rows, refresh_monthly_kpis,
                                         touched_months)
from shopsight.sinks.versioned import commit_log
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import ShopTables, load_tables
from tests.plans import plan_text

AS_OF = dt.date(2025, 9, 30)


def test_refreshes_converge_to_full_result(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    marks = [dt.datetime(2024, 12, 1), dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 20),
             dt.datetime(2025, 9, 20), dt.datetime(2025, 11, 1), dt.datetime(9999, 1, 1)]
    for mark in marks:
        result = refresh_monthly_kpis(t, scratch, mark, AS_OF)
    assert sorted(result.collect()) == sorted(monthly_metrics(t, AS_OF).collect())
    assert commit_log(spark, scratch).count() == len(set(marks))


def test_late_rows_touch_their_order_months(spark, sf0001):
    t = load_tables(spark, sf0001)
    old, new = dt.datetime(2025, 9, 1), dt.datetime(2025, 12, 31)
    late = (t.order_headers.filter((F.col("created_at") > F.lit(old))
                                   & (F.col("created_at") <= F.lit(new)))
            .select(F.date_format("order_date", "yyyy-MM").alias("m")).distinct().collect())
    months = set(touched_months(t, old, new))
    assert {r["m"] for r in late} <= months
    assert any(m < "2025-08" for m in months)


def test_window_follows_the_date(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    for as_of in (dt.date(2025, 8, 15), AS_OF, dt.date(2025, 7, 1)):
        result = refresh_monthly_kpis(t, scratch, dt.datetime(9999, 1, 1), as_of)
        assert sorted(result.collect()) == sorted(monthly_metrics(t, as_of).collect())


def test_new_rows_touch_their_months_and_earlier_first_purchases(spark):
    old, new = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    early, late, after = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 15), dt.datetime(2025, 8, 1)

    def order(i, customer, day, created, status="Completed"):
        return (i, customer, day and dt.date.fromisoformat(day), None, status, None, None, created)

    def line(i, order_id, created):
        return (i, order_id, 1, 1, None, None, created)

    # A made-up shop: unknown customers, dates and times of creation, and an order that comes twice.
    headers = [order(1, 7, "2024-03-05", early), order(2, 7, "2024-08-05", early),
               order(3, 7, "2024-01-09", late), order(3, 7, "2024-01-09", late),
               order(4, 8, "2023-02-01", None), order(5, 8, None, late),
               order(6, None, "2023-04-01", late), order(7, None, "2023-05-01", early),
               order(8, 9, "2023-06-01", early, "Cancelled"), order(9, 9, "2023-07-01", late),
               order(10, 10, "2023-08-01", early), order(11, 11, "2023-09-01", after),
               order(12, 12, "2023-10-01", early)]
    items = [line(1, 12, late), line(1, 12, late), line(2, 10, early), line(3, 11, late),
             line(4, 10, None), line(5, None, late), line(6, 99, late)]
    rows = {"order_headers": headers, "order_items": items}
    t = ShopTables(**{n: spark.createDataFrame(rows.get(n, []), s) for n, s in SCHEMAS.items()})
    assert touched_months(t, old, new) == ["2023-02", "2023-04", "2023-07", "2023-10", "2024-01",
                                           "2024-03"]
    assert touched_months(t, new, dt.datetime(2025, 7, 2)) == []


def test_looking_for_months_reads_new_and_old_orders_once(spark, sf0001):
    t = load_tables(spark, sf0001)
    plan = plan_text(months_of_new_rows(t, dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)))
    scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "Location" in b]
    # New orders, first purchases before them, and the orders of new lines.
    assert sum("order_headers" in b for b in scans) == 3, plan
    assert sum("order_items" in b for b in scans) == 1, plan
