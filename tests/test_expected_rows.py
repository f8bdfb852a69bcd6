"""Results stated by hand for small made-up shops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopsight.operators import feed, products, quality
from shopsight.plans import merge
from shopsight.sources import synthetic
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import ShopTables, load_tables, read_table

LAUNCH = dt.datetime(2025, 9, 20, 12)


def shop(spark, **rows) -> ShopTables:
    return ShopTables(**{name: spark.createDataFrame(rows.get(name, []), schema)
                         for name, schema in SCHEMAS.items()})


def order(i: int, status: str = "Completed", day: dt.date = dt.date(2025, 9, 25)) -> tuple:
    return (i, 1, day, None, status, None, None, LAUNCH)


def line(i: int, order_id: int, product_id: int, quantity: int | None = 1) -> tuple:
    return (i, order_id, product_id, quantity, Decimal("2.00"), Decimal("0.00"), LAUNCH)


def product(i: int, launched: dt.datetime | None) -> tuple:
    return (i, f"p{i}", "Books", None, None, Decimal("1.00"), Decimal("2.00"), launched)


def test_unknown_launch_time_gives_no_velocity(spark):
    t = shop(spark, products=[product(1, None), product(2, LAUNCH)], order_headers=[order(1)],
             order_items=[line(1, 1, 1, 436), line(2, 1, 2, 60)])
    found = {r.product_id: r for r in products.product_velocity(t, "2025-09-30").collect()}
    assert (found[1].units_per_day, found[1].revenue_per_day) == (None, None)
    assert (found[1].velocity_quintile, found[1].velocity_category) == (2, "Low Velocity")
    assert (found[2].units_per_day, found[2].velocity_quintile) == (Decimal("6.00"), 1)


def test_feed_reports_use_utc_in_any_session(spark):
    # Half past one in the morning UTC is still the day before in New York.
    at = dt.datetime(2025, 9, 26, 1, 30, tzinfo=dt.timezone.utc)
    t = shop(spark, order_headers=[order(1)], order_status_log=[(1, 1, "Shipped", at, at, "web")])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert feed.late_event_audit(t).first().ingest_date == dt.date(2025, 9, 26)
        assert feed.fulfilment_times(t).first().avg_hours_to_ship == 25.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_header_is_not_a_row(spark, sf0001, scratch):
    campaigns = read_table(spark, sf0001, "marketing_campaigns")
    campaigns.write.option("header", True).csv(f"{scratch}/marketing_campaigns.csv")
    others = tuple(name for name in SCHEMAS if name != "marketing_campaigns")
    read = load_tables(spark, scratch, "csv", optional=others).marketing_campaigns
    assert read.count() == campaigns.count() and read.filter("campaign_id is null").isEmpty()


def test_checked_and_distinct_lines_are_stored(spark, scratch):
    t = shop(spark, products=[product(1, LAUNCH)], order_headers=[order(1)],
             order_items=[line(1, 1, 1), line(1, 1, 1), line(2, 9, 1), line(3, 1, 1, 0)])
    for _ in range(2):
        found = merge.store_checked_lines(t, f"{scratch}/clean", f"{scratch}/quarantine")
        assert sorted(map(tuple, found.collect())) == [
            (1, True, None), (2, False, "unknown_order"), (3, False, "bad_quantity")]
        assert merge.store_distinct_lines(t, f"{scratch}/lines").count() == 3
    assert [r.order_item_id for r in merge.read_lines(spark, f"{scratch}/clean").collect()] == [1]
    assert merge.read_lines(spark, f"{scratch}/lines").count() == 3


def test_stored_statuses_follow_the_feed_once(spark, scratch):
    t = shop(spark, order_headers=[order(1, "Pending"), order(2, "Pending")],
             order_status_log=[(1, 1, "Shipped", LAUNCH, LAUNCH, "web")] * 2)
    for _ in range(2):
        found = merge.store_current_statuses(t, scratch + "/orders")
        assert sorted(tuple(r)[:2] for r in found.collect()) == [(1, "Shipped"), (2, "Pending")]
    more = t.replace(order_headers=shop(spark, order_headers=[order(1, "Pending"), order(3, "Pending")])
                     .order_headers)
    for tables, rows in ((more, [(1, "Shipped"), (3, "Pending")]), (t, [(1, "Shipped"), (2, "Pending")])):
        found = merge.store_current_statuses(tables, scratch + "/orders")
        assert sorted(tuple(r)[:2] for r in found.collect()) == rows


def test_synthetic_orders_refer_to_the_written_tables(spark, sf0001, scratch):
    source = load_tables(spark, sf0001)
    moved = source.customers.selectExpr("customer_id + 1000000 as customer_id",
                                        *source.customers.columns[1:]).limit(200)
    synthetic.synthesize_shop_data(spark, scratch, "2025-09-30", moved, source.products,
                                   source.marketing_campaigns)
    t = load_tables(spark, scratch, optional=("order_status_log",))
    assert all(r.orphans == 0 for r in quality.check_foreign_keys(t).collect())
    priced = t.order_items.join(t.products, "product_id")
    assert priced.filter("unit_price <> list_price").isEmpty()
    assert t.order_headers.join(t.customers, "customer_id").filter(
        "order_date < registration_date").isEmpty()
