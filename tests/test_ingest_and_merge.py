"""Ingest conforms types and defaults; merges and feed updates commit whole versions and are
idempotent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopsight.operators.feed import apply_status_feed
from shopsight.plans.ingest import ingest_tables, read_ingested
from shopsight.plans.merge import apply_feed_in_place, read_lines, upsert_order_lines
from shopsight.sinks.versioned import commit, read_version, version_path
from shopsight.sources.schemas import ORDER_HEADERS, ORDER_ITEMS, ORDER_STATUS_LOG
from shopsight.sources.tables import read_table

TS = dt.datetime(2025, 1, 1, 12, 0)


def test_ingest_conforms_and_replaces(spark, scratch):
    source, target = f"{scratch}/raw", f"{scratch}/typed"
    # Made-up raw lines: no discount_amount or created_at column, float prices with a NaN.
    raw = spark.createDataFrame(
        [(1, 10, 5, 2, 3.5), (2, 10, 6, None, float("nan")), (2, 10, 6, None, float("nan"))],
        "order_item_id int, order_id int, product_id int, quantity int, unit_price double")
    raw.write.parquet(f"{source}/order_items.parquet")
    loaded = dt.datetime(2025, 6, 1, 8, 30)
    for _ in range(2):
        counts = ingest_tables(spark, source, target, loaded_at=loaded, names=("order_items",))
        assert counts.collect()[0].asDict() == {"table_name": "order_items", "record_count": 3}
    typed = read_ingested(spark, target, "order_items")
    assert typed.schema == ORDER_ITEMS
    rows = sorted(typed.collect(), key=lambda r: (r["order_item_id"], str(r["unit_price"])))
    assert rows[0]["unit_price"] == Decimal("3.50") and rows[0]["discount_amount"] == 0
    assert rows[1]["unit_price"] is None and rows[1]["quantity"] is None
    assert {r["created_at"] for r in rows} == {loaded}


def _lines(spark, rows):
    return spark.createDataFrame(rows, ORDER_ITEMS)


def test_upsert_replaces_inserts_and_is_idempotent(spark, scratch):
    root = f"{scratch}/lines"
    old = [(1, 10, 5, 1, Decimal("2.00"), Decimal("0.00"), TS),
           (1, 10, 5, 1, Decimal("2.00"), Decimal("0.00"), TS),
           (2, 10, 6, 1, Decimal("3.00"), Decimal("0.00"), TS)]
    batch = [(2, 10, 6, 4, Decimal("3.00"), Decimal("1.00"), TS),
             (3, 11, 7, 1, Decimal("9.00"), None, None)]
    commit(_lines(spark, old), root, token="initial")
    assert upsert_order_lines(spark, root, _lines(spark, batch), "b1") == 2
    first = sorted(read_lines(spark, root).collect())
    assert [r["order_item_id"] for r in first] == [1, 2, 3]
    assert first[1]["quantity"] == 4
    assert upsert_order_lines(spark, root, _lines(spark, batch), "b1") is None
    upsert_order_lines(spark, root, _lines(spark, batch), "b1-again")
    assert sorted(read_lines(spark, root).collect()) == first


def test_uncommitted_version_is_invisible(spark, scratch):
    root = f"{scratch}/t"
    commit(spark.range(3), root, token="a")
    spark.range(100).write.parquet(version_path(root, 2))  # a write that stopped before commit
    assert read_version(spark, root).count() == 3
    commit(spark.range(5), root, token="b")  # the retry writes a fresh folder
    assert read_version(spark, root).count() == 5
    assert read_version(spark, root, version=1).count() == 3


def test_feed_in_place_matches_batch_apply_and_reruns_cleanly(spark, scratch, sf0001):
    headers = read_table(spark, sf0001, "order_headers")
    feed = read_table(spark, sf0001, "order_status_log")
    root = f"{scratch}/orders"
    commit(headers, root, token="snapshot")
    apply_feed_in_place(spark, root, feed, "feed-1")
    once = read_version(spark, root)
    expected = apply_status_feed(headers, feed)
    got = once.select("order_id", "order_status", "status_changed_at")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert [f.name for f in once.schema.fields][:8] == [f.name for f in ORDER_HEADERS.fields]
    apply_feed_in_place(spark, root, feed, "feed-1-again")
    assert sorted(read_version(spark, root).collect()) == sorted(once.collect())


def test_feed_in_parts_gives_the_result_of_the_whole_feed(spark, scratch, sf0001):
    headers = read_table(spark, sf0001, "order_headers")
    feed = read_table(spark, sf0001, "order_status_log")
    late, early = feed.filter("event_id % 3 = 0"), feed.filter("event_id % 3 > 0")
    expected = sorted(apply_status_feed(headers, feed).collect())
    for name, parts in (("a", [late, early]), ("b", [early, late, early])):
        root = f"{scratch}/{name}"
        commit(headers, root, token="snapshot")
        for k, part in enumerate(parts):
            apply_feed_in_place(spark, root, part, f"part-{k}")
        stored = read_version(spark, root).select("order_id", "order_status", "status_changed_at")
        assert sorted(stored.collect()) == expected


def test_feed_ties_break_by_stage_then_event_id(spark):
    headers = spark.createDataFrame(
        [(1, 1, dt.date(2025, 1, 1), None, "Pending", None, None, TS),
         (2, 1, dt.date(2025, 1, 1), None, None, None, None, TS)], ORDER_HEADERS)
    same = dt.datetime(2025, 1, 2, 9, 0)
    # Made-up events: order 1 has Completed and Returned at the same instant, and a copy.
    feed = spark.createDataFrame(
        [(11, 1, "Returned", same, same, "web"), (10, 1, "Completed", same, same, "app"),
         (10, 1, "Completed", same, same, "app"), (9, 1, "Shipped", TS, TS, "warehouse"),
         (12, 3, "Shipped", TS, TS, "web")], ORDER_STATUS_LOG)
    got = {r["order_id"]: (r["order_status"], r["status_changed_at"])
           for r in apply_status_feed(headers, feed).collect()}
    assert got == {1: ("Returned", same), 2: (None, None)}


def test_write_table_appends_and_reloads(spark, scratch):
    from shopsight.sinks.tables import write_table

    target = f"{scratch}/t"
    df = spark.range(4).withColumn("m", F.col("id") % 2)
    write_table(df, target, partition_by=("m",))
    write_table(df, target, partition_by=("m",))
    assert spark.read.parquet(target).count() == 8
    write_table(df, target, mode="overwrite", partition_by=("m",))
    assert spark.read.parquet(target).filter("m = 1").count() == 2


def test_views_answer_sql(spark, sf0001):
    from shopsight.plans.views import register_views
    from shopsight.sources.tables import load_tables

    names = register_views(load_tables(spark, sf0001), "2025-09-30")
    assert "net_lines" in names and "customers" in names
    n = spark.sql("SELECT count(*) AS n FROM net_lines n JOIN order_totals o USING (order_id)")
    assert n.first()["n"] > 0


def test_broken_rules_are_flagged_or_refuse_the_load(spark, scratch):
    source, target = f"{scratch}/raw", f"{scratch}/typed"
    spark.createDataFrame([(1, "a"), (1, None)], "product_id int, product_name string").write.parquet(
        f"{source}/products.parquet")
    with pytest.raises(ValueError, match=r"products.product_id:duplicate \(1\)"):
        ingest_tables(spark, source, target, names=("products",), fail_on_violation=True)
    assert read_ingested(spark, target, "products") is None
    ingest_tables(spark, source, target, names=("products",))
    assert read_ingested(spark, target, "products").count() == 2
    assert {tuple(r) for r in read_ingested(spark, target, "violations").collect()} == {
        ("products", "product_id:duplicate", 1), ("products", "product_name:null", 1)}


def test_database_options():
    from shopsight.sinks.tables import database_options

    options = database_options("jdbc:postgresql://db/shop", "orders", reload=True, user="loader")
    assert options == {"url": "jdbc:postgresql://db/shop", "dbtable": "orders", "truncate": "true",
                       "numPartitions": "8", "batchsize": "10000", "user": "loader"}
    assert database_options("jdbc:x", "t")["truncate"] == "false"


def test_merged_accounts_merge_into_themselves(spark, scratch, sf0001):
    from shopsight.plans.accounts import merge_duplicate_customers
    from shopsight.sources.tables import load_tables

    t = load_tables(spark, sf0001)
    once = merge_duplicate_customers(t, scratch)
    stored = {name: read_version(spark, f"{scratch}/{name}")
              for name in ("customers", "order_headers", "customer_acquisition")}
    again = merge_duplicate_customers(t.replace(**stored), f"{scratch}/again")
    assert once.agg({"merged_accounts": "sum"}).first()[0] == t.customers.count()
    assert (sorted(again.drop("merged_accounts").collect(), key=lambda r: r.customer_id)
            == sorted(once.drop("merged_accounts").collect(), key=lambda r: r.customer_id))
    assert again.filter("merged_accounts > 1").isEmpty()


def test_analysis_views_count_what_they_hold(spark, sf0001):
    from shopsight.plans import jobs

    counts = {r.view_name: r.record_count for r in jobs.register_analysis_views(spark, sf0001).collect()}
    assert len(counts) == 9
    assert counts["order_items_net"] == jobs.net_lines(spark, sf0001).count()
    assert counts["rfm_scores"] == spark.table("rfm_scores").count() > 0
