"""Load-time checks find planted violations; quarantine gives each line one first reason."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopsight.operators import customers, quality
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import ShopTables


def _tables(spark, **rows) -> ShopTables:
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return ShopTables(**frames)


TS = dt.datetime(2024, 1, 1)


def _customer(cid, email, first="Ann", state="WI"):
    return (cid, email, first, "Lee", dt.date(2021, 1, 1), dt.date(1990, 1, 1), "F", "Town",
            state, "USA", Decimal("10.00"), TS)


def _line(iid, oid, pid, qty=1, price=Decimal("5.00"), disc=Decimal("0.00")):
    return (iid, oid, pid, qty, price, disc, TS)


def test_planted_violations_are_counted(spark):
    # Made-up rows: a repeated key, a repeated email, a NULL email and an over-long name.
    customers = [_customer(1, "a@x.io"), _customer(1, "b@x.io"), _customer(2, "a@x.io"),
                 _customer(3, None), _customer(4, "c@x.io", first="é" * 101)]
    products = [(10, None, "Books", "Fiction", "P", Decimal("1.00"), Decimal("2.00"), TS)]
    items = [_line(100, 1000, 10), _line(100, 1000, 10), _line(None, 1000, 10)]
    t = _tables(spark, customers=customers, products=products, order_items=items)
    got = {(r["table_name"], r["check_name"]): r["violations"]
           for r in quality.validate_constraints(t).collect()}
    assert got[("customers", "customer_id:duplicate")] == 1
    assert got[("customers", "email:duplicate")] == 1
    assert got[("customers", "email:null")] == 1
    assert got[("customers", "first_name:too_long")] == 1
    assert got[("products", "product_name:null")] == 1
    assert got[("order_items", "order_item_id:duplicate")] == 1
    assert got[("order_items", "order_item_id:null")] == 1
    assert got[("order_headers", "order_id:duplicate")] == 0
    assert all(v >= 0 for v in got.values())


def test_foreign_keys_count_orphans_and_pass_nulls(spark):
    customers = [_customer(1, "a@x.io")]
    headers = [(1000, 1, dt.date(2024, 1, 1), None, "Completed", None, None, TS),
               (1001, 9, dt.date(2024, 1, 1), None, "Completed", None, None, TS),
               (1002, None, dt.date(2024, 1, 1), None, "Completed", None, None, TS)]
    items = [_line(1, 1000, 10), _line(1, 1000, 10), _line(2, 5555, 10), _line(3, None, 77)]
    products = [(10, "P", "Books", None, None, None, None, TS)]
    t = _tables(spark, customers=customers, order_headers=headers, order_items=items,
                products=products)
    got = {r["relation"]: r["orphans"] for r in quality.check_foreign_keys(t).collect()}
    assert got == {"order_headers.customer_id": 1, "order_items.order_id": 1,
                   "order_items.product_id": 1, "customer_acquisition.customer_id": 0,
                   "customer_acquisition.campaign_id": 0}


def test_quarantine_reason_order(spark):
    headers = [(1000, 1, dt.date(2024, 1, 1), None, "Completed", None, None, TS)]
    products = [(10, "P", "Books", None, None, None, None, TS)]
    items = [_line(1, 1000, 10), _line(2, 9999, 99, qty=0, price=None),
             _line(3, 1000, 99, qty=0), _line(4, 1000, 10, qty=0, price=None),
             _line(5, 1000, 10, qty=2, price=None), _line(6, 1000, 10, disc=None),
             _line(6, 1000, 10, disc=None)]
    t = _tables(spark, order_headers=headers, products=products, order_items=items)
    got = {r["order_item_id"]: (r["accepted"], r["reason"])
           for r in quality.quarantine_order_lines(t).collect()}
    assert got == {1: (True, None), 2: (False, "unknown_order"), 3: (False, "unknown_product"),
                   4: (False, "bad_quantity"), 5: (False, "missing_price"), 6: (True, None)}


def test_table_counts_include_empty_tables(spark):
    t = _tables(spark, customers=[_customer(1, "a@x.io"), _customer(1, "a@x.io")])
    got = {r["table_name"]: r["record_count"] for r in quality.table_counts(t).collect()}
    assert got["customers"] == 2 and got["order_items"] == 0 and len(got) == 7


def test_keys_are_looked_up_by_exact_email(spark):
    emails = ((3, "b@example.com"), (5, "a@example.com"), (7, "b@example.com"), (9, None))
    keys = customers.assign_customer_keys(_tables(spark, customers=[(*e, *[None] * 10) for e in emails]))
    asked = spark.createDataFrame([("a@example.com",), ("b@example.com",), ("B@example.com",), (None,)],
                                  "email string")
    found = {r.email: r.customer_key for r in customers.lookup_customer_key(keys, asked).collect()}
    assert found == {"b@example.com": 1, "a@example.com": 2, "B@example.com": None, None: None}
