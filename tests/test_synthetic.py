"""Synthetic shops are valid, deterministic and follow the intended shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsight.operators import quality
from shopsight.sources import synthetic
from shopsight.sources.tables import load_tables, read_table

AS_OF = dt.date(2025, 9, 30)


def test_synthetic_shop_passes_checks(spark, scratch, sf0001):
    customers = synthetic.synth_customers(spark, 800, AS_OF)
    known = {n: read_table(spark, sf0001, n) for n in ("products", "marketing_campaigns")}
    products = synthetic.synth_products(spark, 120, AS_OF, known["products"])
    campaigns = synthetic.synth_campaigns(spark, 12, AS_OF, known["marketing_campaigns"])
    counts = {r["table_name"]: r["record_count"] for r in synthetic.synthesize_shop_data(
        spark, scratch, AS_OF, customers, products, campaigns).collect()}
    assert counts["order_headers"] == 4000 and counts["customers"] == 800
    assert 1.8 * 4000 <= counts["order_items"] <= 2.4 * 4000
    t = load_tables(spark, scratch, optional=("order_status_log",))
    for name, columns in (("products", ["category", "subcategory"]), ("products", ["category", "brand"]),
                          ("marketing_campaigns", ["channel"])):
        new = t.table(name).select(columns).distinct()
        assert new.count() > 1 and new.subtract(known[name].select(columns)).count() == 0
    assert all(r["violations"] == 0 for r in quality.validate_constraints(t).collect())
    assert all(r["orphans"] == 0 for r in quality.check_foreign_keys(t).collect())
    shares = {r["order_status"]: r["n"] / 4000 for r in
              t.order_headers.groupBy("order_status").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert abs(shares["Completed"] - 0.7) < 0.03
    late = t.order_headers.join(t.customers, "customer_id").filter(
        F.col("order_date") < F.greatest("registration_date", F.lit("2020-01-01").cast("date")))
    assert late.count() == 0
    per_order = t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_order.filter((F.col("n") != F.col("d")) | (F.col("n") > 5)).count() == 0


def test_synthetic_rows_do_not_depend_on_partitioning(spark):
    a = synthetic.synth_customers(spark, 300, AS_OF).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthetic.synth_customers(spark, 300, AS_OF).repartition(5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
