"""Shared customers from monthly sketches against exact counts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from shopsight.plans.shared_customers import add_months, shared_customers
from shopsight.sources.tables import load_tables


def exact_customers(t, first: str, last: str) -> dict[str, set]:
    lines = (t.order_items.join(t.order_headers, "order_id").join(t.products, "product_id")
             .filter("order_status = 'Completed' and customer_id is not null and category is not null")
             .filter("subcategory is not null")
             .filter(F.date_format("order_date", "yyyy-MM").between(first, last)))
    return {r[0]: set(r[1]) for r in lines.groupBy(F.concat_ws("/", "category", "subcategory"))
            .agg(F.collect_set("customer_id")).collect()}


def check(found, exact, error=0.05):
    rows = {(r.group_a, r.group_b): r for r in found.collect()}
    assert set(rows) == set(combinations(sorted(exact), 2))
    for (a, b), r in rows.items():
        assert abs(r.customers_a - len(exact[a])) <= error * len(exact[a])
        assert abs(r.customers_b - len(exact[b])) <= error * len(exact[b])
        assert abs(r.shared - len(exact[a] & exact[b])) <= error * len(exact[a] | exact[b])


def test_estimates_for_any_range_of_months(spark, scratch, odd):
    t = load_tables(spark, odd)
    add_months(t, scratch, "2024-12")
    check(shared_customers(spark, scratch, "2024-03"), exact_customers(t, "2024-03", "2024-12"))
    # Later months are added without the orders of earlier ones.
    later = t.replace(order_headers=t.order_headers.filter("order_date >= '2025-01-01'"))
    add_months(later, scratch, "2025-12")
    add_months(later, scratch, "2025-12")
    check(shared_customers(spark, scratch), exact_customers(t, "0000", "9999"))
    check(shared_customers(spark, scratch, "2024-11", "2025-02"), exact_customers(t, "2024-11", "2025-02"))


def test_sketches_beyond_their_size_stay_within_the_error(spark, scratch, odd):
    t = load_tables(spark, odd)
    # Made-up customers: 120,000 of one group, 60,000 of another, a third of these shared.
    products = t.products.limit(0).unionByName(spark.createDataFrame(
        [(1, "A", "x"), (2, "B", "y")], "product_id long, category string, subcategory string"),
        allowMissingColumns=True)
    rows = spark.range(180_000).select(
        F.col("id").alias("order_id"), F.when(F.col("id") < 120_000, F.col("id"))
        .otherwise(F.col("id") - 20_000).alias("customer_id"), F.lit("Completed").alias("order_status"),
        F.lit("2024-05-05").cast("date").alias("order_date"),
        F.when(F.col("id") < 120_000, 1).otherwise(2).cast("long").alias("product_id"))
    add_months(t.replace(products=products, order_headers=rows, order_items=rows), scratch, "2024-05")
    row = shared_customers(spark, scratch).first()
    assert abs(row.customers_a - 120_000) <= 6_000 and abs(row.customers_b - 60_000) <= 3_000
    assert abs(row.shared - 20_000) <= 8_000
