"""Shared relations every report builds on.

All revenue derives from ``quantity * unit_price - discount_amount`` over lines of orders whose
status is exactly the completed status. Re-delivered copies of a line (same ``order_item_id``,
all columns equal) count once.

Partitioning: lines are joined to their headers on ``order_id`` and the copies are removed right
after the join, keyed on ``(order_id, order_item_id)``. Because copies agree on ``order_id``, that
removal needs no shuffle of its own: it reuses the join's ``order_id`` partitioning, and so do the
per-order roll-ups that follow. All of them hold their task's lines in memory, so the number of
tasks grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.dates import month_key, months_between_calendar
from shopsight.functions.money import money, net_revenue
from shopsight.sources.tables import ShopTables

LINE_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_amount")
#: About how many order lines one task joins, sorts and rolls up.
LINES_PER_TASK = 150_000


def completed_orders(t: ShopTables) -> DataFrame:
    """Headers of completed orders: ``order_id, customer_id, order_date``."""
    return (t.order_headers
            .filter(F.col("order_status") == F.lit(t.completed_status))
            .select("order_id", "customer_id", "order_date"))


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with re-delivered copies removed (one row per ``order_item_id``)."""
    return items.dropDuplicates(["order_item_id"])


def line_tasks(items: DataFrame) -> int:
    """How many tasks share the work on these order lines."""
    return max(-(-items.count() // LINES_PER_TASK), items.sparkSession.sparkContext.defaultParallelism)


def lines_of(t: ShopTables, orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines of the given orders, with the order's columns attached.

    ``orders`` must hold ``order_id`` once per order. Lines without a matching order drop out.
    Copies agree in every column, so removing them keyed on ``(order_id, order_item_id)`` keeps
    the join's partitioning, and columns no report reads are pruned from the scan. Filters on
    order columns belong in ``orders``, where they reach the header scan.
    """
    lines = t.order_items.select(*LINE_COLUMNS, *extra)
    tasks = line_tasks(t.order_items)
    # The join, the copy removal and later per-order roll-ups all reuse this one shuffle.
    return (lines.repartition(tasks, "order_id")
            .join(orders.repartition(tasks, "order_id"), "order_id")
            .dropDuplicates(["order_id", "order_item_id"]))


def net_lines(t: ShopTables, orders: DataFrame | None = None) -> DataFrame:
    """Completed lines with their net revenue, order date and customer.

    Columns: order_item_id, order_id, customer_id, product_id, order_date, quantity, unit_price,
    discount_amount, net_revenue. ``orders`` narrows the completed orders first (e.g. to a date
    window) so the filter reaches the header scan.
    """
    if orders is None and t.completed_lines is not None:
        return t.completed_lines
    lines = lines_of(t, orders if orders is not None else completed_orders(t))
    return lines.select(
        "order_item_id", "order_id", "customer_id", "product_id", "order_date", "quantity",
        "unit_price", "discount_amount", net_revenue().alias("net_revenue"))


def completed_lines_where(t: ShopTables, condition: Column) -> DataFrame:
    """Completed lines whose order satisfies ``condition`` (on order_id, customer_id or
    order_date). The condition reaches the header scan, or the materialized lines if present."""
    if t.completed_lines is not None:
        return t.completed_lines.filter(condition)
    return net_lines(t, completed_orders(t).filter(condition))


def materialize_completed_lines(t: ShopTables, path: str) -> ShopTables:
    """Write the completed lines once to ``path`` and return tables that read them from there."""
    net_lines(t).write.mode("errorifexists").parquet(path)
    return t.replace(completed_lines=t.customers.sparkSession.read.parquet(path))


def net_lines_report(t: ShopTables) -> DataFrame:
    """:func:`net_lines` with the output money type."""
    return net_lines(t).withColumn("net_revenue", money("net_revenue"))


def order_facts(t: ShopTables, lines: DataFrame | None = None) -> DataFrame:
    """One row per completed order with lines.

    ``order_total`` (net sum, NULL when every net is NULL), ``net_lines`` (lines with a non-NULL
    net), ``line_count`` and ``units``. Grouping on ``order_id`` reuses the lines' partitioning.
    """
    lines = lines if lines is not None else net_lines(t)
    return lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum("net_revenue").alias("order_total"),
        F.count("net_revenue").alias("net_lines"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
    )


def order_totals(t: ShopTables) -> DataFrame:
    """Net total of each completed order that has lines: ``order_id, order_date, order_total``."""
    return order_facts(t).select("order_id", "order_date", money("order_total").alias("order_total"))


def customer_cohorts(t: ShopTables) -> DataFrame:
    """First completed order per buyer: ``customer_id, first_order_date, cohort_month``.

    Counts completed orders with or without lines; includes ids missing from ``customers``.
    """
    return (completed_orders(t)
            .filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"))
            .withColumn("cohort_month", month_key("first_order_date")))


def customer_monthly_activity(t: ShopTables) -> DataFrame:
    """One row per completed order of each buyer with cohort, activity month and period number.

    The first order date comes from a per-customer aggregate joined back (not a window), so a
    customer with a huge share of the orders never lands in one task.
    """
    orders = completed_orders(t).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return (orders.join(first, "customer_id")
            .select(
                "order_id", "customer_id",
                month_key("first_order_date").alias("cohort_month"),
                "first_order_date",
                month_key("order_date").alias("activity_month"),
                months_between_calendar("order_date", "first_order_date").alias("period_number")))


def cohort_activity(t: ShopTables) -> DataFrame:
    """Distinct active buyers per ``(cohort_month, period_number)``."""
    # One row per buyer and month before the join, so no buyer's orders fill a task.
    orders = completed_orders(t).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("active_month")).agg(
        F.min("order_date").alias("first_in_month"))
    first = months.groupBy("customer_id").agg(F.min("first_in_month").alias("first_order_date"))
    return (months.join(first, "customer_id")
            .select(month_key("first_order_date").alias("cohort_month"),
                    months_between_calendar("active_month", "first_order_date")
                    .alias("period_number"))
            .groupBy("cohort_month", "period_number")
            .agg(F.count(F.lit(1)).alias("customers_active")))


def cohort_sizes(t: ShopTables) -> DataFrame:
    """Number of buyers per first-purchase month."""
    orders = completed_orders(t).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return (first.groupBy(month_key("first_order_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("cohort_size")))


def customer_revenue_by_month(t: ShopTables) -> DataFrame:
    """Net revenue per buyer and calendar month, with cohort and period number.

    Lines are rolled up to (customer, month) first, so the join with the cohort table carries one
    row per customer-month rather than one per line.
    """
    lines = net_lines(t).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_month = (lines.groupBy("customer_id", month_key("order_date").alias("revenue_month"))
                 .agg(F.sum("net_revenue").alias("revenue"),
                      F.min("order_date").alias("_month_date")))
    cohorts = customer_cohorts(t).filter(F.col("first_order_date").isNotNull())
    return (per_month.join(cohorts, "customer_id")
            .select("customer_id", "cohort_month", "revenue_month",
                    months_between_calendar("_month_date", "first_order_date")
                    .alias("period_number"),
                    money("revenue").alias("revenue")))


def product_order_counts(t: ShopTables) -> DataFrame:
    """Distinct completed orders containing each product (ids missing from products included)."""
    return (net_lines(t).filter(F.col("product_id").isNotNull())
            .select("product_id", "order_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("total_orders")))


def customer_order_facts(t: ShopTables) -> DataFrame:
    """Per-customer completed-order aggregates, over non-NULL customer ids.

    frequency (completed orders, with or without lines), first/last order date, and over lines:
    monetary_value (net sum, NULL without lines) and avg_line_value (mean net per line, scale 6).
    """
    orders = (completed_orders(t).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count("order_id").alias("frequency"),
                   F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date")))
    lines = (net_lines(t).filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.sum("net_revenue").alias("monetary_value"),
                  F.avg("net_revenue").alias("avg_line_value"),
                  F.count("net_revenue").alias("net_line_count")))
    return orders.join(lines, "customer_id", "left")
