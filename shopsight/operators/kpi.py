"""Monthly KPIs over a trailing window, with month-over-month growth.

The window starts ``months`` calendar months before ``as_of`` and has no upper bound, so twelve
months usually give thirteen rows (the first one partial). Growth compares each month with the
previous month present. The per-month roll-up is staged (line -> order -> customer-month ->
month) so distinct counts never need a row-multiplying expand, and the final windows run over at
most one row per calendar month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import month_key, window_start
from shopsight.functions.money import growth_pct, money, ratio
from shopsight.operators.facts import completed_lines_where, customer_cohorts, order_facts
from shopsight.sources.tables import ShopTables

KPI_COLUMNS = ("month", "active_customers", "total_orders", "revenue", "aov", "units_sold",
               "new_customers")


def windowed_order_facts(t: ShopTables, as_of: date | str | None, months: int,
                         only_months: list[str] | None = None) -> DataFrame:
    """Per-order facts of completed orders dated on or after ``as_of - months``."""
    condition = F.col("order_date") >= window_start(as_of, months)
    if only_months is not None:
        condition = condition & month_key("order_date").isin(only_months)
    return order_facts(t, completed_lines_where(t, condition))


def monthly_rollup(orders: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Roll per-order facts up to months.

    ``orders`` holds ``order_id, customer_id, order_date, order_total, units``; ``cohorts`` holds
    ``customer_id, cohort_month``. New customers are those whose cohort month is the month.
    """
    per_customer = (orders
                    .groupBy(month_key("order_date").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("order_total").alias("revenue"),
                         F.sum("units").alias("units")))
    tagged = per_customer.join(cohorts.select("customer_id", "cohort_month"), "customer_id",
                               "left")
    return (tagged.groupBy("month")
            .agg(F.count("customer_id").alias("active_customers"),
                 F.sum("orders").alias("total_orders"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("units").alias("units_sold"),
                 F.count(F.when(F.col("cohort_month") == F.col("month"), F.col("customer_id")))
                 .alias("new_customers")))


def monthly_metrics(t: ShopTables, as_of: date | str | None, months: int = 12,
                    only_months: list[str] | None = None) -> DataFrame:
    """Per-month active customers, orders, revenue, order value, units and new customers.

    Over completed lines with ``order_date >= as_of - months``. ``aov`` is revenue per order,
    rounded to 2. A new customer's first completed order in all history falls in the month.
    ``only_months`` restricts the roll-up to those 'YYYY-MM' months (first purchases still come
    from all history).
    """
    facts = windowed_order_facts(t, as_of, months, only_months)
    rolled = monthly_rollup(facts, customer_cohorts(t))
    return rolled.select(
        "month",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money("revenue").alias("revenue"),
        ratio("revenue", "total_orders").alias("aov"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("new_customers").cast("bigint").alias("new_customers"),
    )


def _by_month() -> Window:
    # One row per calendar month in the window: a single ordered partition is tiny.
    return Window.orderBy("month")


def kpi_dashboard(t: ShopTables, as_of: date | str | None, months: int = 12) -> DataFrame:
    """Monthly KPIs with revenue, order and customer growth against the previous month present."""
    m = monthly_metrics(t, as_of, months)
    w = _by_month()
    return m.select(
        "month", "active_customers", "new_customers", "total_orders", "revenue",
        F.col("aov").alias("avg_order_value"), "units_sold",
        growth_pct("revenue", F.lag("revenue").over(w)).alias("revenue_growth_pct"),
        growth_pct("total_orders", F.lag("total_orders").over(w)).alias("orders_growth_pct"),
        growth_pct("active_customers", F.lag("active_customers").over(w))
        .alias("customer_growth_pct"),
    )


def mom_growth(t: ShopTables, as_of: date | str | None, months: int = 12) -> DataFrame:
    """Monthly revenue, orders and customers with growth against the previous month present."""
    facts = windowed_order_facts(t, as_of, months)
    monthly = (facts.groupBy(month_key("order_date").alias("month"))
               .agg(F.sum("order_total").alias("revenue"),
                    F.count(F.lit(1)).alias("total_orders"),
                    F.count_distinct("customer_id").alias("active_customers")))
    w = _by_month()
    prev_rev = F.lag("revenue").over(w)
    return monthly.select(
        "month", money("revenue").alias("revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        money(prev_rev).alias("prev_month_revenue"),
        growth_pct("revenue", prev_rev).alias("revenue_growth_pct"),
        growth_pct("total_orders", F.lag("total_orders").over(w)).alias("orders_growth_pct"),
        growth_pct("active_customers", F.lag("active_customers").over(w))
        .alias("customers_growth_pct"),
    )
