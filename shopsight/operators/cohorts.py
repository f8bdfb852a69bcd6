"""Cohort retention and cohort revenue.

A customer's cohort is the month of their first completed order. Periods count calendar months
from the cohort month. Windows here are partitioned by cohort and run over at most one row per
later month, so their size is set by the calendar, not by the data volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.money import money, pct, ratio
from shopsight.functions.dates import as_of_date, month_key
from shopsight.operators.facts import (cohort_activity, completed_orders, customer_revenue_by_month,
                                       order_facts)
from shopsight.sources.tables import ShopTables


def cohort_retention(t: ShopTables, min_cohort_size: int = 100) -> DataFrame:
    """Share of each cohort (with at least ``min_cohort_size`` buyers) active in each later month."""
    activity = cohort_activity(t)
    sizes = (activity.filter(F.col("period_number") == 0)
             .select("cohort_month", F.col("customers_active").alias("total_customers"))
             .filter(F.col("total_customers") >= min_cohort_size))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month",
                    F.col("total_customers").cast("bigint").alias("total_customers"),
                    F.col("period_number").cast("int").alias("months_after_first_order"),
                    F.col("customers_active").cast("bigint").alias("customers_active"),
                    pct("customers_active", "total_customers").alias("retention_percentage"))
            .orderBy("cohort_month", "months_after_first_order"))


def cohort_revenue(t: ShopTables) -> DataFrame:
    """Net revenue per cohort and period, per active customer, and cumulated over periods."""
    per = (customer_revenue_by_month(t)
           .groupBy("cohort_month", "period_number")
           .agg(F.count(F.lit(1)).alias("active_customers"),
                F.sum("revenue").alias("total_revenue")))
    running = (Window.partitionBy("cohort_month").orderBy("period_number")
               .rowsBetween(Window.unboundedPreceding, 0))
    return (per.select(
        "cohort_month", F.col("period_number").cast("int").alias("months_after_first_order"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        money("total_revenue").alias("total_revenue"),
        ratio("total_revenue", "active_customers").alias("avg_revenue_per_customer"),
        money(F.sum("total_revenue").over(running)).alias("cumulative_revenue"))
        .orderBy("cohort_month", "months_after_first_order"))


def repeat_purchase_rate(t: ShopTables, as_of: date | str | None, within_days: int = 90
                         ) -> DataFrame:
    """Share of each month's first-time buyers who order again within ``within_days`` days.

    Over completed orders with a customer and a date. A buyer repeats when another completed
    order (a second one on the first day counts) is dated at most ``within_days`` after the first.
    Months in which some first-time buyer's days are not over at ``as_of`` are left out.
    Orders are counted per customer and day before the join, so a heavy buyer never fills one task.
    """
    orders = (t.order_headers.filter(F.col("order_status") == F.lit(t.completed_status))
              .filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", "order_date").agg(F.count("*").alias("orders")))
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    first = first.filter(F.date_add(F.last_day("first_order_date"), within_days)
                         <= as_of_date(as_of))
    within = (orders.join(first, "customer_id")
              .filter(F.col("order_date") <= F.date_add("first_order_date", within_days))
              .groupBy("customer_id", "first_order_date")
              .agg(F.sum("orders").alias("early_orders")))
    return (within.groupBy(F.date_format("first_order_date", "yyyy-MM").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("new_buyers"),
                 F.count_if(F.col("early_orders") >= 2).alias("repeat_buyers"))
            .select("cohort_month", F.col("new_buyers").cast("bigint").alias("new_buyers"),
                    F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
                    pct("repeat_buyers", "new_buyers").alias("repeat_rate_pct")))


def new_vs_returning_revenue(t: ShopTables) -> DataFrame:
    """Completed orders and net revenue per order month, split into first and repeat orders.

    Over completed orders with a customer and a date. A customer's first order is their earliest
    completed order by date, then order id; every later one is a repeat order. Orders without
    lines count as orders and add no revenue. ``repeat_revenue_share_pct`` is repeat revenue as a
    share of the month's revenue (NULL on a zero base).

    The first order of each customer is a ``min`` over (date, id), an aggregate with map-side
    combining, so a customer with a huge number of orders never lands in one task; the order
    totals are per-order roll-ups of the lines.
    """
    orders = (completed_orders(t)
              .filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))
    first = (orders.groupBy("customer_id")
             .agg(F.min(F.struct("order_date", "order_id")).alias("_f"))
             .select(F.col("_f.order_id").alias("order_id"), F.lit(True).alias("_first")))
    totals = order_facts(t).select("order_id", "order_total")
    rows = orders.join(first, "order_id", "left").join(totals, "order_id", "left")
    is_first = F.col("_first").isNotNull()
    per = rows.groupBy(month_key("order_date").alias("month")).agg(
        F.count_if(is_first).alias("first_orders"),
        F.coalesce(F.sum(F.when(is_first, F.col("order_total"))), F.lit(0)).alias("first_rev"),
        F.count_if(~is_first).alias("repeat_orders"),
        F.coalesce(F.sum(F.when(~is_first, F.col("order_total"))), F.lit(0)).alias("repeat_rev"))
    return per.select(
        "month",
        F.col("first_orders").cast("bigint").alias("first_orders"),
        money("first_rev").alias("first_order_revenue"),
        F.col("repeat_orders").cast("bigint").alias("repeat_orders"),
        money("repeat_rev").alias("repeat_order_revenue"),
        pct("repeat_rev", F.col("first_rev") + F.col("repeat_rev"))
        .alias("repeat_revenue_share_pct"))


def second_purchase_curve(t: ShopTables, as_of: date | str | None) -> DataFrame:
    """Share of first-time buyers who return within how many days: ``days, at_risk, returned,
    returned_share``.

    A buyer with one order so far may still return, so they count as at risk up to ``as_of`` and no
    longer (a Kaplan-Meier estimate). Orders are counted per customer and day first; after that no
    window holds more rows than there are days.
    """
    end = as_of_date(as_of)
    days = (completed_orders(t).filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= end))
            .groupBy("customer_id", "order_date").agg(F.count("*").alias("orders")))
    first = Window.partitionBy("customer_id").orderBy("order_date")
    second = F.when(F.col("orders") > 1, F.col("order_date")).otherwise(F.lead("order_date").over(first))
    waits = (days.withColumns({"second": second, "k": F.row_number().over(first)}).filter("k = 1")
             .groupBy(F.datediff(F.coalesce("second", end), "order_date").alias("days"))
             .agg(F.count("*").alias("waits"), F.count("second").alias("returned")))
    longest_first = Window.orderBy(F.desc("days"))
    at_risk = F.sum("waits").over(longest_first)
    stay = 1 - F.col("returned") / F.col("at_risk")
    return (waits.withColumn("at_risk", at_risk).filter("returned > 0")
            .select("days", "at_risk", "returned",
                    (1 - F.product(stay).over(Window.orderBy("days"))).alias("returned_share")))
