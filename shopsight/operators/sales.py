"""Sales overview, calendar patterns and demographics.

Means are rounded once from exact sums and counts (see :func:`shopsight.functions.money.ratio`).
Note the two meanings of "average order value" that the shop's reports use: a mean per *line*
(monthly trend, age groups) and a mean per *order* (summary, weekday, seasonality).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import age_years, day_name, month_key, month_name, window_start
from shopsight.functions.money import currency, line_profit, money, pct, ratio, thousands
from shopsight.operators.facts import (completed_lines_where, completed_orders,
                                       customer_order_facts, net_lines, order_facts)
from shopsight.sources.tables import ShopTables


def business_summary(t: ShopTables) -> DataFrame:
    """Four headline figures as text rows ``metric, value``.

    Total Revenue (net over completed lines), Total Orders (completed, with or without lines),
    Total Customers (all rows) and Average Order Value (mean completed order total).
    """
    totals = order_facts(t).agg(F.sum("order_total").alias("revenue"),
                                F.count("order_total").alias("orders_with_total"))
    revenue = totals.select(F.lit("Total Revenue").alias("metric"),
                            currency(F.coalesce("revenue", F.lit(0))).alias("value"))
    aov = totals.select(F.lit("Average Order Value").alias("metric"),
                        currency(F.coalesce(ratio("revenue", "orders_with_total"), F.lit(0)))
                        .alias("value"))
    orders = completed_orders(t).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("Total Orders").alias("metric"), thousands("n").alias("value"))
    customers = t.customers.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("Total Customers").alias("metric"), thousands("n").alias("value"))
    return revenue.unionByName(orders).unionByName(customers).unionByName(aov)


def monthly_revenue_trend(t: ShopTables, as_of: date | str | None, months: int = 24) -> DataFrame:
    """Orders, revenue and mean line value per month since ``as_of - months`` (no upper bound)."""
    facts = order_facts(t, completed_lines_where(
        t, F.col("order_date") >= window_start(as_of, months)))
    return (facts.groupBy(month_key("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_total").alias("revenue"),
                 F.sum("net_lines").alias("net_line_count"))
            .select("month", F.col("total_orders").cast("bigint").alias("total_orders"),
                    money("revenue").alias("revenue"),
                    ratio("revenue", "net_line_count").alias("avg_order_value"))
            .orderBy("month"))


def customers_by_state(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` states with most customers, their share of all customers and mean stored CLV.

    The share's denominator is a window over the per-state rows, one per distinct state value.
    """
    per_state = t.customers.groupBy("state").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("customer_lifetime_value").alias("_clv_sum"),
        F.count("customer_lifetime_value").alias("_clv_n"))
    everyone = F.sum("customer_count").over(Window.partitionBy())
    return (per_state
            .select("state", F.col("customer_count").cast("bigint").alias("customer_count"),
                    pct("customer_count", everyone).alias("percentage"),
                    ratio("_clv_sum", "_clv_n").alias("avg_clv"))
            .orderBy(F.desc("customer_count"), F.asc_nulls_last("state"))
            .limit(n))


def category_lines(t: ShopTables) -> DataFrame:
    """Completed lines whose product exists, with the product's category and cost.

    The join on ``product_id`` meets the bestseller's hot key; adaptive execution splits that
    partition (skew join) instead of sending a tenth of all lines to one task.
    """
    products = t.products.select("product_id", "category", "cost_price")
    return net_lines(t).join(products, "product_id")


def category_sales(t: ShopTables) -> DataFrame:
    """Orders, units, revenue, mean unit price and discounts per category (completed lines)."""
    return (category_lines(t).groupBy("category")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").alias("units_sold"),
                 F.sum("net_revenue").alias("revenue"),
                 F.sum("unit_price").alias("_price_sum"),
                 F.count("unit_price").alias("_price_n"),
                 F.sum("discount_amount").alias("total_discounts"))
            .select("category", F.col("orders").cast("bigint").alias("orders"),
                    F.col("units_sold").cast("bigint").alias("units_sold"),
                    money("revenue").alias("revenue"),
                    ratio("_price_sum", "_price_n").alias("avg_unit_price"),
                    money("total_discounts").alias("total_discounts"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))


TIME_TO_FIRST_PURCHASE_BUCKETS = ("Same Day", "1 Week", "1 Month", "3 Months",
                                  "More than 3 Months")


def time_to_first_purchase(t: ShopTables) -> DataFrame:
    """Customers bucketed by days from registration to their first order of any status.

    A negative gap lands in '1 Week'; a NULL registration date in the last bucket. The share's
    denominator counts every customer, buyers or not.
    """
    first = (t.order_headers.filter(F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("first_order")))
    gap = F.datediff("first_order", "registration_date")
    bucket = (F.when(F.col("first_order").isNull(), F.lit(None))
              .when(gap == 0, "Same Day").when(gap <= 7, "1 Week").when(gap <= 30, "1 Month")
              .when(gap <= 90, "3 Months").otherwise("More than 3 Months"))
    # Non-buyers form a NULL bucket: they count in the denominator, then drop out.
    everyone = (t.customers.select("customer_id", "registration_date")
                .join(first, "customer_id", "left")
                .groupBy(bucket.alias("time_to_first_purchase"))
                .agg(F.count(F.lit(1)).alias("customer_count")))
    total = F.sum("customer_count").over(Window.partitionBy())  # at most six bucket rows
    order = F.array_position(F.array(*[F.lit(b) for b in TIME_TO_FIRST_PURCHASE_BUCKETS]),
                             F.col("time_to_first_purchase"))
    return (everyone.select("time_to_first_purchase",
                            F.col("customer_count").cast("bigint").alias("customer_count"),
                            pct("customer_count", total).alias("percentage"))
            .filter(F.col("time_to_first_purchase").isNotNull())
            .orderBy(order))


AGE_GROUPS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")


def age_group(age: Column) -> Column:
    """Age band label; minors fall in the youngest band."""
    return (F.when(age < 25, "18-24").when(age < 35, "25-34").when(age < 45, "35-44")
            .when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))


def age_group_sales(t: ShopTables, as_of: date | str | None) -> DataFrame:
    """Customers, completed orders, revenue and mean line value per age band at ``as_of``."""
    facts = customer_order_facts(t)
    people = (t.customers.filter(F.col("birth_date").isNotNull())
              .select("customer_id", age_group(age_years("birth_date", as_of)).alias("age_group"))
              .join(facts, "customer_id", "left"))
    order = F.array_position(F.array(*[F.lit(g) for g in AGE_GROUPS]), F.col("age_group"))
    return (people.groupBy("age_group")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("frequency"), F.lit(0)).alias("orders"),
                 F.sum("monetary_value").alias("revenue"),
                 F.sum("net_line_count").alias("_lines"))
            .select("age_group", F.col("customers").cast("bigint").alias("customers"),
                    F.col("orders").cast("bigint").alias("orders"),
                    money("revenue").alias("revenue"),
                    ratio("revenue", "_lines").alias("avg_order_value"))
            .orderBy(order))


def _dated_order_facts(t: ShopTables) -> DataFrame:
    return order_facts(t).filter(F.col("order_date").isNotNull())


def weekday_pattern(t: ShopTables) -> DataFrame:
    """Completed orders and mean order total per weekday, Sunday first."""
    return (_dated_order_facts(t)
            .groupBy(F.dayofweek("order_date").alias("_dow"),
                     day_name("order_date").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_total").alias("_sum"), F.count("order_total").alias("_n"))
            .orderBy("_dow")
            .select("day_of_week", F.col("order_count").cast("bigint").alias("order_count"),
                    ratio("_sum", "_n").alias("avg_order_value")))


def month_seasonality(t: ShopTables) -> DataFrame:
    """Completed orders, revenue and mean order total per calendar month, all years pooled."""
    return (_dated_order_facts(t)
            .groupBy(F.month("order_date").alias("_m"), month_name("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").alias("revenue"), F.count("order_total").alias("_n"))
            .orderBy("_m")
            .select("month", F.col("orders").cast("bigint").alias("orders"),
                    money("revenue").alias("revenue"),
                    ratio("revenue", "_n").alias("avg_order_value")))


def quarterly_revenue(t: ShopTables) -> DataFrame:
    """Completed net revenue per calendar quarter (1-4), all years pooled."""
    return (net_lines(t).filter(F.col("order_date").isNotNull())
            .groupBy(F.quarter("order_date").cast("int").alias("quarter"))
            .agg(money(F.sum("net_revenue")).alias("revenue"))
            .orderBy("quarter"))


def category_margins(t: ShopTables) -> DataFrame:
    """Profit, revenue and margin percent per category over completed lines."""
    return (category_lines(t).groupBy("category")
            .agg(F.sum(line_profit()).alias("profit"), F.sum("net_revenue").alias("revenue"))
            .select("category", money("profit").alias("profit"), money("revenue").alias("revenue"),
                    pct("profit", "revenue").alias("profit_margin"))
            .orderBy(F.desc_nulls_last("profit_margin"), F.asc_nulls_last("category")))


def rolling_7_day_revenue(t: ShopTables) -> DataFrame:
    """Daily completed revenue, zero-filled between the first and last day, with a 7-day total.

    The calendar has one row per day of the sales history, so its size is set by the date span,
    not by the data volume; the trailing sum is a window over those day rows.
    """
    daily = (net_lines(t).filter(F.col("order_date").isNotNull())
             .groupBy("order_date").agg(F.sum("net_revenue").alias("revenue")))
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = (days.join(daily, "order_date", "left")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0))))
    week = Window.orderBy("order_date").rowsBetween(-6, 0)
    return filled.select("order_date", money("revenue").alias("revenue"),
                         money(F.sum("revenue").over(week)).alias("revenue_7d"))


ROLLUP_LEVELS = {0: "category_state_year", 2: "category_year", 6: "year", 7: "total"}


def revenue_by_category_state_year(t: ShopTables) -> DataFrame:
    """Completed revenue and orders over (category, state, year) with subtotals.

    Grouping sets: (category, state, year), (category, year), (year) and the grand total; ``level``
    names the set, so NULL categories or states stay ordinary groups.
    """
    customers = t.customers.select("customer_id", "state")
    lines = (category_lines(t).join(customers, "customer_id")
             .withColumn("year", F.year("order_date").cast("int")))
    grouped = lines.groupingSets(
        [["category", "state", "year"], ["category", "year"], ["year"], []],
        "category", "state", "year",
    ).agg(F.sum("net_revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"),
          F.grouping_id("category", "state", "year").alias("_gid"))
    level = F.when(F.col("_gid") == 0, ROLLUP_LEVELS[0])
    for gid, name in list(ROLLUP_LEVELS.items())[1:]:
        level = level.when(F.col("_gid") == gid, name)
    return grouped.select(level.alias("level"), "category", "state", "year",
                          money("revenue").alias("revenue"),
                          F.col("orders").cast("bigint").alias("orders"))


def payment_method_mix(t: ShopTables) -> DataFrame:
    """Completed orders, revenue and mean order total per order month and payment method.

    ``orders`` counts completed orders with or without lines; the mean is over orders with lines.
    A NULL payment method is its own group.
    """
    orders = (t.order_headers.filter(F.col("order_status") == F.lit(t.completed_status))
              .filter(F.col("order_date").isNotNull())
              .select("order_id", "order_date", "payment_method"))
    totals = order_facts(t).select("order_id", "order_total")
    return (orders.join(totals, "order_id", "left")
            .groupBy(month_key("order_date").alias("month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"),
                 F.count("order_total").alias("_with_total"))
            .select("month", "payment_method", F.col("orders").cast("bigint").alias("orders"),
                    money("revenue").alias("revenue"),
                    ratio("revenue", "_with_total").alias("avg_order_value")))


def shipping_cost_share(t: ShopTables) -> DataFrame:
    """Shipping cost of completed orders as a share of their net revenue, per month and state.

    Shipping is charged per order and is not revenue; the share shows how much it adds on top.
    Orders of unknown customers form a NULL state group.
    """
    headers = (t.order_headers.filter(F.col("order_status") == F.lit(t.completed_status))
               .filter(F.col("order_date").isNotNull())
               .select("order_id", "customer_id", "order_date", "shipping_cost"))
    totals = order_facts(t).select("order_id", "order_total")
    states = t.customers.select("customer_id", "state")
    rows = (headers.join(totals, "order_id", "left").join(states, "customer_id", "left")
            .groupBy(month_key("order_date").alias("month"), "state")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("shipping_cost").alias("shipping"),
                 F.sum("order_total").alias("revenue")))
    return rows.select("month", "state", F.col("orders").cast("bigint").alias("orders"),
                       money("shipping").alias("shipping_cost"), money("revenue").alias("revenue"),
                       pct("shipping", "revenue").alias("shipping_share_pct"))


def discount_effect(t: ShopTables) -> DataFrame:
    """Discounted versus full-price completed lines per order month and category.

    A line is discounted when its discount amount is above zero and full price when it is zero;
    lines with a NULL discount form a NULL ``discounted`` group. Columns: month, category,
    discounted, lines, orders (distinct orders with such a line), units, gross_revenue
    (quantity * unit_price), discounts, revenue (net) and discount_pct (discounts as a share of
    gross). Only lines whose product is in the catalogue carry a category.
    """
    lines = (category_lines(t).filter(F.col("order_date").isNotNull())
             .withColumn("discounted", F.col("discount_amount") > 0))
    return (lines.groupBy(month_key("order_date").alias("month"), "category", "discounted")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"),
                 F.sum("discount_amount").alias("discounts"),
                 F.sum("net_revenue").alias("revenue"))
            .select("month", "category", "discounted",
                    F.col("lines").cast("bigint").alias("lines"),
                    F.col("orders").cast("bigint").alias("orders"),
                    F.col("units").cast("bigint").alias("units"),
                    money("gross").alias("gross_revenue"), money("discounts").alias("discounts"),
                    money("revenue").alias("revenue"),
                    pct("discounts", "gross").alias("discount_pct")))


def monthly_profit_and_loss(t: ShopTables) -> DataFrame:
    """Completed revenue per month, and what remains after goods, shipping and acquisition.

    Undated orders and acquisition records share a row without a month. A line with an unknown
    part is skipped in the sums that need this part. Lines are summed per month and product before
    they meet the product's cost, so a bestseller never fills a task.
    """
    per_product = (net_lines(t).groupBy(month_key("order_date").alias("month"), "product_id")
                   .agg(F.sum("net_revenue").alias("revenue"),
                        F.sum(F.when(F.col("net_revenue").isNotNull(), F.col("quantity")))
                        .alias("units")))
    none = F.lit(None).cast("decimal(38,2)")
    sold = (per_product.join(t.products.select("product_id", "cost_price"), "product_id", "left")
            .select("month", money("revenue").alias("revenue"),
                    money(F.col("revenue") - F.col("cost_price") * F.col("units"))
                    .alias("gross_profit"),
                    none.alias("shipping_cost"), none.alias("acquisition_cost")))
    shipped = (t.order_headers.filter(F.col("order_status") == F.lit(t.completed_status))
               .select(month_key("order_date").alias("month"), none.alias("revenue"),
                       none.alias("gross_profit"), money("shipping_cost").alias("shipping_cost"),
                       none.alias("acquisition_cost")))
    acquired = t.customer_acquisition.select(
        month_key("acquisition_date").alias("month"), none.alias("revenue"),
        none.alias("gross_profit"), none.alias("shipping_cost"),
        money("acquisition_cost").alias("acquisition_cost"))
    amounts = ("revenue", "gross_profit", "shipping_cost", "acquisition_cost")
    return (sold.unionByName(shipped).unionByName(acquired).groupBy("month")
            .agg(*(money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in amounts))
            .withColumn("contribution", money(F.col("gross_profit") - F.col("shipping_cost")
                                              - F.col("acquisition_cost"))))
