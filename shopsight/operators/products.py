"""Product analyses: per-product sales and profit, top products, category roll-up, velocity and
return rates.

Lines are first reduced to one row per product with map-side combining, and only then joined to
the product table. That keeps the join small and free of the bestseller's hot key, which sits on
about a tenth of all lines. Profit is recovered exactly from the per-product sums:
``sum((price - cost) * qty - discount) = sum(net) - cost * sum(qty)`` over the lines whose net is
defined (a line's profit is NULL exactly when its net is).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date, utc_date
from shopsight.functions.money import money, pct, ratio
from shopsight.functions.ranking import with_ntile
from shopsight.operators.facts import distinct_lines, lines_of, net_lines
from shopsight.sources.tables import ShopTables

PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory", "brand",
                   "cost_price", "order_count", "units_sold", "total_revenue",
                   "avg_selling_price", "avg_profit_per_unit", "total_profit",
                   "avg_discount_percent")


def product_line_sums(t: ShopTables, compat: bool = False) -> DataFrame:
    """Per-product sums over completed lines (non-NULL product ids)."""
    lines = net_lines(t).filter(F.col("product_id").isNotNull())
    net_defined = F.col("net_revenue").isNotNull()
    price = F.col("unit_price")
    guarded = (price != 0) & (price != 1) if compat else (price != 0)
    per_unit = F.when(F.col("quantity") != 0, F.col("net_revenue") / F.col("quantity"))
    discount_pct = F.when(guarded, F.col("discount_amount") * F.lit(100) / price)
    return (lines.groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum("quantity").alias("units_sold"),
                 F.sum("net_revenue").alias("total_revenue"),
                 F.sum(F.when(net_defined, F.col("quantity"))).alias("_net_units"),
                 F.avg(F.col("unit_price").cast("double")).alias("avg_selling_price"),
                 F.avg(per_unit).alias("_avg_net_per_unit"),
                 F.avg(discount_pct).alias("_avg_discount_pct")))


def product_metrics(t: ShopTables, compat: bool = False) -> DataFrame:
    """Sales, profit and discount figures for every product over completed lines.

    Unsold products get zeros. ``compat=True`` reproduces the original report: units, revenue and
    profit multiplied by the product's number of lines of any status (a join fan-out), profit per
    unit without subtracting cost, and lines priced 1.00 dropped from the discount mean. The
    fan-out is computed as a multiplier, never by running the fan-out join.
    """
    sums = product_line_sums(t, compat=compat)
    cost = F.col("cost_price")
    profit = F.col("total_revenue") - cost * F.col("_net_units")
    per_unit = F.col("_avg_net_per_unit") if compat else F.col("_avg_net_per_unit") - cost
    products = t.products.select("product_id", "product_name", "category", "subcategory",
                                 "brand", "cost_price")
    joined = products.join(sums, "product_id", "left")
    fan = F.lit(1)
    if compat:
        any_status = (distinct_lines(t.order_items.select("order_item_id", "product_id"))
                      .filter(F.col("product_id").isNotNull())
                      .groupBy("product_id").agg(F.count(F.lit(1)).alias("_fan")))
        joined = joined.join(any_status, "product_id", "left")
        fan = F.coalesce(F.col("_fan"), F.lit(0))

    def zero(c):
        return F.coalesce(c, F.lit(0))

    return joined.select(
        "product_id", "product_name", "category", "subcategory", "brand", "cost_price",
        zero(F.col("order_count")).cast("bigint").alias("order_count"),
        zero(F.col("units_sold") * fan).cast("bigint").alias("units_sold"),
        money(zero(F.col("total_revenue") * fan)).alias("total_revenue"),
        zero(F.col("avg_selling_price").cast("double")).alias("avg_selling_price"),
        zero(per_unit.cast("double")).alias("avg_profit_per_unit"),
        money(zero(profit * fan)).alias("total_profit"),
        zero(F.round(F.col("_avg_discount_pct"), 2)).cast("decimal(38,2)")
        .alias("avg_discount_percent"))


def top_products(t: ShopTables, n: int = 20, compat: bool = False) -> DataFrame:
    """The ``n`` products with the highest completed net revenue (ties by product id)."""
    return (product_metrics(t, compat=compat)
            .orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(n))


def category_performance(t: ShopTables, compat: bool = False) -> DataFrame:
    """Product figures rolled up per category, with profit margin percent.

    ``order_count`` adds per-product order counts, so an order with two products of a category
    counts twice; ``avg_price`` is a mean of per-product means with unsold products as 0.
    """
    return (product_metrics(t, compat=compat).groupBy("category")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("order_count").alias("order_count"),
                 F.sum("units_sold").alias("units_sold"),
                 F.sum("total_revenue").alias("revenue"),
                 F.avg("avg_selling_price").alias("avg_price"),
                 F.avg(F.col("cost_price").cast("double")).alias("avg_cost"),
                 F.sum("total_profit").alias("total_profit"))
            .select("category", F.col("product_count").cast("bigint").alias("product_count"),
                    F.col("order_count").cast("bigint").alias("order_count"),
                    F.col("units_sold").cast("bigint").alias("units_sold"),
                    money("revenue").alias("revenue"),
                    F.col("avg_price").cast("double").alias("avg_price"),
                    F.col("avg_cost").cast("double").alias("avg_cost"),
                    money("total_profit").alias("total_profit"),
                    pct("total_profit", "revenue").alias("profit_margin_percent"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))


def product_velocity(t: ShopTables, as_of: date | str | None, high: int = 5,
                     medium: int = 1) -> DataFrame:
    """Units and revenue per day since launch for every product, with quintile and class.

    Quintile 1 is fastest (exact distributed ranking, ties by product id); class thresholds use
    the unrounded rate.
    """
    sums = (net_lines(t).filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), F.sum("net_revenue").alias("revenue")))
    days = F.datediff(as_of_date(as_of), utc_date("created_at"))
    base = (t.products.select("product_id", "product_name", "category",
                              days.cast("int").alias("days_since_launch"))
            .join(sums, "product_id", "left")
            .select("product_id", "product_name", "category", "days_since_launch",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("total_units_sold"),
                    F.coalesce("revenue", F.lit(0)).alias("_revenue")))
    # greatest() skips NULL, but a rate over an unknown time is unknown.
    d = F.when(F.col("days_since_launch").isNotNull(),
               F.greatest(F.col("days_since_launch"), F.lit(1))).cast("decimal(10,0)")
    rate = F.col("total_units_sold").cast("decimal(20,0)") / d
    base = base.withColumn("_rate", rate)
    ranked = with_ntile(base, [F.desc_nulls_last("_rate"), F.asc("product_id")], 5,
                        "velocity_quintile")
    category = (F.when(F.col("total_units_sold") == 0, "No Sales")
                .when(F.col("_rate") >= high, "High Velocity")
                .when(F.col("_rate") >= medium, "Medium Velocity")
                .otherwise("Low Velocity"))
    return ranked.select(
        "product_id", "product_name", "category", "days_since_launch", "total_units_sold",
        money("_revenue").alias("total_revenue"),
        ratio("total_units_sold", d).alias("units_per_day"),
        ratio("_revenue", d).alias("revenue_per_day"),
        "velocity_quintile", category.alias("velocity_category"))


def returns_rate_by_category(t: ShopTables) -> DataFrame:
    """Share of sold units per category whose order was returned.

    Sold lines belong to orders that are completed or returned; lines are reduced per product
    before the product join.
    """
    returned = "Returned"
    orders = (t.order_headers.filter(F.col("order_status").isin(t.completed_status, returned))
              .select("order_id", "order_status"))
    lines = lines_of(t, orders).filter(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(F.when(F.col("order_status") == returned, F.col("quantity"))).alias("units_returned"),
        F.count(F.lit(1)).alias("_lines"))
    return (t.products.select("product_id", "category").join(per_product, "product_id")
            .groupBy("category")
            .agg(F.sum("units_sold").alias("units_sold"),
                 F.coalesce(F.sum("units_returned"), F.lit(0)).alias("units_returned"))
            .select("category", F.col("units_sold").cast("bigint").alias("units_sold"),
                    F.col("units_returned").cast("bigint").alias("units_returned"),
                    pct("units_returned", "units_sold").alias("return_rate_pct")))
