"""How many customers product groups share, estimated from stored monthly sketches.

Counting the customers of two groups in any range of months exactly needs all purchases of these
months. A theta sketch of a group's customers in a month is small, however many they are, and
sketches can be united over months and intersected between groups. So each month's purchases are
read once, and every later question is answered from the sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.dates import month_key
from shopsight.operators.facts import completed_orders
from shopsight.sinks.versioned import commit, commit_log, last_commit
from shopsight.sources.tables import ShopTables

#: Sketches keep about 2 ** LG_ENTRIES customers: exact below, about 0.8 % standard error above.
LG_ENTRIES = 14


def customer_sketches(t: ShopTables, after: str | None, upto: str | None) -> DataFrame:
    """``month, product_group, customers`` (a sketch) of completed purchases, for the months later
    than ``after`` up to ``upto``. A group is category and subcategory; products without either
    belong to none."""
    orders = completed_orders(t).filter("customer_id is not null and order_date is not null")
    for limit, inside in ((after, F.col("order_date") >= F.add_months(F.to_date(F.lit(after)), 1)),
                          (upto, F.col("order_date") < F.add_months(F.to_date(F.lit(upto)), 1))):
        orders = orders.filter(inside) if limit else orders
    groups = t.products.select("product_id", F.concat("category", F.lit("/"), "subcategory")
                               .alias("product_group")).filter("product_group is not null")
    return (t.order_items.select("order_id", "product_id")
            .join(orders.select("order_id", "customer_id", month_key("order_date").alias("month")),
                  "order_id")
            .join(groups, "product_id").groupBy("month", "product_group")
            .agg(F.theta_sketch_agg("customer_id", LG_ENTRIES).alias("customers")))


def add_months(t: ShopTables, root: str, upto: str) -> None:
    """Store the sketches of the months up to ``upto`` ('YYYY-MM') that are not at ``root`` yet.

    Earlier months' orders are not read. A month should be added when its orders are complete.
    """
    stored = last_commit(t.order_items.sparkSession, root)
    last = stored["token"] if stored else None
    if last is None or last < upto:
        commit(customer_sketches(t, last, upto), root, token=upto)


def shared_customers(spark: SparkSession, root: str, first_month: str | None = None,
                     last_month: str | None = None) -> DataFrame:
    """``group_a, group_b, customers_a, customers_b, shared`` for each two groups with purchases from
    ``first_month`` to ``last_month``, estimated from the sketches at ``root``."""
    parts = [r["path"] for r in commit_log(spark, root).select("path").collect()]  # one per update
    months = spark.read.parquet(*parts)
    if first_month:
        months = months.filter(F.col("month") >= first_month)
    if last_month:
        months = months.filter(F.col("month") <= last_month)
    groups = months.groupBy("product_group").agg(
        F.theta_union_agg("customers", LG_ENTRIES).alias("customers"))
    # Pairs are formed of names only; the catalogue bounds their number.
    names = groups.agg(F.array_sort(F.collect_list("product_group")).alias("names"))
    pairs = (names.select("names", F.posexplode("names").alias("place", "group_a"))
             .select("group_a", F.explode(F.expr("slice(names, place + 2, size(names))")).alias("group_b")))
    both = (pairs.join(groups.select(F.col("product_group").alias("group_a"), F.col("customers").alias("a")),
                       "group_a")
            .join(groups.select(F.col("product_group").alias("group_b"), F.col("customers").alias("b")),
                  "group_b"))
    return both.select("group_a", "group_b", F.theta_sketch_estimate("a").alias("customers_a"),
                       F.theta_sketch_estimate("b").alias("customers_b"),
                       F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"))
