"""Orders that customers place while others are still on their way to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import utc_date
from shopsight.sources.tables import ShopTables

ENDS = ("Completed", "Cancelled", "Returned")
NEVER = "9999-12-31"


def shipped_orders(t: ShopTables) -> DataFrame:
    """``order_id, shipped, ended``: an order is on its way from ``shipped`` until before ``ended``.

    Dates are those of the earliest events, so late and repeated events change nothing. Orders that
    were never on their way for a day are left out.
    """
    status, day = F.col("order_status"), utc_date("event_time")
    return (t.order_status_log.groupBy("order_id")
            .agg(F.min(F.when(status == "Shipped", day)).alias("shipped"),
                 F.coalesce(F.min(F.when(status.isin(*ENDS), day)), F.lit(NEVER).cast("date")).alias("ended"))
            .filter("shipped < ended"))


def orders_while_waiting(t: ShopTables) -> DataFrame:
    """Orders whose customer had others on their way that day: ``order_id, customer_id, order_date,
    orders_on_way, longest_days`` (the wait so far for the one shipped first).

    Shipped and ended orders are added up per customer and day. A running sum over these days gives
    the number on their way, and among orders by shipping day only those that end later than all
    before them can be the earliest still on its way. So no pair of orders is ever formed, and a
    customer's windows hold no more rows than there are days.
    """
    orders = (t.order_headers.filter("customer_id is not null")
              .select("order_id", "customer_id", "order_date")
              .join(shipped_orders(t), "order_id", "left"))
    on_way = (orders.filter("shipped is not null").groupBy("customer_id", "shipped", "ended")
              .agg(F.count("*").alias("n")))
    asked = orders.filter("order_date is not null").select("customer_id", F.col("order_date").alias("day"))

    changes = (on_way.select("customer_id", F.col("shipped").alias("day"), "n")
               .union(on_way.select("customer_id", "ended", -F.col("n")))
               .union(asked.distinct().withColumn("n", F.lit(0)))
               .groupBy("customer_id", "day").agg(F.sum("n").alias("n")))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    counts = changes.withColumn("on_way", F.sum("n").over(by_day)).drop("n")

    # The orders of a shipping day: the two latest ends, and how many orders have each.
    ends = F.sort_array(F.collect_list(F.struct("ended", "n")), asc=False)
    by_shipping = on_way.groupBy("customer_id", "shipped").agg(F.slice(ends, 1, 2).alias("ends"))
    by_shipped = Window.partitionBy("customer_id").orderBy("shipped")
    before = by_shipped.rowsBetween(Window.unboundedPreceding, -1)
    ended = F.col("ends")[0]["ended"]
    latest = (by_shipping.withColumn("reach", F.max(ended).over(before))
              .filter(F.col("reach").isNull() | (ended > F.col("reach")))
              .select("customer_id", ended.alias("day"), "shipped", F.lit(False).alias("asked")))
    # From the last day backwards, the latest row passed is the earliest order still on its way.
    backwards = Window.partitionBy("customer_id").orderBy(F.desc("day"), F.desc("asked"))
    earliest = (latest.unionByName(asked.distinct().select("customer_id", "day", F.lit(True).alias("asked")),
                                   allowMissingColumns=True)
                .withColumn("earliest", F.last("shipped", ignorenulls=True).over(backwards))
                .filter("asked").select("customer_id", "day", "earliest"))

    itself = F.coalesce((F.col("shipped") <= F.col("order_date")) & (F.col("order_date") < F.col("ended")),
                        F.lit(False))
    found = (orders.withColumnRenamed("order_date", "day").join(counts, ["customer_id", "day"])
             .join(earliest, ["customer_id", "day"]).withColumnRenamed("day", "order_date")
             .withColumn("orders_on_way", F.col("on_way") - itself.cast("int"))
             .filter("orders_on_way > 0"))
    # An order that was shipped when it was placed may be the earliest itself. Then the earliest other
    # one is looked up among the shipping days up to its date.
    own = itself & (F.col("shipped") == F.col("earliest"))
    left = F.filter("ends", lambda e: (e["ended"] > F.col("order_date")) & (
        (F.col("day") > F.col("shipped")) | (e["ended"] != F.col("ended")) | (e["n"] > 1)))
    others = (found.filter(own)
              .withColumn("day", F.explode(F.sequence("shipped", "order_date")))
              .join(by_shipping.withColumnRenamed("shipped", "day"), ["customer_id", "day"])
              .filter(F.size(left) > 0)
              .groupBy("order_id", "customer_id", "order_date", "orders_on_way")
              .agg(F.min("day").alias("earliest")))
    columns = ["order_id", "customer_id", "order_date", "orders_on_way"]
    return (found.filter(~own).select(*columns, "earliest").unionByName(others)
            .select(*columns, F.datediff("order_date", "earliest").alias("longest_days")))
