"""Where customers lived when they ordered: their address history, and revenue by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.money import money
from shopsight.operators.facts import completed_orders, net_lines
from shopsight.sources.tables import ShopTables


def address_history(customers: DataFrame, moves: DataFrame) -> DataFrame:
    """``customer_id, city, state, valid_from, valid_to`` for every customer.

    An address holds from ``valid_from`` until before ``valid_to``; NULL means without limit. Moves
    are put in order by the day of moving, not of being reported, and the greater ``move_id`` is the
    later of one day. Moves without a customer or day are ignored. Who never moved keeps the address
    in ``customers``.
    """
    dated = moves.filter("customer_id is not null and moved_on is not null")
    moved = (dated.groupBy("customer_id", F.col("moved_on").alias("valid_from"))
             .agg(F.max(F.struct("move_id", "new_city", "new_state")).alias("to"))
             .select("customer_id", F.col("to.new_city").alias("city"),
                     F.col("to.new_state").alias("state"), "valid_from"))
    since_ever = F.lit(None).cast("date").alias("valid_from")
    before = (dated.groupBy("customer_id")
              .agg(F.min(F.struct("moved_on", "move_id", "old_city", "old_state")).alias("first"))
              .select("customer_id", "first.old_city", "first.old_state", since_ever))
    stayed = (customers.join(dated, "customer_id", "left_anti")
              .select("customer_id", "city", "state", since_ever))
    by_day = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    return moved.union(before).union(stayed).withColumn("valid_to", F.lead("valid_from").over(by_day))


def revenue_by_residence(t: ShopTables, history: DataFrame) -> DataFrame:
    """Completed orders and revenue per year and state of the customer on the day of the order.

    ``history`` is an :func:`address_history`. Orders are added up per customer and day before they
    meet the addresses, so no customer brings more rows to the join than there are days.
    """
    orders = (completed_orders(t).filter("order_date is not null")
              .select("customer_id", "order_date", F.lit(1).alias("orders"),
                      F.lit(0).cast("decimal(38,2)").alias("revenue")))
    revenue = (net_lines(t).filter("order_date is not null")
               .select("customer_id", "order_date", F.lit(0), money("net_revenue")))
    days = (orders.union(revenue).groupBy("customer_id", "order_date")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    day = F.col("order_date")
    lived = ((days["customer_id"] == history["customer_id"])
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
             & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    return (days.join(history, lived, "left").groupBy(F.year("order_date").alias("year"), "state")
            .agg(F.sum("orders").alias("orders"), money(F.sum("revenue")).alias("revenue")))
