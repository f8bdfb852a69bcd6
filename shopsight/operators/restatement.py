"""How monthly revenue changed from one month-end close to the next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date, month_key, utc_date
from shopsight.functions.money import money, net_revenue
from shopsight.operators.facts import line_tasks
from shopsight.operators.feed import latest_event_key
from shopsight.sources.tables import ShopTables

ALWAYS = "0001-01-01"


def first_close(time: str) -> Column:
    """The first day of the month (UTC) at whose end a row with this load time is known."""
    return F.coalesce(F.trunc(utc_date(time), "month"), F.lit(ALWAYS).cast("date"))


def order_changes(t: ShopTables) -> DataFrame:
    """``order_month, close, orders, revenue``: what each close adds to or takes from the completed
    orders of a month. An order counts while its latest known event says that it is completed."""
    def known(rows: DataFrame, **columns: Column) -> DataFrame:
        return rows.select("order_id", "close", *(c.alias(name) for name, c in columns.items()))

    headers = known(t.order_headers.filter("order_date is not null")
                    .withColumn("close", first_close("created_at")),
                    order_month=F.trunc("order_date", "month"))
    events = known(t.order_status_log.groupBy("order_id", first_close("ingested_at").alias("close"))
                   .agg(F.max(latest_event_key()).alias("event")), event=F.col("event"))
    tasks = line_tasks(t.order_items)
    lines = known(t.order_items.repartition(tasks, "order_id").dropDuplicates(["order_id", "order_item_id"])
                  .groupBy("order_id", first_close("created_at").alias("close"))
                  .agg(F.sum(net_revenue()).alias("revenue")), revenue=money("revenue"))
    closes = (headers.unionByName(events, allowMissingColumns=True)
              .unionByName(lines, allowMissingColumns=True).repartition(tasks, "order_id")
              .groupBy("order_id", "close")
              .agg(F.max("order_month").alias("order_month"), F.max("event").alias("event"),
                   F.sum("revenue").alias("revenue")))

    # An order has at most one row for each month, so these windows are short.
    by_close = Window.partitionBy("order_id").orderBy("close")
    completed = F.col("event.order_status") == t.completed_status
    standing = (closes.select("order_id", "close", *(f(c).over(by_close).alias(c) for f, c in (
                    (F.max, "order_month"), (F.max, "event"), (F.sum, "revenue"))))
                .filter("order_month is not null")
                .withColumn("orders", F.when(completed, 1).otherwise(0))
                .withColumn("revenue", F.when(completed & F.col("revenue").isNotNull(), F.col("revenue"))
                            .otherwise(0)))
    return (standing.select("order_month", F.greatest("close", "order_month").alias("close"),
                            *((F.col(c) - F.coalesce(F.lag(c).over(by_close), F.lit(0))).alias(c)
                              for c in ("orders", "revenue")))
            .groupBy("order_month", "close")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))


def revenue_restatement(t: ShopTables, as_of: date | str | None) -> DataFrame:
    """Completed orders and revenue of each order month as known at each month-end close.

    ``order_month, close_month, orders, revenue, change``, from the close of the order month to that
    of ``as_of``. Rows count from the close after they were loaded, events from the one after they
    arrived, so a later ``as_of`` adds rows and changes none.
    """
    last = F.trunc(as_of_date(as_of), "month")
    months = (t.order_headers.select(F.trunc("order_date", "month").alias("order_month")).distinct()
              .filter(F.col("order_month") <= last)
              .withColumn("close", F.explode(F.sequence("order_month", last, F.expr("interval 1 month")))))
    so_far = Window.partitionBy("order_month").orderBy("close")
    return (months.join(order_changes(t), ["order_month", "close"], "left")
            .fillna(0, ["orders", "revenue"])
            .select(month_key("order_month").alias("order_month"), month_key("close").alias("close_month"),
                    F.sum("orders").over(so_far).alias("orders"),
                    money(F.sum("revenue").over(so_far)).alias("revenue"), money("revenue").alias("change")))
