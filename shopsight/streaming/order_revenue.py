"""Revenue of orders whose status events, headers and lines arrive as separate streams.

Lines may come weeks before or after the event or header that gives them a meaning. So no stream
waits for another: all are reduced to rows per order, and one running aggregate per order joins
them. Its state is one row per order, whatever arrives; re-delivered lines are dropped by their id
before it. Each micro-batch writes the orders that it changed to a change table (see
:mod:`shopsight.streaming.status_stream`), from which the results are read:

* completed revenue: orders and revenue per day of completion, where a late, earlier completion
  moves an order to its right day;
* buying spells: runs of a customer's orders with short gaps, where a late order joins two spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.dates import utc_date
from shopsight.functions.money import money, net_revenue
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import COMPLETED
from shopsight.streaming.status_stream import ORDER_KEYS, latest_changes, start_change_stream


def table_stream(spark: SparkSession, source: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a shop table that land in ``source``, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def line_revenue(lines: DataFrame) -> DataFrame:
    """``order_id, revenue`` of each line, copies dropped."""
    return (lines.filter("order_id is not null").dropDuplicates(["order_item_id"])
            .select("order_id", net_revenue().alias("revenue")))


def completion_changes(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: its earliest completion and its revenue so far."""
    # An event that arrives again cannot change a minimum, so events need no de-duplication.
    completed = events.filter(F.col("order_status") == COMPLETED).select("order_id", "event_time")
    return (completed.unionByName(line_revenue(lines), allowMissingColumns=True).groupBy("order_id")
            .agg(F.min("event_time").alias("completed_at"), F.sum("revenue").alias("revenue")))


def purchase_changes(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: customer and date if it counts as completed, and its revenue so far."""
    orders = headers.filter((F.col("order_status") == COMPLETED) & F.col("customer_id").isNotNull()
                            & F.col("order_date").isNotNull())
    return (orders.select("order_id", "customer_id", "order_date")
            .unionByName(line_revenue(lines), allowMissingColumns=True).groupBy("order_id")
            .agg(F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"),
                 F.sum("revenue").alias("revenue")))


def start_completed_revenue_stream(events: DataFrame, lines: DataFrame, sink: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Follow both streams; a stopped query goes on from ``checkpoint`` without losing anything."""
    return start_change_stream(completion_changes(events, lines), sink, checkpoint, available_now)


def start_purchase_stream(headers: DataFrame, lines: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    return start_change_stream(purchase_changes(headers, lines), sink, checkpoint, available_now)


def read_completed_revenue(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """``completed_date, orders, revenue`` for every day on which an order was completed (UTC)."""
    orders = latest_changes(spark, sink, ORDER_KEYS, snapshot).filter("completed_at is not null")
    revenue = F.coalesce(F.sum("revenue"), F.lit(0))
    return (orders.groupBy(utc_date("completed_at").alias("completed_date"))
            .agg(F.count("*").alias("orders"), money(revenue).alias("revenue")))


def read_buying_spells(spark: SparkSession, sink: str, gap_days: int = 30,
                       snapshot: str | None = None) -> DataFrame:
    """``customer_id, first_date, last_date, orders, revenue`` of every spell.

    Orders of a customer belong to one spell if each follows the one before it within ``gap_days``
    days. Orders are added up per day first, so no customer's window holds more rows than days.
    """
    days = (latest_changes(spark, sink, ORDER_KEYS, snapshot).filter("customer_id is not null")
            .groupBy("customer_id", "order_date")
            .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(by_date))
    return (days.withColumn("begins", F.coalesce(gap > gap_days, F.lit(True)).cast("int"))
            .withColumn("spell", F.sum("begins").over(by_date))
            .groupBy("customer_id", "spell")
            .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.sum("orders").alias("orders"),
                 money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))
            .drop("spell"))
