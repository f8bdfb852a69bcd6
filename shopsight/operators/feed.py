"""The order status feed: current status per order, fulfilment times, funnel and lateness.

Placing an order is not an event, so an order without events keeps its header status. An order's
current event is its latest by ``event_time``; on equal times the later lifecycle stage wins, then
the greater ``event_id``. Arrival order never matters. Re-delivered copies of an event are
harmless for a maximum, so they are only removed where events are counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date, month_key, utc_date
from shopsight.functions.money import pct
from shopsight.sources.tables import ShopTables

# Lifecycle stage of each feed status; on equal event times the later stage is the current one.
STAGES = {"Shipped": 1, "Completed": 2, "Cancelled": 2, "Returned": 3}


def stage_of(status: Column) -> Column:
    """Lifecycle stage number of a status (0 for statuses outside the lifecycle)."""
    expr = F.when(F.lit(False), F.lit(0))
    for name, rank in STAGES.items():
        expr = expr.when(status == name, F.lit(rank))
    return expr.otherwise(F.lit(0))


def latest_event_key() -> Column:
    """Sort key of an event: time, then stage, then id; its max is the current event."""
    return F.struct(F.col("event_time"), stage_of(F.col("order_status")).alias("stage"),
                    F.col("event_id"), F.col("order_status"))


def current_events(events: DataFrame) -> DataFrame:
    """``order_id, order_status, status_changed_at`` of each order's current event.

    A maximum over a struct: partial aggregation keeps one row per order per task.
    """
    best = events.groupBy("order_id").agg(F.max(latest_event_key()).alias("_best"))
    return best.select("order_id", F.col("_best.order_status").alias("order_status"),
                       F.col("_best.event_time").alias("status_changed_at"))


def apply_status_feed(headers: DataFrame, feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each header row with its current status after applying the feed.

    Events for orders without a header are ignored; orders without events keep the header's
    status and get a NULL ``status_changed_at``.
    """
    current = current_events(feed.select("event_id", "order_id", "order_status", "event_time"))
    return (headers.select("order_id", F.col("order_status").alias("_header_status"), *keep)
            .join(current, "order_id", "left")
            .select("order_id",
                    F.when(F.col("status_changed_at").isNotNull(), F.col("order_status"))
                    .otherwise(F.col("_header_status")).alias("order_status"),
                    "status_changed_at", *keep))


def late_event_audit(t: ShopTables, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival date: distinct events, events later than an hour, worst lateness (s)."""
    events = t.order_status_log.select("event_id", "event_time", "ingested_at").distinct()
    lateness = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    per_day = (events.groupBy(utc_date("ingested_at").alias("ingest_date"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count_if(lateness > late_after_seconds * 1_000_000).alias("late_events"),
                    F.max(lateness).alias("_max_us")))
    return per_day.select("ingest_date", F.col("events").cast("bigint").alias("events"),
                          F.col("late_events").cast("bigint").alias("late_events"),
                          F.expr("_max_us div 1000000").cast("bigint")
                          .alias("max_lateness_seconds"))


def fulfilment_times(t: ShopTables) -> DataFrame:
    """Per order month: orders shipped and completed, mean hours to ship and to complete.

    Hours run from midnight UTC of the order date to the first Shipped / Completed event.
    """
    firsts = (t.order_status_log
              .groupBy("order_id")
              .agg(F.min(F.when(F.col("order_status") == "Shipped", F.col("event_time")))
                   .alias("shipped_at"),
                   F.min(F.when(F.col("order_status") == "Completed", F.col("event_time")))
                   .alias("completed_at"))
              .filter(F.col("shipped_at").isNotNull()))
    orders = t.order_headers.select("order_id", "order_date").join(firsts, "order_id")
    start = F.unix_date("order_date").cast("long") * 86_400_000_000

    def hours(c: str) -> Column:
        return (F.unix_micros(c) - start) / F.lit(3_600_000_000.0)

    return (orders.groupBy(month_key("order_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("shipped_orders"),
                 F.count("completed_at").cast("bigint").alias("completed_orders"),
                 F.avg(hours("shipped_at")).cast("double").alias("avg_hours_to_ship"),
                 F.avg(hours("completed_at")).cast("double").alias("avg_hours_to_complete")))


def status_funnel_by_month(t: ShopTables) -> DataFrame:
    """Orders per order month by their current status after applying the feed, with shares."""
    dated = apply_status_feed(t.order_headers, t.order_status_log, keep=("order_date",))
    grouped = (dated.groupBy(month_key("order_date").alias("month"), "order_status")
               .agg(F.count(F.lit(1)).alias("orders")))
    month_total = F.sum("orders").over(Window.partitionBy("month"))  # a few statuses per month
    return grouped.select("month", "order_status", F.col("orders").cast("bigint").alias("orders"),
                          pct("orders", month_total).alias("share_pct"))


def status_history(t: ShopTables) -> DataFrame:
    """The days on which each dated order had each status, as it stood at the end of the day (UTC).

    ``order_id, order_status, awaiting_shipment, valid_from, valid_to``: ``valid_to`` is the first
    day with another status, or NULL. Until its first event an order awaits shipment. Events are
    reduced to the last one per order and day before they are put in order.
    """
    orders = t.order_headers.filter(F.col("order_date").isNotNull()).select("order_id", "order_date")
    last = (t.order_status_log.filter(F.col("event_time").isNotNull())
            .groupBy("order_id", utc_date("event_time").alias("day"))
            .agg(F.max(latest_event_key()).alias("_event")))
    changes = (orders.join(last, "order_id")
               .select("order_id", "order_date", "day", F.col("_event.order_status")
                       .alias("order_status")))
    placed = orders.select("order_id", "order_date", F.lit(None).cast("date").alias("day"),
                           F.lit(None).cast("string").alias("order_status"))
    by_day = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("day"))
    return (placed.unionByName(changes).withColumn("valid_to", F.lead("day").over(by_day))
            .select("order_id", "order_status", F.col("day").isNull().alias("awaiting_shipment"),
                    F.greatest("day", "order_date").alias("valid_from"), "valid_to")
            .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def daily_order_backlog(history: DataFrame, as_of: date | str | None) -> DataFrame:
    """Orders awaiting shipment and in transit at the end of each day up to ``as_of``.

    ``history`` is a :func:`status_history`. Every interval adds one on its first day and takes one
    away on the day after its last; running totals over the calendar give the counts.
    """
    waiting = F.col("awaiting_shipment").cast("bigint")
    moving = F.coalesce(F.col("order_status") == "Shipped", F.lit(False)).cast("bigint")
    steps = history.select(F.explode(F.array(
        F.struct(F.col("valid_from").alias("day"), waiting.alias("w"), moving.alias("m")),
        F.struct(F.col("valid_to").alias("day"), (-waiting).alias("w"), (-moving).alias("m"))
    )).alias("s")).select("s.*").groupBy("day").agg(F.sum("w").alias("w"), F.sum("m").alias("m"))
    days = (history.agg(F.min("valid_from").alias("first")).filter(F.col("first") <= as_of_date(as_of))
            .select(F.explode(F.sequence("first", as_of_date(as_of))).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return days.join(steps, "day", "left").select(
        "day", F.coalesce(F.sum("w").over(so_far), F.lit(0)).alias("awaiting_shipment"),
        F.coalesce(F.sum("m").over(so_far), F.lit(0)).alias("in_transit"))
