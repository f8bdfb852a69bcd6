"""Marketing channels credited with what would be lost without them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.operators.facts import completed_orders, net_lines
from shopsight.sources.tables import ShopTables


def removal_effects(steps: dict[tuple[str | None, str], int], bought: dict[str, int],
                    lost: dict[str, int]) -> dict[str, float]:
    """For each channel, the share of purchases that would be lost without it.

    ``steps`` counts how often one channel followed another (None: began a path), ``bought`` and
    ``lost`` how often paths ended after a channel. The chance of a purchase follows from these
    shares as in a Markov chain; without a channel, every step into it leads nowhere.
    """
    channels = sorted({target for _, target in steps})
    place = {None: 0} | {c: i for i, c in enumerate(channels, 1)}
    moves, buys = np.zeros((len(place), len(place))), np.zeros(len(place))
    for (source, target), n in steps.items():
        moves[place[source], place[target]] = n
    for channel, n in bought.items():
        buys[place[channel]] = n
    totals = moves.sum(axis=1) + buys
    for channel, n in lost.items():
        totals[place[channel]] += n
    totals[totals == 0] = 1  # no paths at all
    moves, buys = moves / totals[:, None], buys / totals

    def chance(without: int | None = None) -> float:
        left = moves.copy()
        if without:
            left[:, without] = 0
        return float(np.linalg.solve(np.eye(len(place)) - left, buys)[0])

    # Without any purchase all chances are exactly 0.
    p = chance()
    return {c: 1 - chance(place[c]) / p if p else 0.0 for c in channels}


def path_steps(t: ShopTables) -> DataFrame:
    """``kind, source, target, times, revenue`` of all customers' paths from contact to contact.

    A completed order ends a path with all contacts up to its day that no earlier order has taken
    (``bought``, with the order's revenue); contacts after the last such order end as ``lost``.
    ``other`` has the revenue of orders without contacts. Contacts and orders are reduced to one row
    per customer and day first, so the windows over a customer are bounded by the calendar.
    """
    campaigns = t.marketing_campaigns.filter("channel is not null").select("campaign_id", "channel")
    contacts = (t.customer_acquisition.join(campaigns, "campaign_id")
                .filter("customer_id is not null and acquisition_date is not null")
                .select("customer_id", F.col("acquisition_date").alias("day"), "acquisition_id", "channel"))
    no_revenue = F.lit(None).cast("decimal(38,2)").alias("revenue")
    in_day = Window.partitionBy("customer_id", "day").orderBy("acquisition_id")
    same_day = (contacts.select(F.lit("next").alias("kind"), F.col("channel").alias("source"),
                                F.lead("channel").over(in_day).alias("target"), no_revenue)
                .filter("target is not null"))

    totals = net_lines(t).groupBy("order_id").agg(F.sum("net_revenue").cast("decimal(38,2)").alias("revenue"))
    orders = completed_orders(t).join(totals, "order_id", "left").withColumnRenamed("order_date", "day")
    order_days = orders.groupBy("customer_id", "day").agg(
        F.min(F.when(F.col("day").isNotNull(), F.struct("order_id", "revenue"))).alias("taker"),
        F.sum("revenue").alias("revenue"))
    contact_days = contacts.groupBy("customer_id", "day").agg(
        F.min_by("channel", "acquisition_id").alias("first"),
        F.max_by("channel", "acquisition_id").alias("last"))

    by_day = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("day"))
    before = (Window.unboundedPreceding, -1)
    in_path = Window.partitionBy("customer_id", "path").orderBy(F.asc_nulls_first("day"))
    days = (contact_days.join(order_days, ["customer_id", "day"], "full")
            .withColumn("path", F.count("taker").over(by_day.rowsBetween(*before)))
            .withColumn("is_last", F.lead(F.lit(True)).over(by_day).isNull())
            .withColumn("previous", F.last("last", ignorenulls=True).over(in_path.rowsBetween(*before)))
            .withColumn("latest", F.coalesce("last", "previous")))
    has_path, taken = F.col("latest").isNotNull(), F.col("taker").isNotNull()

    def step(condition, kind: str, source, target, revenue):
        return F.when(condition, F.struct(F.lit(kind).alias("kind"), source.alias("source"),
                                          target.alias("target"), revenue.alias("revenue")))

    none = F.lit(None).cast("string")
    order_revenue = F.when(has_path & taken, F.col("taker.revenue"))
    rest = (F.col("revenue") - F.coalesce(order_revenue, F.lit(0))).cast("decimal(38,2)")
    ends = days.select(F.explode(F.array_compact(F.array(
        step(F.col("first").isNotNull(), "next", F.col("previous"), F.col("first"), no_revenue),
        step(has_path & taken, "bought", F.col("latest"), none, order_revenue),
        step(has_path & ~taken & F.col("is_last"), "lost", F.col("latest"), none, no_revenue),
        step(F.col("revenue").isNotNull(), "other", none, none, rest)))).alias("s")).select("s.*")
    return (same_day.unionByName(ends).groupBy("kind", "source", "target")
            .agg(F.count("*").alias("times"), F.sum("revenue").alias("revenue")))


def channel_revenue_credit(t: ShopTables) -> DataFrame:
    """Completed revenue shared among channels: ``channel, effect, revenue``.

    ``effect`` is the share of purchases that would be lost without the channel, and the revenue of
    all orders with contacts is split in proportion to it. The row without a channel has the revenue
    of all other orders. Only the counts of steps between channels reach the driver.
    """
    steps, ends, revenue = {}, {"bought": {}, "lost": {}}, {"bought": 0, "other": 0}
    for row in path_steps(t).collect():
        if row.kind == "next":
            steps[row.source, row.target] = row.times
        elif row.kind in ends:
            ends[row.kind][row.source] = row.times
        if row.kind in revenue:
            revenue[row.kind] += row.revenue or 0
    effects = removal_effects(steps, **ends)
    total = sum(effects.values())
    rows = [(c, e, float(revenue["bought"]) * e / total if total else 0.0) for c, e in effects.items()]
    return t.customers.sparkSession.createDataFrame(
        [*rows, (None, None, float(revenue["other"]))], "channel string, effect double, revenue double")
