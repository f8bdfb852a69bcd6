"""RFM segmentation: recency, frequency and monetary quintiles and named segments.

Scored customers are customers rows whose completed net spend is above zero. Each score splits
them into five equal-count tiles (SQL ``NTILE(5)`` semantics, ties broken by customer id) after
sorting by recency ascending, frequency descending and spend descending. By default better
customers score higher (``6 - tile``); ``compat=True`` keeps the raw tile, as the shop's original
report did, which makes its "Champions" the least recent, least frequent, lowest spenders.

The tiles use the distributed exact ranking in :mod:`shopsight.functions.ranking`, so no
single-partition window ever holds all customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date
from shopsight.functions.money import money, pct
from shopsight.functions.ranking import with_ntile
from shopsight.operators.facts import customer_order_facts
from shopsight.sources.tables import ShopTables

SCORE_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary_value", "recency_score",
                 "frequency_score", "monetary_score")

# Segment names in rule order; the first matching rule wins.
SEGMENTS = ("Champions", "Loyal Customers", "New Customers", "Potential Loyalists", "At Risk",
            "Cannot Lose Them", "Need Attention", "Lost Customers", "Others")


def scored_base(t: ShopTables, as_of: date | str | None) -> DataFrame:
    """Customers rows with positive completed spend and their raw recency, frequency, spend."""
    facts = customer_order_facts(t).filter(F.col("monetary_value") > 0)
    return t.customers.select("customer_id").join(facts, "customer_id").select(
        "customer_id",
        F.datediff(as_of_date(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        money("monetary_value").alias("monetary_value"),
        "avg_line_value")


def rfm_scores(t: ShopTables, as_of: date | str | None, compat: bool = False,
               keep_line_mean: bool = False) -> DataFrame:
    """Recency, frequency and monetary quintile scores of each paying customer."""
    base = scored_base(t, as_of)
    ranked = with_ntile(base, [F.asc("recency_days"), F.asc("customer_id")], 5, "_r")
    ranked = with_ntile(ranked, [F.desc("frequency"), F.asc("customer_id")], 5, "_f")
    ranked = with_ntile(ranked, [F.desc("monetary_value"), F.asc("customer_id")], 5, "_m")

    def score(tile: str) -> Column:
        return (F.col(tile) if compat else F.lit(6) - F.col(tile)).cast("int")

    cols = ["customer_id", "recency_days", "frequency", "monetary_value",
            score("_r").alias("recency_score"), score("_f").alias("frequency_score"),
            score("_m").alias("monetary_score")]
    if keep_line_mean:
        cols.append("avg_line_value")
    return ranked.select(*cols)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Named segment of R, F, M scores; first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), SEGMENTS[0])
            .when((r >= 3) & (f >= 3) & (m >= 3), SEGMENTS[1])
            .when((r >= 4) & (f <= 2) & (m <= 2), SEGMENTS[2])
            .when((r >= 3) & (f <= 2) & (m <= 3), SEGMENTS[3])
            .when((r <= 2) & (f >= 3) & (m >= 3), SEGMENTS[4])
            .when((r <= 2) & (f <= 2) & (m >= 3), SEGMENTS[5])
            .when((r >= 3) & (f >= 3) & (m <= 2), SEGMENTS[6])
            .when((r <= 2) & (f <= 2) & (m <= 2), SEGMENTS[7])
            .otherwise(SEGMENTS[8]))


def with_segments(scores: DataFrame) -> DataFrame:
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scores.withColumn("rfm_segment", F.concat(r.cast("string"), f.cast("string"),
                                                     m.cast("string"))) \
                 .withColumn("customer_segment", segment_of(r, f, m))


def rfm_segments(t: ShopTables, as_of: date | str | None, compat: bool = False) -> DataFrame:
    """Paying customers with RFM scores, the three-digit code and a named segment."""
    seg = with_segments(rfm_scores(t, as_of, compat=compat))
    return seg.select(*SCORE_COLUMNS, "rfm_segment", "customer_segment")


def rfm_segment_summary(t: ShopTables, as_of: date | str | None,
                        compat: bool = False) -> DataFrame:
    """Size, share, averages and revenue of each RFM segment."""
    seg = with_segments(rfm_scores(t, as_of, compat=compat, keep_line_mean=True))
    grouped = seg.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary_value").cast("double")).alias("avg_monetary_value"),
        F.sum("monetary_value").alias("total_revenue"),
        F.avg(F.col("avg_line_value").cast("double")).alias("avg_order_value"))
    everyone = F.sum("customer_count").over(Window.partitionBy())  # at most nine segment rows
    return (grouped.select(
        "customer_segment", F.col("customer_count").cast("bigint").alias("customer_count"),
        pct("customer_count", everyone).alias("percentage"),
        "avg_recency", "avg_frequency", "avg_monetary_value",
        money("total_revenue").alias("total_revenue"), "avg_order_value")
        .orderBy(F.desc_nulls_last("total_revenue")))


def rfm_segment_migration(t: ShopTables, from_date: date | str, to_date: date | str) -> DataFrame:
    """Customers per pair of RFM segments held at two dates, as shares of the earlier segment.

    Each date's segments use only orders dated on or before it. A customer who isn't scored at a
    date has no segment there; customers scored at neither date are left out.
    """
    def segments(day: date | str, name: str) -> DataFrame:
        past = t.order_headers.filter(F.col("order_date") <= as_of_date(day))
        return (rfm_segments(t.replace(order_headers=past, completed_lines=None), day)
                .select("customer_id", F.col("customer_segment").alias(name)))

    moves = (segments(from_date, "from_segment")
             .join(segments(to_date, "to_segment"), "customer_id", "full")
             .groupBy("from_segment", "to_segment")
             .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
    # At most one row per pair of segments.
    started = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moves.withColumn("share_pct", pct("customers", started))
