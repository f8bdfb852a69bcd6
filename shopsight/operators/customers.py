"""Customer-level analyses: recency/frequency/spend, lifetime value, value segments, churn,
top spenders, purchase gaps, duplicate accounts, surrogate keys and the 360 profile.

Per-customer figures come from aggregates with map-side combining, never from windows over all
of one customer's orders: one reseller account holds a few percent of all orders, and an
aggregate splits its work across every task that reads its rows.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date
from shopsight.functions.money import money
from shopsight.functions.ranking import with_global_position
from shopsight.operators.facts import completed_orders, customer_order_facts, net_lines
from shopsight.sources.tables import ShopTables


def customer_metrics(t: ShopTables, as_of: date | str | None) -> DataFrame:
    """Recency, frequency and spend of every customer at ``as_of``.

    Non-buyers get frequency 0, monetary_value 0, avg_order_value 0 and NULL dates. The average
    is a mean net per completed *line*, rounded to 6 places.
    """
    facts = customer_order_facts(t)
    people = t.customers.select("customer_id", "email", "first_name", "last_name",
                                "registration_date")
    return people.join(facts, "customer_id", "left").select(
        "customer_id", "email", "first_name", "last_name", "registration_date",
        F.datediff(as_of_date(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        money(F.coalesce(F.col("monetary_value"), F.lit(0))).alias("monetary_value"),
        F.coalesce(F.col("avg_line_value"), F.lit(0)).cast("decimal(38,6)")
        .alias("avg_order_value"),
        "first_order_date", "last_order_date")


def customer_ltv(t: ShopTables) -> DataFrame:
    """Lifetime orders, revenue, mean line value and lifespan of customers with a completed order.

    Revenue and the mean are NULL when the customer's completed orders have no lines.
    """
    facts = customer_order_facts(t)
    return t.customers.select("customer_id", "registration_date").join(facts, "customer_id").select(
        "customer_id", "registration_date",
        F.col("frequency").cast("bigint").alias("total_orders"),
        money("monetary_value").alias("total_revenue"),
        F.col("avg_line_value").cast("decimal(38,6)").alias("avg_order_value"),
        (F.datediff("last_order_date", "first_order_date") + 1).cast("int")
        .alias("customer_lifespan_days"),
        "first_order_date", "last_order_date")


LTV_SEGMENTS = ("One-time Customer", "Low Frequency (2-3 orders)",
                "Medium Frequency (4-6 orders)", "High Frequency (7+ orders)")


def ltv_segments(t: ShopTables) -> DataFrame:
    """Customers with completed orders grouped by order count, with lifetime value averages."""
    n = F.col("total_orders")
    segment = (F.when(n == 1, LTV_SEGMENTS[0]).when(n <= 3, LTV_SEGMENTS[1])
               .when(n <= 6, LTV_SEGMENTS[2]).otherwise(LTV_SEGMENTS[3]))
    return (customer_ltv(t).groupBy(segment.alias("customer_frequency_segment"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customer_count"),
                 F.avg(F.col("total_revenue").cast("double")).alias("avg_ltv"),
                 F.avg(F.col("avg_order_value").cast("double")).alias("avg_order_value"),
                 F.avg(F.col("total_orders").cast("double")).alias("avg_order_frequency"),
                 F.avg(F.col("customer_lifespan_days").cast("double")).alias("avg_lifespan_days"),
                 money(F.sum("total_revenue")).alias("total_segment_revenue"))
            .orderBy(F.desc_nulls_last("avg_ltv")))


def value_segments(t: ShopTables, threshold: int | Decimal = 500,
                   compat: bool = False) -> DataFrame:
    """Customers split into 'High Value', 'Low/Medium Value' and 'Inactive' by completed spend.

    'Inactive' customers have no completed order; their revenue is NULL. ``compat=True`` leaves
    them out, as the original report's inner join did.
    """
    facts = customer_order_facts(t).select("customer_id", "frequency", "monetary_value")
    people = t.customers.select("customer_id").join(facts, "customer_id",
                                                    "inner" if compat else "left")
    segment = (F.when(F.coalesce(F.col("frequency"), F.lit(0)) == 0, "Inactive")
               .when(F.col("monetary_value") > F.lit(Decimal(threshold)), "High Value")
               .otherwise("Low/Medium Value"))
    return (people.groupBy(segment.alias("customer_segment"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customer_count"),
                 money(F.sum("monetary_value")).alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


def churn_risk(t: ShopTables, as_of: date | str | None, inactive_days: int = 180) -> DataFrame:
    """Count of customers whose last completed order is more than ``inactive_days`` old."""
    last = (completed_orders(t).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date")))
    known = last.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return known.agg(
        F.count_if(F.datediff(as_of_date(as_of), F.col("last_order_date")) > inactive_days)
        .cast("bigint").alias("high_churn_risk_customers"))


def top_customer_revenue(t: ShopTables, fraction: float | Decimal = 0.2) -> DataFrame:
    """All-time net revenue of the top ``ceil(n * fraction)`` of the ``n`` paying customers.

    Ranking is global and exact, but distributed (range sort + per-partition offsets); customers
    whose lines all lack a net value rank last.
    """
    spend = (net_lines(t).filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("net_revenue").alias("spend")))
    ranked = with_global_position(spend, [F.desc_nulls_last("spend"), F.asc("customer_id")],
                                  name="position", total="n")
    k = F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction))))
    top = ranked.filter(F.col("position") <= k).agg(F.sum("spend").alias("s"))
    return top.select(money("s").alias("top_20_percent_revenue"))


def inter_purchase_gaps(t: ShopTables) -> DataFrame:
    """Days between consecutive completed orders, summarised per customer with 2+ orders.

    The window runs over *distinct order days* of a customer (bounded by the calendar span, not
    by the number of orders); same-day orders add zero gaps, which the day counts recover. The
    mean gap telescopes to (last - first) / (orders - 1).
    """
    orders = completed_orders(t).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n_day"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    last_gap = F.when(F.col("n_day") >= 2, F.lit(0)).otherwise(F.col("gap"))
    per = gaps.groupBy("customer_id").agg(
        F.sum("n_day").alias("orders"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.max("gap").alias("max_day_gap"),
        F.max_by(last_gap, F.col("order_date")).alias("last_gap_days"))
    return (per.filter(F.col("orders") >= 2).select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"),
        (F.datediff("last", "first") / (F.col("orders") - 1)).cast("double").alias("mean_gap_days"),
        F.coalesce(F.col("max_day_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        F.col("last_gap_days").cast("int").alias("last_gap_days")))


def normalized_email(c: str = "email"):
    """Email with surrounding white space removed and Unicode lower case."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def duplicate_customer_accounts(t: ShopTables) -> DataFrame:
    """Groups of accounts sharing an email once case and surrounding spaces are ignored."""
    return (t.customers.filter(F.col("email").isNotNull())
            .groupBy(normalized_email().alias("email_normalized"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                 F.min("customer_id").alias("keep_customer_id"))
            .filter(F.col("accounts") >= 2))


def assign_customer_keys(t: ShopTables) -> DataFrame:
    """Dense surrogate keys 1..n for distinct emails, numbered by the smallest holding id."""
    emails = (t.customers.filter(F.col("email").isNotNull())
              .groupBy("email").agg(F.min("customer_id").alias("source_customer_id")))
    ranked = with_global_position(emails, [F.asc("source_customer_id"), F.asc("email")],
                                  name="customer_key")
    return ranked.select("email", F.col("customer_key").cast("bigint").alias("customer_key"),
                         "source_customer_id")


def lookup_customer_key(keys: DataFrame, emails: DataFrame, email_col: str = "email") -> DataFrame:
    """Attach ``customer_key`` to rows of ``emails`` by exact email (NULL when unknown)."""
    return emails.join(keys.select(F.col("email").alias(email_col), "customer_key"), email_col,
                       "left")


def top_customers_per_state(t: ShopTables, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending customers of each state (ties by customer id).

    A hot state cannot pile up in one task: Spark ranks inside each input partition first and
    ships only the ``k`` best rows per state to the final ranking.
    """
    spend = (net_lines(t).filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("net_revenue").alias("spend"))
             .filter(F.col("spend") > 0))
    people = t.customers.select("customer_id", "state").join(spend, "customer_id")
    w = Window.partitionBy("state").orderBy(F.desc("spend"), F.asc("customer_id"))
    return (people.withColumn("rank_in_state", F.row_number().over(w))
            .filter(F.col("rank_in_state") <= k)
            .select("state", F.col("rank_in_state").cast("int").alias("rank_in_state"),
                    "customer_id", money("spend").alias("spend")))


def customer_360(t: ShopTables, as_of: date | str | None, inactive_days: int = 180) -> DataFrame:
    """One profile row per customer: spend, RFM segment, cohort, lifespan and churn flag.

    All parts are keyed by ``customer_id``, so the joins line up on one partitioning.
    """
    from shopsight.operators.rfm import rfm_segments

    facts = customer_order_facts(t)
    segments = rfm_segments(t, as_of).select("customer_id", "customer_segment")
    cohorts = (completed_orders(t).filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.min("order_date").alias("_first"))
               .select("customer_id", F.date_format("_first", "yyyy-MM").alias("cohort_month")))
    recency = F.datediff(as_of_date(as_of), F.col("last_order_date"))
    return (t.customers.select("customer_id")
            .join(facts, "customer_id", "left")
            .join(segments, "customer_id", "left")
            .join(cohorts, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
                    money(F.coalesce(F.col("monetary_value"), F.lit(0))).alias("monetary_value"),
                    recency.cast("int").alias("recency_days"),
                    "customer_segment", "cohort_month",
                    F.when(F.col("frequency") > 0,
                           F.datediff("last_order_date", "first_order_date") + 1)
                    .cast("int").alias("customer_lifespan_days"),
                    F.when(F.col("last_order_date").isNotNull(), recency > inactive_days)
                    .alias("churn_risk")))
