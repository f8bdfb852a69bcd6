"""Monthly KPIs kept current as late order lines and headers arrive.

State is a committed table of monthly metrics whose commit token is the high-water mark of
``created_at`` processed so far. A refresh up to a new mark looks only at rows created after the
old mark, works out the months they touch (the months of their orders, plus the months in which
the customers of new orders had first bought), recomputes just those months from the tables as
they stand, and commits the merged table together with the new mark. A stop before the commit
leaves the previous mark, so the next run redoes the same work; a refresh to a mark already
reached changes nothing.
"""

from __future__ import annotations

import datetime as dt
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.dates import month_key, window_start
from shopsight.operators.facts import customer_cohorts
from shopsight.operators.kpi import monthly_metrics
from shopsight.sinks.versioned import commit, last_commit, read_version
from shopsight.sources.tables import ShopTables

#: A date before any order, from which whole months are computed.
WHOLE_HISTORY = date(1, 1, 1)

METRICS_SCHEMA = ("month string, active_customers bigint, total_orders bigint, "
                  "revenue decimal(38,2), aov decimal(38,2), units_sold bigint, "
                  "new_customers bigint")


def visible_until(t: ShopTables, mark: dt.datetime | None) -> ShopTables:
    """The tables as they stood at ``mark`` (rows with a NULL ``created_at`` always count)."""
    if mark is None:
        return t

    def upto(df: DataFrame) -> DataFrame:
        return df.filter(F.col("created_at").isNull() | (F.col("created_at") <= F.lit(mark)))

    return t.replace(order_items=upto(t.order_items), order_headers=upto(t.order_headers))


def months_of_new_rows(t: ShopTables, old: dt.datetime, new: dt.datetime) -> DataFrame:
    """Months whose metrics can change when rows created in ``(old, new]`` arrive.

    The one column, ``month``, can hold repeats and NULLs. With the new rows, a customer's first
    purchase is the one before them or one of them, so only the one before has to be looked up.
    """
    def created_between(df: DataFrame) -> DataFrame:
        return df.filter((F.col("created_at") > F.lit(old)) & (F.col("created_at") <= F.lit(new)))

    now = visible_until(t, new)
    # At most one row per customer and month, so no customer's orders fill a task of the join.
    new_orders = (created_between(t.order_headers)
                  .select("customer_id", month_key("order_date").alias("month")).distinct())
    before = customer_cohorts(visible_until(t, old)).select("customer_id", "cohort_month")
    of_orders = (new_orders.join(before, "customer_id", "left")
                 .select(F.explode(F.array("month", "cohort_month")).alias("month")))
    of_lines = (created_between(t.order_items).select("order_id").distinct()
                .join(now.order_headers.select("order_id", "order_date"), "order_id")
                .select(month_key("order_date").alias("month")))
    return of_orders.unionByName(of_lines)


def touched_months(t: ShopTables, old: dt.datetime, new: dt.datetime) -> list[str]:
    """The months of :func:`months_of_new_rows`, each once and in order."""
    months = months_of_new_rows(t, old, new)
    # One row per calendar month at most: the list is bounded by the date span.
    return sorted(r["month"] for r in months.filter(F.col("month").isNotNull())
                  .distinct().collect())


def refresh_monthly_kpis(t: ShopTables, state_root: str, up_to: dt.datetime,
                         as_of: date, months: int = 12) -> DataFrame:
    """Bring the stored monthly metrics up to rows created on or before ``up_to``.

    Returns the ``months`` before ``as_of``, which can differ from one refresh to the next: every
    month of the shop's history is stored whole, and only the first month of the window, of which
    it may cover a part, is worked out anew.
    """
    spark = t.customers.sparkSession
    last = last_commit(spark, state_root)
    old = dt.datetime.fromisoformat(last["token"]) if last else None
    reached = max(up_to, old) if old else up_to
    now = visible_until(t, reached)
    if old is None:
        commit(monthly_metrics(now, WHOLE_HISTORY, 0), state_root, token=up_to.isoformat())
    elif up_to > old:
        affected = touched_months(t, old, up_to)
        current = read_version(spark, state_root)
        if affected:
            fresh = monthly_metrics(now, WHOLE_HISTORY, 0, only_months=affected)
            current = current.filter(~F.col("month").isin(affected)).unionByName(fresh)
        commit(current, state_root, token=up_to.isoformat())
    start = spark.range(1).select(window_start(as_of, months).alias("d")).first()["d"]
    stored = read_version(spark, state_root)
    first = f"{start:%Y-%m}"
    if start.day == 1:
        return stored.filter(F.col("month") >= first)
    return (stored.filter(F.col("month") > first)
            .unionByName(monthly_metrics(now, as_of, months, only_months=[first])))
