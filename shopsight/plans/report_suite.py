"""The report suite: every standard report for one as-of date, exported as tab-separated text.

Each report goes to ``<root>/<report>/as_of=<date>/`` with a header line and ``NULL`` for
missing values. After a report's folder is fully written, a row is appended to the suite's
completion log (``<root>/_completed``) with the state of the tables that it was made from. A
restarted run skips the reports logged for that date and state, and rewrites any folder that was
left half-written; once a table has changed, all reports are made anew.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import baskets, cohorts, customers, kpi, products, rfm, sales
from shopsight.plans.jobs import AS_OF
from shopsight.session import table_dir
from shopsight.operators.facts import materialize_completed_lines, order_facts
from shopsight.sinks.export import export_report
from shopsight.sinks.versioned import table_state
from shopsight.sources.schemas import TABLE_NAMES
from shopsight.sources.tables import ShopTables, load_tables

LOG_SCHEMA = ("report_name string, as_of date, rows_written bigint, finished_at timestamp, "
              "table_state string")

Report = Callable[[ShopTables, date], DataFrame]

REPORTS: dict[str, Report] = {
    "business_summary": lambda t, d: sales.business_summary(t),
    "monthly_revenue_trend": lambda t, d: sales.monthly_revenue_trend(t, d),
    "customers_by_state": lambda t, d: sales.customers_by_state(t),
    "category_sales": lambda t, d: sales.category_sales(t),
    "time_to_first_purchase": lambda t, d: sales.time_to_first_purchase(t),
    "age_group_sales": lambda t, d: sales.age_group_sales(t, d),
    "weekday_pattern": lambda t, d: sales.weekday_pattern(t),
    "month_seasonality": lambda t, d: sales.month_seasonality(t),
    "rfm_segments": lambda t, d: rfm.rfm_segments(t, d),
    "rfm_segment_summary": lambda t, d: rfm.rfm_segment_summary(t, d),
    "top_products": lambda t, d: products.top_products(t),
    "category_performance": lambda t, d: products.category_performance(t),
    "product_velocity": lambda t, d: products.product_velocity(t, d),
    "cross_sell_pairs": lambda t, d: baskets.cross_sell_pairs(t),
    "cohort_retention": lambda t, d: cohorts.cohort_retention(t),
    "cohort_revenue": lambda t, d: cohorts.cohort_revenue(t),
    "ltv_segments": lambda t, d: customers.ltv_segments(t),
    "kpi_dashboard": lambda t, d: kpi.kpi_dashboard(t, d),
    "top_customer_revenue": lambda t, d: customers.top_customer_revenue(t),
    "churn_risk": lambda t, d: customers.churn_risk(t, d),
    "cross_sell_revenue": lambda t, d: baskets.cross_sell_revenue(t),
    "value_segments": lambda t, d: customers.value_segments(t),
    "quarterly_revenue": lambda t, d: sales.quarterly_revenue(t),
    "category_margins": lambda t, d: sales.category_margins(t),
    "mom_growth": lambda t, d: kpi.mom_growth(t, d),
}


def report_path(root: str, name: str, as_of: date) -> str:
    return f"{root.rstrip('/')}/{name}/as_of={as_of.isoformat()}"


def completed(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_completed")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def run_report_suite(t: ShopTables, root: str, as_of: date,
                     reports: dict[str, Report] | None = None,
                     parallelism: int = 4) -> DataFrame:
    """Run and export every report for ``as_of``; returns ``report_name, rows_written``."""
    spark = t.customers.sparkSession
    reports = reports if reports is not None else REPORTS
    state = table_state(*(t.table(name) for name in TABLE_NAMES))
    done = {r["report_name"] for r in completed(spark, root)
            .filter((F.col("as_of") == F.lit(as_of)) & (F.col("table_state") == state))
            .select("report_name").collect()}
    todo = [name for name in reports if name not in done]
    if not todo:
        return _written(spark, root, as_of, reports)
    # Completed lines feed nearly every report: de-duplicate and join them once per run.
    shared = materialize_completed_lines(t, f"{root.rstrip('/')}/_work/{uuid.uuid4().hex}")
    # Several reports start from the sums per order. Spark works them out for the first that needs
    # them, and reads them from disk wherever they come up again. They are exact; means of doubles
    # would depend on the order in which rows are stored.
    kept = order_facts(shared).persist(StorageLevel.DISK_ONLY)
    log_lock = threading.Lock()

    def run(name: str) -> None:
        rows = export_report(reports[name](shared, as_of), report_path(root, name, as_of))
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = spark.createDataFrame([(name, as_of, rows, finished, state)], LOG_SCHEMA).coalesce(1)
        with log_lock:  # appends to one folder must not overlap
            entry.write.mode("append").parquet(f"{root.rstrip('/')}/_completed")

    # Reports are independent Spark jobs; submitting a few at once keeps the cluster busy while
    # small reports wait on scheduling.
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for future in [pool.submit(run, name) for name in todo]:
                future.result()
    finally:
        kept.unpersist()
    return _written(spark, root, as_of, reports)


def _written(spark: SparkSession, root: str, as_of: date, reports: dict) -> DataFrame:
    log = completed(spark, root).filter(F.col("as_of") == F.lit(as_of))
    return (log.filter(F.col("report_name").isin(list(reports)))
            .groupBy("report_name").agg(F.max_by("rows_written", "finished_at")
                                        .alias("rows_written")))


def run_report_suite_job(spark: SparkSession, location: str) -> DataFrame:
    """All standard reports for the snapshot date, exported below the shared folder.

    Run again after a stop, it exports only the reports that are missing.
    """
    return run_report_suite(load_tables(spark, location), table_dir(spark, "reports", location),
                            AS_OF)
