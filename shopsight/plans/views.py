"""Name the shop tables and the shared relations as temporary views for SQL users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shopsight.operators import customers, facts, products, rfm
from shopsight.sources.tables import ShopTables


def register_views(t: ShopTables, as_of: date | str | None, persist: bool = False) -> list[str]:
    """Register the seven tables and the shared relations under their names; returns the names.

    With ``persist`` the shared relations are cached, for sessions that run many SQL reports
    over them.
    """
    relations = {
        "net_lines": facts.net_lines_report(t),
        "order_totals": facts.order_totals(t),
        "customer_metrics": customers.customer_metrics(t, as_of),
        "customer_cohorts": facts.customer_cohorts(t),
        "customer_monthly_activity": facts.customer_monthly_activity(t),
        "cohort_activity": facts.cohort_activity(t),
        "cohort_sizes": facts.cohort_sizes(t),
        "customer_revenue_by_month": facts.customer_revenue_by_month(t),
        "customer_ltv": customers.customer_ltv(t),
        "product_metrics": products.product_metrics(t),
        "rfm_scores": rfm.rfm_scores(t, as_of),
    }
    names = []
    for name in ("customers", "products", "order_headers", "order_items", "order_status_log",
                 "marketing_campaigns", "customer_acquisition"):
        t.table(name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in relations.items():
        (df.persist() if persist else df).createOrReplaceTempView(name)
        names.append(name)
    return names


def register_analysis_views(t: ShopTables, as_of: date | str | None) -> DataFrame:
    """Name the analyses' intermediate results as views; return ``view_name, record_count``.

    The views stay readable by name in the session's later SQL; calling this again replaces them.
    """
    spark = t.customers.sparkSession
    views = {
        "order_items_net": facts.net_lines_report(t),
        "customer_first_orders": facts.customer_cohorts(t),
        "customer_monthly_activity": facts.customer_monthly_activity(t),
        "cohort_table": facts.cohort_activity(t),
        "cohort_sizes": facts.cohort_sizes(t),
        "customer_revenue_by_month": facts.customer_revenue_by_month(t),
        "customer_ltv_metrics": customers.customer_ltv(t),
        "rfm_scores": rfm.rfm_scores(t, as_of),
        "product_metrics": products.product_metrics(t),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS record_count FROM {name}" for name in views))
