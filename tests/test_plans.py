"""Plan checks: filters reach the scans, no Python runs in the plans, and the heavy relations
keep one partitioning through joins and roll-ups."""

from __future__ import annotations

import pytest

from shopsight.plans import jobs
from tests.plans import plan_text

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")

PLANNED = ["net_lines", "kpi_dashboard", "mom_growth", "customer_metrics", "rfm_segments",
           "product_metrics", "product_pairs", "cohort_revenue", "category_sales",
           "top_customers_per_state", "apply_status_feed", "revenue_by_category_state_year",
           "validate_constraints", "inter_purchase_gaps"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_status_and_window_filters_reach_the_header_scan(spark, sf001):
    plan = plan_text(jobs.kpi_dashboard(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block
             and "order_headers" in block]
    assert scans, plan
    pushed = " ".join(scans)
    assert "EqualTo(order_status,Completed)" in pushed
    assert "GreaterThanOrEqual(order_date,2024-09-30)" in pushed


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.quarterly_revenue(spark, sf001))
    item_scan = [b for b in plan.split("\n\n") if "Scan parquet" in b and "order_items" in b][0]
    assert "created_at" not in item_scan
    assert "product_id" not in item_scan


def test_lines_keep_order_partitioning_without_broadcast(spark, sf001):
    """At scale the header side is too big to broadcast: then the line de-duplication and the
    per-order roll-up reuse the join's order_id partitioning (two exchanges: the join inputs)."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from shopsight.operators.facts import order_facts
        from shopsight.sources.tables import load_tables
        plan = plan_text(order_facts(load_tables(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    physical = plan.split("\n\n")[0]
    assert physical.count("Exchange") == 2, physical


def test_top_k_per_state_ranks_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.top_customers_per_state(spark, sf001))
    assert "WindowGroupLimit" in plan
