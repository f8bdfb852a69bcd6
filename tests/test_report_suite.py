"""The report suite exports tab-separated text per report and date, and resumes after a stop."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from shopsight.operators import customers, kpi, sales
from shopsight.plans.report_suite import completed, report_path, run_report_suite
from shopsight.sources.tables import load_tables
from tests.plans import plan_text

AS_OF = dt.date(2025, 9, 30)
SUBSET = {
    "business_summary": lambda t, d: sales.business_summary(t),
    "churn_risk": lambda t, d: customers.churn_risk(t, d),
    "kpi_dashboard": lambda t, d: kpi.kpi_dashboard(t, d),
}


def _text(folder: str) -> list[str]:
    lines = []
    for part in sorted(Path(folder).glob("part-*")):
        lines += part.read_text().splitlines()
    return lines


def test_export_format(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    out = {r["report_name"]: r["rows_written"]
           for r in run_report_suite(t, scratch, AS_OF, SUBSET).collect()}
    assert out == {"business_summary": 4, "churn_risk": 1, "kpi_dashboard": 13}
    kpis = _text(report_path(scratch, "kpi_dashboard", AS_OF))
    assert kpis[0].split("\t")[:3] == ["month", "active_customers", "new_customers"]
    first = sorted(kpis[1:])[0].split("\t")
    assert first[-3:] == ["NULL", "NULL", "NULL"]
    assert Path(report_path(scratch, "business_summary", AS_OF), "_SUCCESS").exists()


def test_restart_skips_finished_reports_and_redoes_partial_ones(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    first = dict(list(SUBSET.items())[:2])
    run_report_suite(t, scratch, AS_OF, first)
    # A stop in the middle of the third report left a half-written folder behind.
    partial = Path(report_path(scratch, "kpi_dashboard", AS_OF))
    partial.mkdir(parents=True)
    (partial / "part-00000-stale.csv").write_text("stale\n")
    out = {r["report_name"]: r["rows_written"]
           for r in run_report_suite(t, scratch, AS_OF, SUBSET).collect()}
    assert out["kpi_dashboard"] == 13
    log = completed(spark, scratch).groupBy("report_name").agg(F.count(F.lit(1)).alias("n"))
    assert {r["report_name"]: r["n"] for r in log.collect()} == {n: 1 for n in SUBSET}
    assert "stale" not in _text(str(partial))


def test_changed_tables_lead_to_new_reports(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    only = {"business_summary": SUBSET["business_summary"]}
    run_report_suite(t, scratch, AS_OF, only)
    before = _text(report_path(scratch, "business_summary", AS_OF))
    run_report_suite(t.replace(order_headers=t.order_headers.filter("order_id % 2 = 0")), scratch, AS_OF,
                     only)
    assert _text(report_path(scratch, "business_summary", AS_OF)) != before
    assert completed(spark, scratch).count() == 2


def test_reports_share_sums_within_a_run(spark, scratch, sf0001):
    starts = {"seasons": lambda t, d: sales.month_seasonality(t),
              "weekdays": lambda t, d: sales.weekday_pattern(t)}
    plans, tables = {}, []

    def watched(name):
        def report(t, d):
            tables.append(t)
            plans[name] = plan_text(starts[name](t, d))
            return starts[name](t, d)
        return report

    run_report_suite(load_tables(spark, sf0001), scratch, AS_OF, {n: watched(n) for n in starts},
                     parallelism=1)
    assert all("InMemoryTableScan" in plan for plan in plans.values()), plans
    # Nothing stays stored after the run.
    assert not any("InMemoryTableScan" in plan_text(starts[n](tables[0], AS_OF)) for n in starts)
