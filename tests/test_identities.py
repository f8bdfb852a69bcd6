"""Cross-report identities on a clean synthetic shop, the segment rule table, and results that
do not depend on the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopsight.operators import cohorts, customers, kpi, products, rfm, sales
from shopsight.operators.facts import cohort_sizes
from shopsight.plans import jobs
from shopsight.sources import synthetic
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import ShopTables, load_tables, read_table

AS_OF = dt.date(2025, 9, 30)


def test_segment_rules_cover_the_score_cube(spark):
    cube = spark.createDataFrame(list(itertools.product(range(1, 6), repeat=3)), "r int, f int, m int")
    labels = cube.select(rfm.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    got = Counter(r["s"] for r in labels.collect())
    assert got == {"Champions": 8, "Loyal Customers": 19, "New Customers": 8,
                   "Potential Loyalists": 10, "At Risk": 18, "Cannot Lose Them": 12,
                   "Need Attention": 18, "Lost Customers": 8, "Others": 24}


@pytest.fixture(scope="module")
def clean_shop(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    synthetic.synthesize_shop_data(
        spark, folder, AS_OF, synthetic.synth_customers(spark, 600, AS_OF),
        synthetic.synth_products(spark, 80, AS_OF, read_table(spark, sf0001, "products")),
        synthetic.synth_campaigns(spark, 10, AS_OF, read_table(spark, sf0001, "marketing_campaigns")))
    return load_tables(spark, folder, optional=("order_status_log",))


def _sum(df, col) -> Decimal:
    return sum((r[col] or Decimal(0)) for r in df.collect())


def test_revenue_and_order_identities(clean_shop):
    t = clean_shop
    summary = {r["metric"]: r["value"] for r in sales.business_summary(t).collect()}
    revenue = Decimal(summary["Total Revenue"].lstrip("$").replace(",", ""))
    orders = int(summary["Total Orders"].replace(",", ""))
    for df in (sales.category_sales(t), sales.age_group_sales(t, AS_OF),
               sales.month_seasonality(t), customers.value_segments(t),
               sales.quarterly_revenue(t), sales.category_margins(t)):
        assert _sum(df, "revenue" if "revenue" in df.columns else "total_revenue") == revenue
    assert sum(r["orders"] for r in sales.age_group_sales(t, AS_OF).collect()) == orders
    assert sum(r["order_count"] for r in sales.weekday_pattern(t).collect()) == orders
    assert sum(r["orders"] for r in sales.month_seasonality(t).collect()) == orders
    assert _sum(products.product_metrics(t), "total_revenue") == revenue


def test_cohort_identities(clean_shop):
    t = clean_shop
    retention = cohorts.cohort_retention(t, min_cohort_size=1)
    assert {r["retention_percentage"] for r in retention.filter("months_after_first_order = 0")
            .collect()} == {Decimal("100.00")}
    rev = cohorts.cohort_revenue(t)
    last = rev.groupBy("cohort_month").agg(F.max_by("cumulative_revenue",
                                                    "months_after_first_order").alias("c"))
    assert _sum(last, "c") == _sum(rev, "total_revenue")


def test_kpi_reports_agree(clean_shop):
    a = {r["month"]: r for r in kpi.kpi_dashboard(clean_shop, AS_OF).collect()}
    b = {r["month"]: r for r in kpi.mom_growth(clean_shop, AS_OF).collect()}
    assert set(a) == set(b) and len(a) >= 12
    for m in a:
        assert a[m]["revenue"] == b[m]["revenue"]
        assert a[m]["total_orders"] == b[m]["total_orders"]
        assert a[m]["revenue_growth_pct"] == b[m]["revenue_growth_pct"]
        assert a[m]["customer_growth_pct"] == b[m]["customers_growth_pct"]


@pytest.mark.parametrize("name", ["rfm_segments", "product_velocity", "top_customer_revenue",
                                  "cohort_revenue", "product_pairs", "customer_360",
                                  "new_vs_returning_revenue"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    base = sorted(getattr(jobs, name)(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(getattr(jobs, name)(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_first_and_repeat_orders_split_all_completed_orders(clean_shop):
    t = clean_shop
    split = cohorts.new_vs_returning_revenue(t).collect()
    buyers = sum(r["cohort_size"] for r in cohort_sizes(t).collect())
    assert sum(r["first_orders"] for r in split) == buyers
    summary = {r["metric"]: r["value"] for r in sales.business_summary(t).collect()}
    revenue = Decimal(summary["Total Revenue"].lstrip("$").replace(",", ""))
    assert sum(r["first_order_revenue"] + r["repeat_order_revenue"] for r in split) == revenue


def test_first_order_breaks_same_day_ties_by_order_id(spark):
    day, ts = dt.date(2025, 2, 3), dt.datetime(2025, 1, 1)
    money = Decimal
    headers = [  # made-up orders: customer 1 orders twice on one day, then again in March
        (11, 1, day, None, "Completed", money("1.00"), "card", ts),
        (10, 1, day, None, "Completed", money("1.00"), "card", ts),
        (12, 1, dt.date(2025, 3, 1), None, "Completed", money("1.00"), "card", ts),
        (13, 2, dt.date(2025, 3, 5), None, "Cancelled", money("1.00"), "card", ts),
        (14, 2, dt.date(2025, 3, 9), None, "Completed", money("1.00"), "card", ts),
        (15, None, day, None, "Completed", money("1.00"), "card", ts),
    ]
    lines = [(1, 10, 7, 1, money("10.00"), money("0.00"), ts),
             (2, 11, 7, 2, money("10.00"), money("5.00"), ts),
             (2, 11, 7, 2, money("10.00"), money("5.00"), ts),  # a re-delivered copy
             (3, 14, 7, 1, money("4.00"), money("0.00"), ts),
             (4, 15, 7, 1, money("99.00"), money("0.00"), ts)]
    rows = {"order_headers": headers, "order_items": lines}
    t = ShopTables(**{n: spark.createDataFrame(rows.get(n, []), s) for n, s in SCHEMAS.items()})
    got = {r["month"]: r for r in cohorts.new_vs_returning_revenue(t).collect()}
    feb, mar = got["2025-02"], got["2025-03"]
    assert (feb["first_orders"], feb["first_order_revenue"]) == (1, Decimal("10.00"))
    assert (feb["repeat_orders"], feb["repeat_order_revenue"]) == (1, Decimal("15.00"))
    assert feb["repeat_revenue_share_pct"] == Decimal("60.00")
    assert (mar["first_orders"], mar["first_order_revenue"]) == (1, Decimal("4.00"))
    assert (mar["repeat_orders"], mar["repeat_order_revenue"]) == (1, Decimal("0.00"))
    assert mar["repeat_revenue_share_pct"] == Decimal("0.00")
