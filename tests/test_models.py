"""Churn model ranks held-out customers better than chance; clusters and forecasts are whole."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopsight.operators import models
from shopsight.sources.tables import load_tables


def test_churn_model_auc_on_held_out_customers(spark, sf001):
    t = load_tables(spark, sf001)
    scored = models.churn_propensity(t, dt.date(2025, 3, 31), with_label=True)
    rows = scored.collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    held = scored.filter("held_out").withColumn("raw", F.col("churn_probability"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(held)
    assert auc >= 0.6, auc
    eligible = (t.order_headers.filter((F.col("order_status") == "Completed")
                                       & (F.col("order_date") <= "2025-03-31"))
                .join(t.customers, "customer_id").select("customer_id").distinct().count())
    assert len(rows) == eligible


def test_value_clusters_cover_every_paying_customer(spark, sf001):
    t = load_tables(spark, sf001)
    out = models.customer_value_clusters(t, dt.date(2025, 9, 30), k=4).collect()
    ids = [r["customer_id"] for r in out]
    assert len(ids) == len(set(ids)) > 0
    assert {r["cluster"] for r in out} <= {0, 1, 2, 3}
    assert all(r["monetary_value"] > 0 for r in out)


def test_forecast_one_row_per_category(spark, sf001):
    t = load_tables(spark, sf001)
    out = models.next_month_revenue_forecast(t, dt.date(2025, 9, 30)).collect()
    cats = [r["category"] for r in out]
    assert len(cats) == len(set(cats)) >= 5
    assert all(r["forecast_month"] == "2025-10" and r["forecast_revenue"] >= 0 for r in out)


def test_predicted_value_ranks_buyers_and_meets_the_total(spark, sf001):
    t = load_tables(spark, sf001)
    cutoff = dt.date(2024, 9, 30)
    # Later orders and lines must not matter.
    known = t.replace(order_headers=t.order_headers.filter(F.col("order_date") <= cutoff))
    found = models.predicted_customer_value(known, cutoff).toPandas().set_index("customer_id")
    again = models.predicted_customer_value(t, cutoff).toPandas().set_index("customer_id")
    assert len(found) >= 1000 and found.index.is_unique
    assert abs(found.predicted_spend - again.predicted_spend.reindex(found.index)).max() < 1e-6
    spent = models.spend_after(t, cutoff, 365).toPandas().set_index("customer_id").spend
    actual = spent.reindex(found.index).fillna(0.0)
    assert found.predicted_spend.min() >= 0
    assert found.predicted_spend.rank().corr(actual.rank()) >= 0.1
    assert 0.5 <= found.predicted_spend.sum() / actual.sum() <= 2


def test_without_earlier_buyers_nobody_is_expected_to_spend(spark, sf0001):
    t = load_tables(spark, sf0001)
    first = t.order_headers.agg(F.min("order_date")).first()[0]
    found = models.predicted_customer_value(t, first + dt.timedelta(days=60)).collect()
    assert found and all(r.predicted_spend == 0 for r in found)
