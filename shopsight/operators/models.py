"""Predictive analyses with Spark ML: churn propensity, value clusters, revenue forecast.

Features are built with DataFrame aggregates (one row per customer or per category-month) and
the models are Spark ML estimators, so training data never leaves the executors.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date, month_index, month_key
from shopsight.functions.money import money
from shopsight.operators.facts import completed_orders, net_lines
from shopsight.operators.rfm import scored_base
from shopsight.session import work_dir
from shopsight.sources.tables import ShopTables

BUYER_FEATURES = ("recency_days", "frequency", "log_spend", "avg_order_value", "tenure_days",
                  "orders_90d", "orders_180d", "orders_365d", "account_age_days")


def stored_features(features: DataFrame) -> DataFrame:
    """``features`` written once to the shared folder, since fitting reads them many times."""
    spark = features.sparkSession
    folder = work_dir(spark, "features")
    features.write.parquet(folder)
    return spark.read.parquet(folder)


def buyer_features(t: ShopTables, cutoff: date | str) -> DataFrame:
    """``customer_id`` and ``BUYER_FEATURES`` of each customer with a completed order on or before
    ``cutoff``, from orders up to that date and customer attributes only."""
    cut = as_of_date(cutoff)
    past = completed_orders(t).filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= cut))
    age = F.datediff(cut, F.col("order_date"))
    per = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max("order_date").alias("last"), F.min("order_date").alias("first"),
        F.count_if(age < 90).alias("orders_90d"), F.count_if(age < 180).alias("orders_180d"),
        F.count_if(age < 365).alias("orders_365d"))
    spend = (net_lines(t, past).groupBy("customer_id")
             .agg(F.sum("net_revenue").alias("spend")))
    people = t.customers.select("customer_id", "registration_date")
    return (people.join(per, "customer_id").join(spend, "customer_id", "left")
            .select("customer_id",
                    F.datediff(cut, "last").cast("double").alias("recency_days"),
                    F.col("frequency").cast("double").alias("frequency"),
                    F.log1p(F.greatest(F.coalesce(F.col("spend").cast("double"), F.lit(0.0)),
                                       F.lit(0.0))).alias("log_spend"),
                    (F.coalesce(F.col("spend").cast("double"), F.lit(0.0)) / F.col("frequency"))
                    .alias("avg_order_value"),
                    F.datediff(cut, "first").cast("double").alias("tenure_days"),
                    F.col("orders_90d").cast("double").alias("orders_90d"),
                    F.col("orders_180d").cast("double").alias("orders_180d"),
                    F.col("orders_365d").cast("double").alias("orders_365d"),
                    F.coalesce(F.datediff(cut, "registration_date").cast("double"), F.lit(0.0))
                    .alias("account_age_days")))


def orders_after(t: ShopTables, cutoff: date | str, days: int) -> DataFrame:
    """Completed orders of known customers in the ``days`` after ``cutoff``."""
    cut = as_of_date(cutoff)
    return completed_orders(t).filter(F.col("customer_id").isNotNull() & (F.col("order_date") > cut)
                                      & (F.col("order_date") <= F.date_add(cut, days)))


def churn_training_set(t: ShopTables, cutoff: date | str, horizon_days: int = 180) -> DataFrame:
    """``buyer_features`` at ``cutoff`` with a label: 1 when the customer places no completed order
    in the ``horizon_days`` after it."""
    future = orders_after(t, cutoff, horizon_days).select("customer_id").distinct().withColumn(
        "_returns", F.lit(1))
    return (buyer_features(t, cutoff).join(future, "customer_id", "left")
            .withColumn("label", F.when(F.col("_returns").isNull(), 1.0).otherwise(0.0))
            .drop("_returns"))


def spend_after(t: ShopTables, cutoff: date | str, days: int) -> DataFrame:
    """``customer_id, spend`` from completed orders in the ``days`` after ``cutoff``."""
    return (net_lines(t, orders_after(t, cutoff, days)).groupBy("customer_id")
            .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("spend")))


def predicted_customer_value(t: ShopTables, cutoff: date = date(2024, 9, 30), horizon_days: int = 365
                             ) -> DataFrame:
    """What each buyer is expected to spend in the ``horizon_days`` after ``cutoff``:
    ``customer_id, predicted_spend``.

    The model learns from an earlier cutoff, ``horizon_days`` before, whose following spend is known
    by ``cutoff``; nothing later is read. A few accounts spend a thousand times as much as others,
    so trees learn the logarithm of spend, which ranks buyers well, and a factor for each group of
    similar past spend brings the totals back to money. Nobody is expected to
    spend less than nothing; without any earlier buyers to learn from, all are expected to spend 0.
    """
    earlier = cutoff - timedelta(days=horizon_days)
    known = stored_features(
        buyer_features(t, earlier).join(spend_after(t, earlier, horizon_days), "customer_id", "left")
        .fillna(0.0, ["spend"])
        .withColumn("label", F.log1p(F.greatest("spend", F.lit(0.0)))))
    buyers = buyer_features(t, cutoff)
    if known.isEmpty():
        return buyers.select("customer_id", F.lit(0.0).alias("predicted_spend"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(BUYER_FEATURES), outputCol="features"),
        RandomForestRegressor(numTrees=40, maxDepth=6, minInstancesPerNode=20, seed=42)]).fit(known)

    def money_of(rows: DataFrame) -> DataFrame:
        """Predictions as money before scaling, in groups that are scaled apart."""
        return model.transform(rows).withColumns({
            "raw": F.expm1("prediction"), "group": F.floor(F.col("log_spend") / 2)})

    # One factor per group of past spend; a group that was not seen before gets the overall one.
    scales = money_of(known).groupBy("group").agg(F.sum("spend").alias("spent"), F.sum("raw").alias("raw_sum"))
    overall = scales.agg(F.sum("spent") / F.sum("raw_sum")).first()[0] or 0.0
    factor = F.coalesce(F.try_divide("spent", "raw_sum"), F.lit(overall))
    return (money_of(buyers).join(scales, "group", "left")
            .select("customer_id", F.greatest(F.col("raw") * factor, F.lit(0.0)).alias("predicted_spend")))


def holdout_flag(key: str = "customer_id", holdout_pct: int = 20, seed: int = 42):
    """Deterministic split: a hash of the key puts ``holdout_pct`` percent in the held-out set."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100)) < holdout_pct


def churn_propensity(t: ShopTables, cutoff: date | str = "2025-03-31",
                     horizon_days: int = 180, with_label: bool = False) -> DataFrame:
    """Each buyer's probability of placing no completed order in the next ``horizon_days``.

    Trains a standardised logistic regression on a hash-chosen 80% of customers and scores all
    of them. ``with_label`` adds the label and the held-out flag for evaluation.
    """
    data = stored_features(churn_training_set(t, cutoff, horizon_days)
                           .withColumn("held_out", holdout_flag()))
    assembler = VectorAssembler(inputCols=list(BUYER_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)])
    fitted = model.fit(data.filter(~F.col("held_out")))
    scored = fitted.transform(data).withColumn(
        "churn_probability", vector_to_array("probability")[1].cast("double"))
    cols = ["customer_id", "churn_probability"]
    if with_label:
        cols += ["label", "held_out"]
    return scored.select(*cols)


def customer_value_clusters(t: ShopTables, as_of: date | str | None, k: int = 4,
                            seed: int = 42) -> DataFrame:
    """Paying customers clustered into ``k`` groups on standardised recency, frequency, spend."""
    base = scored_base(t, as_of).filter(F.col("recency_days").isNotNull())
    feats = stored_features(base.select("customer_id", "recency_days", "frequency", "monetary_value",
                        F.col("recency_days").cast("double").alias("_r"),
                        F.col("frequency").cast("double").alias("_f"),
                        F.log1p(F.col("monetary_value").cast("double")).alias("_m")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    fitted = pipeline.fit(feats)
    return fitted.transform(feats).select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), "recency_days",
        "frequency", "monetary_value")


def next_month_revenue_forecast(t: ShopTables, as_of: date | str | None,
                                history_months: int = 24) -> DataFrame:
    """Next month's completed revenue per category from a least-squares trend.

    History is the ``history_months`` full months before the month of ``as_of``'s successor;
    months without sales count as zero. The fit uses closed-form sums per category, so each
    category's history is one aggregate, not a collected series.
    """
    target = F.add_months(F.trunc(as_of_date(as_of), "month"), 1)
    first = F.add_months(target, -history_months)
    orders = completed_orders(t).filter((F.col("order_date") >= first)
                                        & (F.col("order_date") < target))
    lines = net_lines(t, orders).join(t.products.select("product_id", "category"), "product_id")
    x = (month_index("order_date") - month_index(first)).cast("double")
    monthly = (lines.groupBy("category", x.alias("x"))
               .agg(F.sum("net_revenue").cast("double").alias("y")))
    n = float(history_months)
    sx = sum(range(history_months))
    sxx = sum(i * i for i in range(history_months))
    fit = monthly.groupBy("category").agg(F.sum("y").alias("sy"),
                                          F.sum(F.col("x") * F.col("y")).alias("sxy"),
                                          F.count(F.lit(1)).alias("months_with_sales"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(float(sx))) / F.lit(n)
    forecast = intercept + slope * F.lit(float(history_months))
    return fit.select(
        "category", month_key(target).alias("forecast_month"),
        money(F.greatest(forecast, F.lit(0.0)).cast("decimal(38,2)")).alias("forecast_revenue"),
        money((F.col("sy") / F.lit(n)).cast("decimal(38,2)")).alias("mean_monthly_revenue"),
        slope.alias("trend_per_month"),
        F.col("months_with_sales").cast("bigint").alias("months_with_sales"))
