"""Predictive reports: churn probability and a monthly revenue forecast.

Churn: a customer churns when they make no kept purchase in the 90 days after a date.
The model learns from history - features as they stood 90 days before the snapshot,
labelled by what happened in the following 90 days - and then scores every buying
customer's current features. It is Spark ML logistic regression, trained and applied
on the cluster.

Forecast: a seasonal naive forecast with trend. Each coming month repeats the same
month one year earlier, or the mean of the last year where that month has no revenue,
scaled by the growth of the last twelve months over the twelve before once both are known.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.lifetime import snapshot_value, stats_from_sums
from tillwise.operators.ranking import write_and_read

CHURN_HORIZON_DAYS = 90
FEATURES = ["recency_days", "log_orders", "log_spend", "tenure_days", "return_share", "log_avg_order"]


def customer_days(priced: DataFrame) -> DataFrame:
    """Purchases summed per customer and day and written once, so that features as of any date
    are taken from a narrow table instead of the purchases."""
    is_kept = F.col("returned") == 0
    return write_and_read(
        priced.where(F.col("transaction_date").isNotNull()).groupBy("customer_id", "transaction_date")
        .agg(F.count_if(is_kept).alias("orders"), F.sum(F.when(is_kept, F.col("net_amount"))).alias("net"),
             F.count(F.when(is_kept, F.col("net_amount"))).alias("priced_orders"),
             F.count_if(F.col("returned") == 1).alias("returns"), F.count(F.lit(1)).alias("purchases")),
        "customer-days")


def churn_features(days: DataFrame, as_of: Column) -> DataFrame:
    """Per customer, features from purchases made on or before ``as_of``, and whether they
    bought ``later``. ``days`` is :func:`customer_days`."""
    past, sold = F.col("transaction_date") <= as_of, F.col("orders") > 0
    total = lambda name: F.sum(F.when(past, F.col(name)))
    sums = days.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        total("net").alias("_net"), total("priced_orders").alias("_net_n"), total("orders").alias("num_orders"),
        F.min(F.when(past & sold, F.col("transaction_date"))).alias("first_order"),
        F.max(F.when(past & sold, F.col("transaction_date"))).alias("last_order"),
        (total("returns") / total("purchases")).alias("return_share"), F.max(~past & sold).alias("later"))
    return (stats_from_sums(sums.where(F.col("num_orders") > 0), as_of, "return_share", "later")
            .select("customer_id", "recency_days", "num_orders", "total_spend",
                    F.col("recency_days").cast("double").alias("recency_days_f"),
                    F.log1p(F.col("num_orders").cast("double")).alias("log_orders"),
                    F.log1p(F.greatest(F.col("total_spend").cast("double"), F.lit(0.0))).alias("log_spend"),
                    F.col("tenure_days").cast("double").alias("tenure_days_f"), "return_share",
                    F.log1p(F.greatest(F.coalesce(F.col("avg_order"), F.lit(0.0)), F.lit(0.0))).alias("log_avg_order"),
                    "later"))


def model_input(features: DataFrame) -> DataFrame:
    """Churn features as the model reads them: recency and tenure as doubles under their names."""
    return (features.withColumn("recency_days", F.col("recency_days_f"))
            .withColumn("tenure_days", F.col("tenure_days_f")))


def _training_set(days: DataFrame, horizon_days: int) -> DataFrame:
    features = churn_features(days, F.date_sub(snapshot_value(days), horizon_days))
    return features.withColumn("label", F.when(F.col("later"), 0.0).otherwise(1.0)).drop("later")


def churn_training_set(priced: DataFrame, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Features as of (snapshot - horizon), labelled 1 when no kept purchase followed within the horizon."""
    return _training_set(customer_days(priced), horizon_days)


def fit_churn_model(training: DataFrame) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
              StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(model_input(training))


def churn_prediction(priced: DataFrame, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Probability that each buying customer makes no kept purchase in the next ``horizon_days``."""
    days = customer_days(priced)
    # Fitting reads the training set several times: stored, it has one row per customer.
    model = fit_churn_model(write_and_read(_training_set(days, horizon_days), "churn-training"))
    current = churn_features(days, snapshot_value(days))
    scored = model.transform(model_input(current))
    return scored.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "num_orders", "total_spend",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        (vector_to_array(F.col("probability"))[1] >= 0.5).alias("likely_churn"))


def _month_index(m: Column) -> Column:
    return F.year(m) * 12 + F.month(m)


def revenue_forecast(series: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast kept net revenue for each of the ``horizon`` months after the last month of ``series``.

    ``series`` is the monthly revenue series (month, net_amount, month_dt); it has one
    row per month, so every step here runs over a table bounded by the calendar span.
    ``basis_month`` is null where the mean of the last year stands in for a missing month,
    and ``growth`` is null where the history is too short to tell it. No history, no rows.
    """
    s = series.where(F.col("month_dt").isNotNull()).select(
        F.col("month_dt"), F.col("net_amount").cast("double").alias("v"), _month_index(F.col("month_dt")).alias("i"))
    dated = (s.withColumn("last", s.agg(F.max("i")).scalar())
             .withColumn("last_month", s.agg(F.max("month_dt")).scalar()))
    in_year = lambda back: (F.col("i") <= F.col("last") - 12 * back) & (F.col("i") > F.col("last") - 12 * (back + 1))
    total = lambda back: F.sum(F.when(in_year(back), F.col("v")))
    known = lambda back: F.count(F.when(in_year(back), F.col("v")))
    levels = dated.groupBy("last", "last_month").agg(
        F.avg(F.when(in_year(0), F.col("v"))).alias("mean"),
        F.when((known(0) == 12) & (known(1) == 12), F.try_divide(total(0), total(1))).alias("growth"))
    years = F.ceil(F.col("months_ahead") / 12)
    ahead = (levels.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("basis", F.col("last") + F.col("months_ahead") - 12 * years))
    value = F.coalesce(F.col("v"), F.col("mean")) * F.pow(F.coalesce("growth", F.lit(1.0)), years)
    return (ahead.join(s, ahead["basis"] == s["i"], "left")
            .select(F.date_format(F.add_months("last_month", F.col("months_ahead")), "yyyy-MM").alias("month"),
                    "months_ahead", F.round(value, 2).cast(T.DecimalType(20, 2)).alias("forecast_net_revenue"),
                    F.date_format("month_dt", "yyyy-MM").alias("basis_month"), "growth").orderBy("month"))


def forecast_error(series: DataFrame, months: int = 6) -> DataFrame:
    """How far the forecast would have been off over the last ``months`` months of ``series``.

    The forecast is made from the months before them. One row per held-out month with its
    actual and forecast revenue and the error in percent of the actual one, null if that is 0.
    """
    held_out = F.col("month_dt") > F.add_months(series.agg(F.max("month_dt")).scalar(), -months)
    made = revenue_forecast(series.where(~held_out), months).select("month", "forecast_net_revenue")
    off = F.abs(F.col("forecast_net_revenue") - F.col("net_amount")).cast("double")
    return (series.where(held_out).select("month", "net_amount").join(made, "month")
            .select("month", F.col("net_amount").alias("actual_net_revenue"), "forecast_net_revenue",
                    F.round(F.try_divide(off * 100, F.abs("net_amount").cast("double")), 2).alias("error_pct"))
            .orderBy("month"))
