"""Approximate reports within their stated error of the exact answers, the churn model's
accuracy on customers it was not trained on, and the forecast on short and long histories
and on months held out from it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_root, duck
from tillwise.operators import approx, lifetime, models, rfm
from tillwise.plans import reports


@pytest.fixture(scope="module")
def sf():
    return f"{data_root()}/sf0.01"


def _rank_ok(values: list, estimate, q: float, accuracy: int) -> bool:
    """``estimate`` is an exact q-quantile up to the summary's rank error."""
    n = len(values)
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    slack = n / accuracy + 1
    return below - slack <= q * n <= at_or_below + slack


def test_approx_unique_buyers_within_error(spark, sf):
    got = {r.month: r for r in reports.approx_monthly_unique_buyers(spark, sf).collect()}
    exact = duck(sf).sql("""
        WITH cur AS (SELECT * FROM purchases
                     QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
        SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS n, count(DISTINCT customer_id) AS u
        FROM cur WHERE returned = 0 GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, n, u in exact:
        assert got[month].num_transactions == n
        # Four standard deviations of the sketch.
        assert abs(got[month].unique_buyers_approx - u) <= max(4 * approx.DISTINCT_RSD * u, 2)


def test_approx_quartile_edges_within_rank_error(spark, sf):
    base = rfm.rfm_base(reports.stats(spark, sf))
    values = {name: [r[0] for r in base.select(col).collect()]
              for name, col in (("recency", "Recency"), ("frequency", "Frequency"), ("monetary", "Monetary"))}
    rows = {r.metric: r for r in reports.approx_rfm_quartile_edges(spark, sf).collect()}
    assert set(rows) == set(values)
    for name, vals in values.items():
        vals = [float(v) for v in vals]
        assert rows[name].n == len(vals)
        for q, est in zip((0.25, 0.5, 0.75), (rows[name].q1, rows[name].q2, rows[name].q3)):
            assert _rank_ok(vals, est, q, approx.QUANTILE_ACCURACY), (name, q, est)


def test_approx_spend_percentiles_are_actual_spends_within_rank_error(spark, sf):
    spends = [r[0] for r in reports.stats(spark, sf).select("total_spend").collect()]
    actual = set(spends)
    rows = reports.approx_spend_percentiles(spark, sf).collect()
    assert [r.p for r in rows] == list(approx.SPEND_PERCENTILES)
    for r in rows:
        assert r.num_customers == len(spends)
        assert r.total_spend_approx in actual
        assert _rank_ok(spends, r.total_spend_approx, r.p, approx.QUANTILE_ACCURACY)


def test_churn_model_ranks_held_out_customers(spark, sf):
    priced = reports.priced(spark, sf)
    training = models.churn_training_set(priced).cache()
    train, held_out = training.randomSplit([0.7, 0.3], seed=17)
    model = models.fit_churn_model(train)
    scored = model.transform(models.model_input(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    # Recency alone separates churners well; the model must do clearly better than chance.
    assert auc > 0.7, auc
    training.unpersist()


def test_churn_prediction_scores_every_buying_customer(spark, sf):
    got = reports.churn_prediction(spark, sf)
    buyers = lifetime.customer_stats(reports.priced(spark, sf)).where(F.col("recency_days").isNotNull())
    assert got.count() == buyers.count() == got.select("customer_id").distinct().count()
    bad = got.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)
                    | (F.col("likely_churn") != (F.col("churn_probability") >= 0.5))).count()
    assert bad == 0


def _series(spark, values: list[float]):
    """A monthly series from January 2020 on, made up for the test."""
    rows = [(f"{2020 + i // 12}-{i % 12 + 1:02d}", Decimal(str(v)), dt.date(2020 + i // 12, i % 12 + 1, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "month string, net_amount decimal(20,2), month_dt date")


def test_forecast_covers_every_month_for_any_history(spark):
    short = models.revenue_forecast(_series(spark, [100]), 6).collect()
    assert [(r.month, r.months_ahead) for r in short] == [(f"2020-{m:02d}", m - 1) for m in range(2, 8)]
    assert {r.forecast_net_revenue for r in short} == {Decimal("100.00")}
    half = models.revenue_forecast(_series(spark, [10, 20, 30, 40, 50, 60]), 8).collect()
    # No July to December is known: the mean stands in; January and February repeat.
    assert [float(r.forecast_net_revenue) for r in half] == [35.0] * 6 + [10.0, 20.0]
    year = models.revenue_forecast(_series(spark, [*range(1, 14)]), 6).collect()
    assert [float(r.forecast_net_revenue) for r in year] == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    assert models.revenue_forecast(_series(spark, [1]).where("false"), 6).count() == 0


def test_forecast_scales_by_yearly_growth(spark):
    first = [100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1100, 1200]
    rows = models.revenue_forecast(_series(spark, first + [2 * v for v in first]), 14).collect()
    assert [float(r.forecast_net_revenue) for r in rows] == [4.0 * v for v in first] + [800.0, 1600.0]
    assert rows[0].basis_month == "2021-01" and rows[0].growth == 2.0


def test_forecast_error_on_the_last_six_months(spark, sf):
    exact = models.forecast_error(_series(spark, [5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16] * 3)).collect()
    assert [r.error_pct for r in exact] == [0.0] * 6
    months = reports.revenue_forecast_error(spark, sf).collect()
    error = sum(r.error_pct for r in months) / len(months)
    assert len(months) == 6 and error < 50, f"mean absolute percentage error {error:.1f}"
