"""Results that need much less moving of rows than purchases: what is stored once, and what stays in place."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tillwise.operators import known, lifetime, models, quality, rfm
from tillwise.operators.current import current_purchases, price_purchases
from tillwise.plans import jobs
from tillwise.plans.sql_reports import register_views
from tillwise.sources.tables import CATEGORY_PRICE_SCHEMA, PURCHASE_SCHEMA, SHOPPER_SCHEMA


def _purchases(spark, n=60):
    """Purchases made up for the test: a few customers over five months."""
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([
        (f"T{i}", f"C{i % 7}", day + dt.timedelta(days=i * 5 % 150), "Toys", 1, Decimal("5.00"), Decimal("0.00"), "Web", int(i % 9 == 0),
         dt.datetime(2024, 6, 1)) for i in range(n)], PURCHASE_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_churn_features_do_not_search_the_latest_deliveries_again(spark):
    training = models.churn_training_set(price_purchases(current_purchases(_purchases(spark))))
    assert training.count() == 7 and "Window" not in _plan(training)


def test_scores_by_counted_quartiles_equal_scores_by_rank(spark):
    rng = random.Random(5)
    rows = [(f"C{i:03}", rng.randrange(30), rng.randrange(1, 4), Decimal(rng.randrange(5000)) / 4) for i in range(203)]
    base = spark.createDataFrame(rows, "customer_id string, Recency int, Frequency long, Monetary decimal(20,2)")
    scores = rfm.rfm_quantile_scores(base)
    got = {r.customer_id: (r.R, r.F, r.M) for r in scores.collect()}
    stored = {r.customer_id: r for r in base.collect()}
    at = [k * (len(rows) - 1) // 4 for k in (1, 2, 3)]

    def score(key):
        values = sorted(key(r) for r in stored.values())
        return {c: 1 + sum(key(r) > values[i] for i in at) for c, r in stored.items()}

    recency, monetary = score(lambda r: r.Recency), score(lambda r: r.Monetary)
    frequency = score(lambda r: (r.Frequency, r.customer_id))
    assert got == {c: (5 - recency[c], frequency[c], monetary[c]) for c in stored}
    # No rank is gathered per customer.
    assert "SortMergeJoin" not in _plan(scores) and "ShuffledHashJoin" not in _plan(scores)


def test_sql_views_hold_stored_purchases(spark):
    register_views(spark.createDataFrame([], SHOPPER_SCHEMA), _purchases(spark))
    assert spark.table("purchases").count() == 60 and "Window" not in _plan(spark.table("purchases"))


def test_months_of_the_training_set_are_summed_where_they_are_listed(spark):
    assert not re.search(r"hashpartitioning\(customer_id#\d+, month", _plan(known.churn_training_set(_purchases(spark))))


def test_the_dashboard_stores_no_purchase_ids(spark, out_dir, monkeypatch):
    written, write = [], jobs._write
    monkeypatch.setattr(jobs, "_write", lambda df, path: (written.extend(df.columns), write(df, path)))
    sales = jobs.build_dashboard(spark, spark.createDataFrame([], SHOPPER_SCHEMA), _purchases(spark),
                                 spark.createDataFrame([], CATEGORY_PRICE_SCHEMA), out_dir)
    assert sales.agg(F.sum("num_purchases"), F.sum("net_revenue")).first()[:] == (60, Decimal("265.00"))
    assert "customer_id" in written and "transaction_id" not in written


def test_key_rules_shuffle_purchases_once(spark):
    found = quality.key_violations(_purchases(spark), spark.createDataFrame([], SHOPPER_SCHEMA))
    assert found.count() == 7 and _plan(found).count("Exchange hashpartitioning(transaction_id") == 1


def test_first_purchases_are_joined_without_holding_all_customers(spark, out_dir):
    shoppers = spark.createDataFrame([("C1", 30, None, None, dt.date(2024, 1, 1), None)], SHOPPER_SCHEMA)
    shoppers.write.parquet(f"{out_dir}/shoppers")
    stats = lifetime.customer_stats(price_purchases(current_purchases(_purchases(spark))))
    days = lifetime.signup_to_first_purchase(stats, spark.read.parquet(f"{out_dir}/shoppers"))
    assert [r.days_to_first_order for r in days.collect()] == [5] and "BroadcastHashJoin" not in _plan(days)


def test_deliveries_are_not_sorted_before_they_are_shuffled(spark):
    limit = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        plan = _plan(current_purchases(_purchases(spark)))
    finally:
        spark.conf.set(limit, before)
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]
