"""Stores under replays and stops, tables stored as folders, long feed fields, guest months.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillwise.operators.current import price_purchases
from tillwise.operators.lifetime import customer_stats
from tillwise.operators.revenue import monthly_revenue
from tillwise.plans import reports
from tillwise.plans.jobs import merge_purchase_batch
from tillwise.sources.tables import PURCHASE_SCHEMA


def sale(i: int, customer: str | None = "C1", day: int = 1, returned: int = 0, month: int = 1) -> tuple:
    return (f"T{i}", customer, dt.date(2024, month, 1), "Books", 1, Decimal("10.00"), Decimal("0.00"), "Web", returned,
            dt.datetime(2024, month, day))


def frame(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


BATCHES = [[sale(1), sale(2)], [sale(1, day=5, returned=1), sale(3)], [sale(4), sale(2, day=9, returned=1)]]
WANT = {"T1": 1, "T2": 1, "T3": 0, "T4": 0}


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0), (1, 0, 2, 1)])
def test_replays_and_any_order_give_the_same_table(spark, out_dir, order):
    for i in order:
        stored = merge_purchase_batch(spark, f"{out_dir}/t", frame(spark, BATCHES[i]))
    assert {r["transaction_id"]: r["returned"] for r in stored.collect()} == WANT


def _in_order(df):
    return sorted(tuple(r) for r in df.collect())


def test_recency_counts_from_the_latest_sale_of_anyone(spark):
    rows = [sale(1), sale(2, None, month=2), sale(3, "C2", month=3, returned=1)]
    got = customer_stats(price_purchases(frame(spark, rows))).collect()
    assert [(r["customer_id"], r["num_orders"], r["recency_days"]) for r in got] == [("C1", 1, 60)]


def test_region_matrix_has_the_price_list_columns(spark, out_dir):
    frame(spark, [sale(1), sale(2)[:3] + ("books",) + sale(2)[4:]]).write.parquet(f"{out_dir}/purchases.parquet")
    spark.sql("select 'C1' customer_id, 30 age, 'F' gender, 'North' region, date'2024-01-01' signup_date, 'Gold' loyalty_tier"
              ).write.parquet(f"{out_dir}/shoppers.parquet")
    spark.sql("""select c category, cast(1 as decimal(10,2)) min_price, cast(9 as decimal(10,2)) max_price,
              date'2023-01-01' valid_from from values ('Toys'), ('Books') t(c)""").write.parquet(f"{out_dir}/category_prices.parquet")
    reports.region_category_matrix(spark, out_dir).write.parquet(f"{out_dir}/matrix")
    assert [r.asDict() for r in spark.read.parquet(f"{out_dir}/matrix").collect()] == [
        {"region": "North", "Books": Decimal("10.00"), "Toys": Decimal("0.00")}]
