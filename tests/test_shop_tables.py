"""Cleaning, restated revenue, clusters, the archive by month, CSV loading, feed refresh and the
dashboard, on rows made up for the tests and on the odd copy of the tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root
from tillwise.operators import affinity, clusters, dashboard, restatement
from tillwise.operators.current import current_purchases, price_purchases
from tillwise.operators.rfm import SCORE_COLUMNS
from tillwise.plans import  jobs, reports
from tillwise.sources.tables import CATEGORY_PRICE_SCHEMA, FEED_SCHEMA, PURCHASE_SCHEMA, SHOPPER_SCHEMA


def buy(i, customer="C1", day="2024-01-05", loaded=None, category="Books", channel="Web", returned=0, price="10.00", quantity=1):
    date = dt.date.fromisoformat(day) if day else None
    return (f"T{i}", customer, date, category, quantity, D(price) if price else None, D("0.00"), channel, returned,
            dt.datetime.fromisoformat(loaded or day or "2024-01-05"))


def purchases(spark, *rows):
    return spark.createDataFrame(list(rows), PURCHASE_SCHEMA)


def shoppers(spark, *ids, region="North"):
    return spark.createDataFrame([(i, 30, "F", region, dt.date(2023, 1, 1), "Gold") for i in ids], SHOPPER_SCHEMA)


def prices(spark, *categories):
    return spark.createDataFrame([(c, D(1), D(9), dt.date(2023, 1, 1)) for c in categories], CATEGORY_PRICE_SCHEMA)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_affinity_counts_each_customer_once(spark):
    rows = [buy(i, "C1", category=c) for i, c in enumerate(["A", "B"] * 20)] + [
        buy(50, "C2", category="A"), buy(51, "C2", category="B"), buy(52, "C3", category="A"), buy(53, "C4", category="C"),
        buy(54, "C4", category="A", returned=1), buy(55, None, category="C"), buy(56, None, category="A")]
    assert sorted(rows_of(affinity.category_affinity(purchases(spark, *rows)))) == [
        ("A", "B", 2, 2 / 3, pytest.approx(2 * 4 / 6)), ("B", "A", 2, 1.0, pytest.approx(2 * 4 / 6))]


def test_late_sales_and_returns_restate_a_month(spark):
    on_time = [buy(1), buy(2, price="20.00"), buy(2, price="20.00")]
    later = [buy(2, price="20.00", returned=1, loaded="2024-02-03"), buy(3, price="5.00", loaded="2024-02-01"),
             buy(4, day="2024-01-31", price="7.00", loaded="2024-01-31 23:59:59"), buy(4, day="2024-02-01", price="7.00", loaded="2024-02-09"),
             buy(5, day=None), buy(6, price=None)]
    got = rows_of(restatement.revenue_restatement(purchases(spark, *on_time, *later)))
    assert got == [("2024-01", D("37.00"), D("5.00"), D("-27.00"), D("15.00")), ("2024-02", D("7.00"), D("0.00"), D("0.00"), D("7.00"))]


def test_unpriced_purchases_give_the_first_reason(spark):
    rows = purchases(spark, buy(1), buy(2, returned=None, price=None), buy(3, returned=2), buy(4, price=None), buy(5, price=None, returned=1),
                     buy(6, price="99999999.99", quantity=2), buy(7, price="0.00"), buy(8, price="99999999.99"))
    got = {r["transaction_id"]: r["reason"] for r in restatement.unpriced_purchases(rows).collect()}
    assert got == {"T2": "unknown_return_flag", "T3": "unknown_return_flag", "T4": "missing_factor", "T6": "amount_too_large"}
    assert set(got) == {r[0] for r in price_purchases(rows).where("net_amount is null").collect()}


def test_clusters_are_tight_and_ordered_by_spend(spark):
    scores = reports.quantile_scores(spark, f"{data_root()}/sf0.001").toPandas()
    got = clusters.customer_clusters(spark.createDataFrame(scores)).toPandas().set_index("customer_id")["cluster"][scores["customer_id"]].to_numpy()
    x = np.log1p(np.maximum(scores[["Recency", "Frequency", "Monetary"]].astype(float).to_numpy(), 0))
    x = (x - x.mean(0)) / x.std(0)
    spread = lambda groups: sum(((x[groups == g] - x[groups == g].mean(0)) ** 2).sum() for g in set(groups))
    means = np.array([x[got == c].mean(0) for c in (1, 2, 3, 4)])
    assert (((x[:, None] - means) ** 2).sum(2).argmin(1) + 1 != got).mean() <= 0.01
    assert spread(got) <= spread(scores["Segment"].to_numpy())
    spend = [scores["Monetary"].astype(float)[got == c].mean() for c in (1, 2, 3, 4)]
    assert spend == sorted(spend, reverse=True)


def test_four_different_customers_are_four_clusters(spark):
    kinds = "customer_id string, Recency int, Frequency long, Monetary decimal(20,2), R int, F int, M int, RFM_Score int, Segment string"
    assert kinds.split()[::2] == SCORE_COLUMNS
    rows = [(f"C{i}", 5, 1, D(10 ** (i % 4)), 1, 1, 1, 3, "At Risk") for i in range(8)]
    table = spark.createDataFrame(rows, kinds)
    got = {r["customer_id"]: r["cluster"] for r in clusters.customer_clusters(table).collect()}
    assert got == {f"C{i}": 4 - i % 4 for i in range(8)}
    assert clusters.customer_clusters(table.where("false")).collect() == []


def _files(path):
    return {m: sorted((f, os.stat(f"{path}/{m}/{f}").st_mtime_ns) for f in os.listdir(f"{path}/{m}")) for m in os.listdir(path) if "=" in m}


def test_archive_job_ends_with_the_current_purchases(spark):
    folder = f"{data_root()}/sf0.001"
    report = jobs.purchase_archive_job(spark, folder).collect()
    assert sum(r["num_purchases"] for r in report) == reports.current(spark, folder).count()
    assert sum(r["added"] + r["replaced"] for r in report) > 0


CUSTOMERS = '''signup_date,extra,customer_id,age,gender,region,loyalty_tier
2024-01-01,x,C1,30,F," North
side",Gold
2024-01-01,x,C1,31,F,North,Gold
2024-13-01,x,C2,30,F,North,Gold
,,C3,,,"",
,x,,5,,,
short,line
'''
TRANSACTIONS = '''transaction_id,customer_id,transaction_date,category,quantity,unit_price,discount,channel,returned,total_amount,net_amount
T1,C1,2024-01-05,"Books, ""old""",1,10.00,0.10,Web,0,9.00,9.00
T2,,2024-01-05,,,,,,,,
T3,C1 ,2024-01-05,Books,1,10.00,0.10,Web,0,9.00,9.00
T4,C2,2024-01-05,Books,1,10.00,0.10,Web,0,9.00,9.00
T5,C3,2024-01-05,Books,1.5,10.00,0.10,Web,0,9.00,9.00
T6,C3,2024-01-05,Books,1,10.001,0.10,Web,0,9.00,9.00
'''


def test_feed_files_in_any_order_give_the_same_master(spark, out_dir):
    line = "{},C1,2024-03-0{},Books,{},10.00,0.00,Web,0"
    files = {"a": [line.format("T1", 1, 2), line.format("T9", 2, 1)], "b": [line.format("T9", 3, 5), "broken"]}
    lines = {f: spark.createDataFrame([(f, i, x) for i, x in enumerate(rows)], FEED_SCHEMA) for f, rows in files.items()}
    people, sold = shoppers(spark, "C1", "C2"), purchases(spark, buy(1), buy(2))
    masters = []
    for i, order in enumerate(["ab", "bab"]):
        for f in order:
            master = jobs.refresh_from_feed(spark, people, sold, lines[f], f"{out_dir}/{i}")
        masters.append(rows_of(master))
        bad = spark.read.parquet(f"{out_dir}/{i}/quarantine").select("file_name", "line_number", "line")
        assert rows_of(bad) == [("b", 1, "broken")]
    assert_same_rows(*masters)
    assert {r[0]: r[6:8] for r in masters[0]} == {"C1": (D("80.00"), 3), "C2": (None, None)}


def test_dashboard_counts_every_purchase_once(spark):
    folder = f"{data_root()}/odd"
    sales = jobs.dashboard_job(spark, folder)
    current = reports.priced(spark, folder)
    want = current.agg(F.count(F.lit(1)), F.count_if(F.col("returned") == 1), F.sum(F.when(F.col("returned") == 0, F.col("quantity"))),
                       F.sum("net_amount")).first()
    assert tuple(sales.agg(*[F.sum(c) for c in sales.columns[5:]]).first()) == tuple(want)
    assert sales.dropDuplicates(dashboard.DIMENSIONS).count() == sales.count()
    assert {r[0] for r in sales.select("region").distinct().collect()} <= {None, "North", "South", "East", "West", "Central"}
    out = jobs.job_dir(spark, "dashboard_job", folder)
    first, last = current.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    assert spark.read.parquet(f"{out}/calendar").count() == (last - first).days + 1
    assert_same_rows(rows_of(spark.read.parquet(f"{out}/customers")), rows_of(reports.customer_master(spark, folder)))


def test_daily_sales_keep_missing_values_apart(spark):
    rows = price_purchases(current_purchases(purchases(spark, buy(1, "C1"), buy(2, "C1"), buy(3, "C7"), buy(4, None, day=None, returned=None))))
    got = {(r["transaction_date"] is None, r["region"], r["loyalty_tier"]): tuple(r)[5:]
           for r in dashboard.daily_sales(rows, shoppers(spark, "C1", region=" north")).collect()}
    assert got == {(True, None, None): (1, 0, 0, D("0.00")), (False, None, None): (1, 0, 1, D("10.00")),
                   (False, "North", "Gold"): (2, 0, 2, D("20.00"))}
