"""Customers over time: month ends as known then, repurchases, revenue drivers, win-back lists.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise.operators import known, profile
from tillwise.plans import jobs, reports
from tillwise.sources.tables import CATEGORY_PRICE_SCHEMA, PURCHASE_SCHEMA, SHOPPER_SCHEMA


def sale(i: int, customer: str | None, day: str, price: str = "10.00", returned: int = 0, loaded: str | None = None,
         category: str | None = "Books", channel: str = "Web") -> tuple:
    return (f"T{i}", customer, dt.date.fromisoformat(day), category, 1, Decimal(price), Decimal("0.00"), channel, returned,
            dt.datetime.fromisoformat(loaded or day))


def frame(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def shoppers(spark, ids):
    return spark.createDataFrame([(i, 30, "F", "North", dt.date(2023, 1, 1), "Gold") for i in ids], SHOPPER_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_later_deliveries_change_only_whether_a_customer_churned(spark):
    first = [sale(1, "A", "2024-01-10"), sale(2, "A", "2024-01-20", "5.00"), sale(9, None, "2024-05-30")]
    later = [sale(2, "A", "2024-01-20", "5.00", returned=1, loaded="2024-02-10"), sale(3, "A", "2024-01-30", loaded="2024-03-05"),
             sale(4, "A", "2024-05-29")]
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    got = sorted(rows(known.churn_training_set(frame(spark, first + later))), key=lambda r: r[1])
    # The snapshot date is 2024-05-30, 91 days after the end of February.
    assert got == [("A", january, 11, 2, Decimal("15.00"), 0, True), ("A", february, 50, 1, Decimal("10.00"), 1, False)]


def test_spend_estimates_rank_by_proven_spend(spark):
    sales = [sale(i * 100 + m, f"C{i}", f"2024-{m:02d}-15", f"{i}.00") for i in range(1, 6) for m in range(1, 13)]
    got = {r["customer_id"]: r for r in known.spend_prediction(shoppers(spark, ["C1", "C5", "new"]), frame(spark, sales)).collect()}
    assert set(got) == {"C1", "C5", "new"}
    # The cut-off is 2024-09-16, so three purchases follow it.
    assert got["C5"]["actual_spend"] == Decimal("15.00") and got["C1"]["actual_spend"] == Decimal("3.00")
    assert got["C5"]["predicted_spend"] == pytest.approx(5 * got["C1"]["predicted_spend"]) and got["C1"]["predicted_spend"] > 0
    assert tuple(got["new"])[1:] == (0.0, None, None)


def test_spend_estimates_beat_none_on_the_shop_tables(spark):
    path = f"{data_root()}/sf0.01"
    purchases = reports.read_purchases(spark, path)
    tested = reports.spend_prediction(spark, path).where("actual_spend is not null").toPandas()
    actual = tested["actual_spend"].astype(float)
    assert (tested["backtest_spend"] - actual).abs().mean() < actual.abs().mean()
    cut = purchases.agg(F.date_sub(F.max("transaction_date"), 90)).first()[0]
    before = (known.versions(purchases).where(known.known_on(F.lit(cut)) & (F.col("returned") == 0)).groupBy("customer_id")
              .agg(F.sum("net_amount").cast("double").alias("spent")).toPandas())
    tested = tested.merge(before, on="customer_id")
    top = lambda column: tested.nlargest(-(-len(tested) // 10), column)["actual_spend"].astype(float).sum()
    assert top("backtest_spend") >= 0.95 * top("spent")


def test_winback_lists_offer_the_favourite_category_and_replace_earlier_ones(spark, out_dir):
    sales = [sale(1, "A", "2024-01-01", category="toys "), sale(2, "A", "2024-01-02", category="Toys"),
             sale(3, "A", "2024-01-03", "90.00"), sale(4, "B", "2024-01-01", "5.00"), sale(5, "B", "2024-01-01", "5.00", category="Art"),
             sale(6, "C", "2024-01-01", category=None), sale(7, "D", "2024-06-01")]
    prices = spark.createDataFrame([(c, Decimal(1), Decimal(9), dt.date(2023, 1, 1)) for c in ("Toys", "Books")], CATEGORY_PRICE_SCHEMA)
    for _ in range(2):
        got = jobs.plan_winback(spark, shoppers(spark, "ABCD"), frame(spark, sales), prices, out_dir)
    assert {r["customer_id"]: r["offer_category"] for r in got.collect()} == {"A": "Toys", "B": "Art", "C": None}
    assert got.count() == 3 and {"mailing_list", "control_group"} <= set(os.listdir(out_dir))


def test_a_tenth_is_held_back(spark):
    got = jobs.winback_campaign_job(spark, f"{data_root()}/sf0.01")
    for group in ([], ["region"], ["loyalty_tier"]):
        for r in got.groupBy(*group).agg(F.count("*").alias("n"), F.avg((F.col("campaign_group") == "control").cast("int")).alias("share")).collect():
            assert r["n"] < 100 or abs(r["share"] - 0.1) <= 1.5 / r["n"] ** 0.5


def test_profile_of_an_empty_table_and_of_ties(spark):
    df = spark.sql("select * from values ('b', timestamp'1969-12-31 23:59:59.000001'), ('a', null), (null, null) t(x, at)")
    assert rows(profile.column_profile({"t": df})) == [
        ("t", "x", 3, 1, 2, "a", "b", "a", 1),
        ("t", "at", 3, 2, 1, *["1969-12-31 23:59:59.000001"] * 3, 1)]
    assert rows(profile.column_profile({"t": df.where("false")})) == [("t", c, 0, 0, 0, None, None, None, 0) for c in ("x", "at")]
