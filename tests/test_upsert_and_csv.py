"""The bucketed upsert against a brute-force "latest record per key", replays of a
batch, and exact CSV round trips of awkward values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tillwise.plans.jobs import merge_purchase_batch
from tillwise.sources.tables import PURCHASE_SCHEMA

BASE_TIME = dt.datetime(2024, 1, 1, 8, 0, 0)


def _records(n: int, keys: int, seed: int) -> list[tuple]:
    """Purchase records over ``keys`` ids with distinct load times per id; some fields null."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        tid = f"T{rnd.randrange(keys):015d}"
        rows.append((tid, rnd.choice(["C1", "C2", None, "C3 "]), dt.date(2024, 1, 1) + dt.timedelta(rnd.randrange(60)),
                     rnd.choice(["Books", "Toys", None]), rnd.choice([1, 2, 0, -1, None]),
                     Decimal(f"{rnd.randrange(1, 9999)}.{rnd.randrange(100):02d}"), Decimal("0.10"),
                     "Web", rnd.choice([0, 1, None]), BASE_TIME + dt.timedelta(microseconds=i * 997)))
    return rows


def _latest(rows: list[tuple]) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for r in rows:
        if r[0] not in best or r[9] > best[r[0]][9]:
            best[r[0]] = r
    return best


def test_merge_matches_latest_record_per_key(spark, out_dir):
    rows = _records(400, 90, seed=7)
    random.Random(3).shuffle(rows)
    batches = [rows[0:100], rows[100:150], rows[150:320], rows[320:]]
    table = f"{out_dir}/current"
    for i, b in enumerate(batches):
        result = merge_purchase_batch(spark, table, spark.createDataFrame(b, PURCHASE_SCHEMA))
        seen = [r for bb in batches[: i + 1] for r in bb]
        got = {r.transaction_id: tuple(r) for r in result.collect()}
        assert got == _latest(seen)


def test_replaying_a_batch_changes_nothing(spark, out_dir):
    rows = _records(200, 50, seed=11)
    table = f"{out_dir}/current"
    first = spark.createDataFrame(rows[:120], PURCHASE_SCHEMA)
    second = spark.createDataFrame(rows[120:], PURCHASE_SCHEMA)
    merge_purchase_batch(spark, table, first)
    once = sorted(tuple(r) for r in merge_purchase_batch(spark, table, second).collect())
    again = sorted(tuple(r) for r in merge_purchase_batch(spark, table, second).collect())
    fresh_id = sorted(tuple(r) for r in merge_purchase_batch(spark, table, second).collect())
    assert once == again == fresh_id == sorted(_latest(rows).values())


AWKWARD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("amount", T.DecimalType(20, 2)),
    T.StructField("day", T.DateType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("share", T.DoubleType()),
    T.StructField("n", T.LongType()),
])
