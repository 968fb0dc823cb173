"""Distributed exact ranks, NTILE buckets and group medians against brute-force versions
on small rows with heavy ties, negative values and single-row groups."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.operators.ranking import group_medians, ntile, with_rank, with_ranks


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    return [(f"K{i:05d}", rnd.choice([0, 0, 0, 1, 2, 5, -3]), Decimal(rnd.randrange(-500, 50000)) / 100,
             rnd.randrange(4)) for i in range(n)]


def _brute_rank(rows, value):
    order = sorted(rows, key=lambda r: (value(r), r[0]))
    return {r[0]: i + 1 for i, r in enumerate(order)}


def test_with_ranks_matches_sorting(spark):
    rows = _rows(700, seed=5)
    df = spark.createDataFrame(rows, "k string, a int, m decimal(10,2), g int").repartition(5)
    got = with_ranks(df, "k", {"ra": -F.col("a"), "rm": F.col("m")}, count_col="n", num_partitions=7).collect()
    want_a = _brute_rank(rows, lambda r: -r[1])
    want_m = _brute_rank(rows, lambda r: r[2])
    assert len(got) == len(rows)
    for r in got:
        assert (r.ra, r.rm, r.n) == (want_a[r.k], want_m[r.k], len(rows))


def test_with_rank_matches_sorting(spark):
    rows = _rows(300, seed=9)
    df = spark.createDataFrame(rows, "k string, a int, m decimal(10,2), g int")
    got = {r.k: (r.rk, r.n) for r in with_rank(df, [F.col("a").asc(), F.col("k").asc()], "rk", "n", 4).collect()}
    want = _brute_rank(rows, lambda r: r[1])
    assert got == {k: (v, len(rows)) for k, v in want.items()}


def _brute_ntile(rank: int, n: int, buckets: int = 4) -> int:
    sizes = [n // buckets + (1 if b < n % buckets else 0) for b in range(buckets)]
    edge = 0
    for b, size in enumerate(sizes):
        edge += size
        if rank <= edge:
            return b + 1
    raise AssertionError


def test_ntile_matches_sql_buckets(spark):
    cases = [(r, n) for n in (1, 2, 3, 4, 5, 7, 8, 13) for r in range(1, n + 1)]
    df = spark.createDataFrame(cases, "r long, n long")
    got = [(row.r, row.n, row.b) for row in df.select("r", "n", ntile(F.col("r"), F.col("n")).alias("b")).collect()]
    assert all(b == _brute_ntile(r, n) for r, n, b in got)


def test_group_medians_match_statistics(spark):
    rows = _rows(400, seed=21) + [("S1", 9, Decimal("1.00"), 99)]
    df = spark.createDataFrame(rows, "k string, a int, m decimal(10,2), g int")
    got = {r.g: r.median for r in group_medians(df, "g", "m", "k").collect()}
    groups = {}
    for _, _, m, g in rows:
        groups.setdefault(g, []).append(m)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert abs(Decimal(str(got[g])) - statistics.median(values)) <= Decimal("0.000001"), g
