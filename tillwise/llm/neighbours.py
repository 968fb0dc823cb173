"""Approximate nearest neighbours by multi-probe p-stable hashing.

A table hashes a unit vector to a bucket by ``HASHES`` random projections, each cut into
steps of ``STEP``. A query visits its own bucket and then the buckets beside it in order of
estimated success: the nearer a projection lies to the edge of its step, the likelier a
neighbour lies across it. What all tables find is compared exactly, by cosine in double
precision on the original vectors.

Equal vectors are searched once, as candidates and as queries, so a vector with very many
copies costs as much as any other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.ranking import write_and_read

TABLES, HASHES, STEP = 4, 4, 1.5
#: Candidates, and queries, of one bucket that are compared at once; more are split.
CELL_ROWS = 8192
#: Vectors and queries on which the number of probes is fitted.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 200


class HashTables:
    """Random projections of ``tables`` hash tables for vectors of ``size`` components."""

    def __init__(self, size: int, tables: int = TABLES, hashes: int = HASHES, step: float = STEP, seed: int = 0):
        g = np.random.default_rng(seed)
        self.lines = g.standard_normal((tables, size, hashes))
        self.shift, self.step, self.tables = g.random((tables, hashes)), step, tables
        self.moves = np.array(list(itertools.product((0, -1, 1), repeat=hashes)))

    def place(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Position of each unit vector in units of steps."""
        return unit(vectors) @ self.lines[table] / self.step + self.shift[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return self.code(np.floor(self.place(vectors, table)).astype(np.int64))

    @staticmethod
    def code(cells: np.ndarray) -> np.ndarray:
        """One integer per bucket; steps beyond 128 from the origin wrap around."""
        return ((cells & 255) << (8 * np.arange(cells.shape[-1]))).sum(-1)

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """The ``count`` likeliest buckets of each vector, its own first."""
        place = self.place(vectors, table)
        cell = np.floor(place)
        below = (place - cell)[:, None]
        cost = np.where(self.moves == -1, below ** 2, np.where(self.moves == 1, (1 - below) ** 2, 0)).sum(2)
        order = np.argsort(cost, axis=1, kind="stable")[:, :count]
        return self.code(cell.astype(np.int64)[:, None] + self.moves[order])


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by the largest component first, so that none overflows."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def fit_probes(vectors: np.ndarray, tables: HashTables, k: int, recall: float) -> int:
    """Fewest probes a table that find ``recall`` of the true neighbours within a sample.

    In all rows neighbours lie nearer than in a sample of them, and are found more easily.
    """
    queries = vectors[:SAMPLE_QUERIES]
    likeness = unit(queries) @ unit(vectors).T
    likeness[np.arange(len(queries)), np.arange(len(queries))] = -2
    near = np.argsort(-likeness, axis=1, kind="stable")[:, :min(k, len(vectors) - 1)]
    if not near.size:
        return 1
    rank = np.full(near.shape, len(tables.moves))
    for t in range(tables.tables):
        found = tables.buckets(vectors, t)[near][:, :, None] == tables.probes(queries, t, len(tables.moves))[:, None]
        rank = np.minimum(rank, np.where(found.any(2), found.argmax(2), len(tables.moves)))
    share = (rank.ravel()[:, None] < np.arange(1, len(tables.moves) + 1)).mean(0)
    return int(np.argmax(share >= recall)) + 1 if share[-1] >= recall else len(tables.moves)


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _nearest(queries: np.ndarray, rows: np.ndarray, first_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, cosine) of the ``k`` nearest rows of each query, ties to smaller ids."""
    out = []
    a, b = unit(queries), unit(rows)
    for start in range(0, len(a), 1024):
        likeness = a[start:start + 1024] @ b.T
        if len(b) > k:
            # Rounding differs between products and plain sums: keep what may tie.
            edge = np.partition(likeness, len(b) - k, axis=1)[:, len(b) - k]
            query, row = np.nonzero(likeness >= edge[:, None] - 1e-12)
        else:
            query, row = np.nonzero(likeness > -2)
        out.append((query + start, row))
    query, row = (np.concatenate(x) for x in zip(*out))
    score = np.clip((a[query] * b[row]).sum(1), -1, 1)
    order = np.lexsort((first_id[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], score[place < k]


def _valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.95, id_col: str = "vec_id",
            vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` holds.

    ``queries`` is a condition on the id, as the column ``id``. Returns (query_id, rank,
    vec_id, score), nearest first by cosine, ties to the smaller id; all others found if
    there are fewer than ``k``. The number of probes is fitted on a bounded sample so that
    ``recall`` of the true neighbours are found; every row is indexed.

    Rows without an id, and vectors that are null, zero, of another length than most or
    that hold null or non-finite components, take no part. Of rows that share an id the one
    with the smallest vector counts. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & _valid(F.col("vector"))))
    # One row per length of vector.
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return spark.createDataFrame([], result)
    size = lengths[0]["n"]
    rows = write_and_read(rows.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    # A neighbour list of k + 1 rows holds k others for each query, and needs no more than
    # the k + 1 smallest ids of equal vectors.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("vector")
                .agg(F.sort_array(F.collect_list("id")).alias("ids"))
                .withColumn("key", F.monotonically_increasing_id()))
    distinct = write_and_read(distinct, "distinct-vectors")
    asked = write_and_read(
        rows.where(queries).join(distinct.select("key", F.col("vector").alias("_vector")), F.col("vector") == F.col("_vector"))
            .select("id", "key"), "queries")

    tables = HashTables(size, seed=seed)
    sample = distinct.orderBy(F.xxhash64("key", F.lit(seed))).limit(SAMPLE_ROWS).select("vector").toPandas()
    probes = fit_probes(_stack(sample["vector"]), tables, k, recall)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                for t in range(tables.tables):
                    yield b.assign(hash_table=t, bucket=tables.buckets(_stack(b["vector"]), t))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                for t in range(tables.tables):
                    found = tables.probes(_stack(b["vector"]), t, probes)
                    yield b.loc[b.index.repeat(found.shape[1])].assign(hash_table=t, bucket=found.ravel())

    bucket = "hash_table int, bucket long"
    placed = distinct.select("key", F.col("ids")[0].alias("first_id"), "vector").mapInPandas(
        index, f"key long, first_id long, vector array<double>, {bucket}")
    visits = distinct.join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector").mapInPandas(
        probe, f"key long, vector array<double>, {bucket}")
    at, parts = ["hash_table", "bucket"], lambda n: F.ceil(F.col(n) / CELL_ROWS).cast("int")
    sizes = (placed.groupBy(*at).agg(F.count(F.lit(1)).alias("n"))
             .join(visits.groupBy(*at).agg(F.count(F.lit(1)).alias("m")), at)
             .select(*at, parts("n").alias("row_parts"), parts("m").alias("query_parts")))
    part = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = [*at, "row_part", "query_part"]
    placed = placed.join(sizes, at).withColumn("row_part", part("row_parts")).withColumn("query_part", every("query_parts"))
    visits = visits.join(sizes, at).withColumn("query_part", part("query_parts")).withColumn("row_part", every("row_parts"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query": [], "key": [], "score": []})
        query, row, score = _nearest(_stack(asking["vector"]), _stack(held["vector"]), held["first_id"].to_numpy(), k + 1)
        return pd.DataFrame({"query": asking["key"].to_numpy()[query], "key": held["key"].to_numpy()[row], "score": score})

    found = (visits.select(*cell, "key", "vector").groupBy(*cell)
             .cogroup(placed.select(*cell, "key", "first_id", "vector").groupBy(*cell))
             .applyInPandas(compare, "query long, key long, score double")
             .groupBy("query", "key").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    lists = (found.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("id"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(lists, "query")
            .select("query_id", F.posexplode(others).alias("at", "row"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("row.id").alias("vec_id"),
                    F.col("row.score").alias("score")))
