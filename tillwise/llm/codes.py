"""Compressing vectors to short codes: one codebook entry per part of the vector.

Codebooks are fitted by Lloyd's rounds in whole numbers, so results do not depend on how rows
are dealt out. A round keeps, with every vector, the entry of each part and their exact
distance. Where that entry did not move since, the part is compared with the entries that did;
only parts whose own entry moved are compared with all. Late rounds move few entries and cost
little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.plans.storage import remove_own
from tillwise.session import scratch_path

#: Scaled components must stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


def finite(vector: Column) -> Column:
    """True for vectors that hold numbers only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``parts``, the first of equals, and its squared distance."""
    distance = ((parts[:, None] - book) ** 2).sum(2)
    entry = distance.argmin(1)
    return entry, distance[np.arange(len(parts)), entry]


def reassign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`nearest_entries`, from the entries and distances before those in ``moved`` moved."""
    entry, distance = entry.copy(), distance.copy()
    lost = moved[entry]
    settled = np.flatnonzero(~lost)
    for candidate in np.flatnonzero(moved).tolist() if len(settled) else ():
        there = ((parts[settled] - book[candidate]) ** 2).sum(1)
        nearer = (there < distance[settled]) | ((there == distance[settled]) & (candidate < entry[settled]))
        entry[settled[nearer]], distance[settled[nearer]] = candidate, there[nearer]
    entry[lost], distance[lost] = nearest_entries(parts[lost], book)
    return entry, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def _round(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``rows`` with the entry and distance of each part. The first row of every batch also holds
    the batch's sums: per part and entry the number of parts assigned, then their components."""
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            if np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"scaled components must be below {LARGEST} in size")
            code = np.empty((len(batch), parts), np.int64) if moved is None else _matrix(batch["code"], parts)
            distance = np.empty_like(code) if moved is None else _matrix(batch["distance"], parts)
            sums = np.zeros((parts, entries, width + 1), np.int64)
            for p in range(parts):
                part = vectors[:, p]
                code[:, p], distance[:, p] = nearest_entries(part, books[p]) if moved is None else reassign(
                    part, books[p], moved[p], code[:, p], distance[:, p])
                order = np.argsort(code[:, p], kind="stable")
                used, begin = np.unique(code[order, p], return_index=True)
                sums[p, used] = np.add.reduceat(np.c_[np.ones(len(part), np.int64), part][order], begin)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"], _lists(code, pa.int32()), _lists(distance, pa.int64()),
                 pa.array([sums.ravel(), *[None] * (len(batch) - 1)], pa.list_(pa.int64()))],
                ["row", "vector", "code", "distance", "sums"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(assign, f"row {kind}, vector array<int>, code array<int>, distance array<long>, sums array<long>")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest codebook entry of each of its ``parts`` equal parts.

    Components count as floor(``scale`` * x). The codebooks start as the parts of the vectors
    with the smallest ids (of equal ids, the smaller vector) and are fitted in ``rounds``
    rounds: each assigns every part to the nearest entry, the first of equals, and replaces
    an entry by the floor of its parts' means. Parts are then assigned once more.

    Returns (``id_col``, the columns ``keep``, code, error) and the codebooks by part, entry
    and component: ``code`` has an entry per part, ``error`` is the sum of squared distances.
    Vectors that are null, hold null or non-finite components or have another length than most
    are left out. Rows without an id are coded but start no codebook unless ids run out. With
    fewer than ``entries`` vectors there are as many entries as vectors; an empty table gives
    no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    named = F.struct(*[F.col(c) for c in (id_col, *keep)])
    usable = vectors.where(finite(F.col(vector_col)))
    # One row per length of vector.
    size = usable.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not size or not size[0]["n"]:
        none = vectors.where(F.lit(False)).select(id_col, *keep, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    if size[0]["n"] % parts:
        raise ValueError(f"{size[0]['n']} components cannot be cut into {parts} equal parts")
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = usable.where(F.size(vector_col) == size[0]["n"]).select(named.alias("row"), whole.alias("vector"))

    start = rows.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([r["vector"] for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    moved = path = None
    for fitting in range(rounds, -1, -1):
        last, path = path, scratch_path(spark, "codes")
        _round(rows, books, moved).write.parquet(path)
        rows = spark.read.parquet(path)
        if last:
            remove_own(spark, last)
        if not fitting:
            break
        # One figure per part, entry and component.
        sums = np.zeros((parts, len(start), books.shape[2] + 1), np.int64)
        totals = (rows.where("sums is not null").select(F.posexplode("sums").alias("at", "x"))
                  .groupBy("at").agg(F.sum("x").alias("x")))
        for at, total in totals.collect():
            sums.flat[at] = total
        count = sums[:, :, :1]
        fitted = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
        moved, books = (fitted != books).any(2), fitted
        if not moved.any():
            break
    return rows.select("row.*", "code", F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")), books
