"""Remove passages that an earlier document, or an earlier place, already holds.

A word goes if it lies in a run of ``min_words`` words that stands earlier, wherever in
its lines the run begins or ends. Winnowing finds these runs: in every window of
``min_words`` words the smallest hash of a short phrase is its anchor, and equal windows
have equal anchors. Neighbouring windows with the same anchor form a block. Of equal
blocks the first in (id, position) order stays and the later ones are deleted whole. Only
where different blocks share an anchor, as at both ends of a repeated passage, are their
windows compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.ranking import write_and_read
from tillwise.plans.storage import remove_own
from tillwise.session import scratch_path

MIN_WORDS = 50
#: Words of the phrases that serve as anchors.
PHRASE = 16
#: Bytes of text that are hashed at once.
PORTION = 1 << 20
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_WORD = re.compile(r"[^ \t\n\r\v\f]+")
_FACTOR = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2 ** 64."""
    def powers(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return powers(_FACTOR), powers(pow(_FACTOR, -1, 1 << 64))


def _hash(values: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``values[first:after]``, equal wherever they stand."""
    up, down = _powers(max(21, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    x = (total[after] - total[first]) * down[first]
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x ^= x >> np.uint64(31)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry at the end)."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins = np.cumsum([0, *[len(x) + 1 for x in texts]])
    return _hash(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2]), np.searchsorted(edges[::2], begins)


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def blocks(words: np.ndarray, begins: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first and last window, anchor and hash of each block; a window is named by its
    first word, counted within its text."""
    phrase = min(PHRASE, min_words)
    if len(words) < min_words:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(words) - phrase + 1)
    phrases = _hash(words, at, at + phrase)
    # Of equal hashes in a window the first counts, so equal windows never share a block.
    least = _smallest((phrases & ~_LOW) | at.astype(np.uint64), min_words - phrase + 1) & _LOW
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    window = np.flatnonzero(text[:len(least)] == text[min_words - 1:])
    least = least[window].astype(np.int64)
    new = np.flatnonzero(np.diff(least, prepend=-1))
    first, last = window[new], window[np.r_[new[1:], len(window)][:len(new)] - 1]
    text = text[first]
    return text, first - begins[text], last - begins[text], phrases[least[new]], _hash(words, first, last + min_words)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // PORTION)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _rows(batch: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each entry of ``text``, with the key of that text."""
    key = [batch.column(i).take(pa.array(text)) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([*key, *map(pa.array, columns.values())], ["id", "text_hash", *columns])


def _blocks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in _portions(batches):
        text, first, last, anchor, run = blocks(*_words(batch.column(2).to_pylist()), min_words)
        yield _rows(batch, text, first=first.astype(np.int32), last=last.astype(np.int32),
                    anchor=anchor.view(np.int64), run=run.view(np.int64))


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Every window of the listed blocks as a block of its own."""
    for batch in _portions(batches):
        words, begins = _words(batch.column(2).to_pylist())
        listed = batch.column(3).flatten()
        first, last, anchor = (listed.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        sizes = last.astype(np.int64) - first + 1
        text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(3)).to_numpy(zero_copy_only=False))
        text = np.repeat(text, sizes)
        window = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = window + begins[text]
        yield _rows(batch, text, first=window.astype(np.int32), last=window.astype(np.int32),
                    anchor=np.repeat(anchor, sizes), run=_hash(words, at, at + min_words).view(np.int64))


def without(text: str, runs: list[tuple[int, int]], min_words: int) -> str:
    """``text`` without the words of ``runs``, pairs of a first and a last window.

    Of the two gaps around a deleted run one stays: the one with a line break, if only one has.
    """
    cuts: list[list[int]] = []
    for first, last in sorted(runs):
        if cuts and first <= cuts[-1][1]:
            cuts[-1][1] = max(cuts[-1][1], last + min_words)
        else:
            cuts.append([first, last + min_words])
    words = [x.span() for x in _WORD.finditer(text)]
    if cuts == [[0, len(words)]]:
        return ""
    kept, done = [], 0
    for first, after in cuts:
        begin, end = words[first][0], words[after - 1][1]
        left = words[first - 1][1] if first else 0
        right = words[after][0] if after < len(words) else len(text)
        if after == len(words) or first and "\n" in text[end:right] and "\n" not in text[left:begin]:
            kept.append(text[done:left])
            done = end
        else:
            kept.append(text[done:begin])
            done = right
    return "".join([*kept, text[done:]])


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Words to delete, as (id, text_hash, runs array<struct<first, last>>).

    A run stands for the windows of ``min_words`` words that begin at its first to its last
    word, counted from 0. Each of them stands earlier too, by id (null first), hash of the
    whole text and position. Words are separated by ASCII white space.
    """
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
    found = T.StructType([rows.schema["id"], T.StructField("text_hash", T.LongType()),
                          T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
                          T.StructField("anchor", T.LongType()), T.StructField("run", T.LongType())])
    place = F.struct("id", "text_hash", "first", "last")

    def origins(places: DataFrame) -> DataFrame:
        return places.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("origin"))

    def later(places: DataFrame) -> DataFrame:
        repeated = origins(places).where("n > 1").drop("n")
        return places.join(repeated, ["anchor", "run"]).where(place > F.col("origin")).select("id", "text_hash", "first", "last")

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "blocks")
    rows.mapInArrow(lambda b: _blocks(b, min_words), found).write.parquet(path)
    every = spark.read.parquet(path)
    shared = every.groupBy("anchor").count().where("count > 1").select("anchor")
    same = write_and_read(every.join(shared, "anchor"), "shared-blocks")
    remove_own(spark, path)
    # Later copies of a block go whole, so its first place speaks for all of them.
    distinct = origins(same)
    several = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    listed = (distinct.join(several, "anchor").groupBy(F.col("origin.id").alias("_id"), F.col("origin.text_hash").alias("_hash"))
              .agg(F.collect_list(F.struct("origin.first", "origin.last", "anchor")).alias("listed")))
    compared = (rows.join(listed, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
                .select("id", "text_hash", "text", "listed"))
    windows = write_and_read(compared.mapInArrow(lambda b: _windows(b, min_words), found), "windows")
    return (later(same).union(later(windows)).groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with later repeated passages deleted from its text.

    Exactly the repeated words go, also from within a line. All rows and columns stay; a
    text that is nothing but repeats becomes empty, a null text stays null. Passages that
    repeat inside one text count too. Rows that share both id and text are treated alike,
    so a repeated row loses no more than its twin. A column named ``n_chars`` is set to the
    new length.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "runs")
    packed = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_key"),
                         F.xxhash64(text_col).alias("_text_hash"))
    joined = packed.join(runs, F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    text = F.col("_row").getField(text_col)

    @F.udf(T.StringType(), useArrow=True)
    def shortened(text, runs):
        return None if runs is None else without(text, [(x["first"], x["last"]) for x in runs], min_words)

    cleaned = joined.withColumn("_new", shortened(F.when(F.col("runs").isNotNull(), text), "runs"))
    new = F.when(F.col("runs").isNotNull(), F.col("_new")).otherwise(text)
    columns = [new.alias(c) if c == text_col else
               F.when(F.col("runs").isNotNull(), F.length("_new")).otherwise(F.col("_row").getField(c))
               .cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else
               F.col("_row").getField(c).alias(c) for c in docs.columns]
    return cleaned.select(*columns)
