"""Runs of words that repeat with a period, as in lists, boilerplate and degenerate text.

Periods are searched by octaves: those from 2^k to 2^(k+1) - 1 together. For each octave a
document is spread over overlapping tiles, and a tile sets a boundary every 2^k words. A run
is at least four periods long, so at some boundary inside it the next 2^(k+1) words recur one
period later, and at no smaller distance. From such a boundary, values of the two Z-functions
(how far the text agrees with itself one period on, forwards and backwards) give the part of
the run that the tile sees. These fragments are shuffled by document and period and stitched:
two that share a period's length or more are one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import write_and_read

#: Shortest run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Boundaries of one tile.
TILE = 256
#: Bytes of text whose words are held at once; a longer text is held alone.
CHUNK_BYTES = 1_000_000
_FRAGMENT = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _agreement(words: np.ndarray, first: np.ndarray, lag: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """How many of the places ``first + reach`` in a row hold the same word one ``lag`` later."""
    at = first[:, None] + reach
    same = words[at] == words[at + lag[:, None]]
    return np.where(same.all(1), len(reach), same.argmin(1))


def _octave(words: np.ndarray, code: np.ndarray, step: int, tile_size: int) -> np.ndarray:
    """(start, end, period) of the fragments with periods from ``step`` to ``2 * step - 1``.
    ``code`` hashes the next ``2 * step`` words from each place."""
    rows = code[:len(code) // step * step].reshape(-1, step)
    here, later, own = rows[:-1], rows[1:], rows[:-1, :1]
    recurs = later == own
    boundary = np.flatnonzero(recurs.any(1) & ~(here[:, 1:] == own).any(1))
    lag = step + recurs[boundary].argmax(1)
    # Neighbouring boundaries of one tile that see the same period see one run.
    opens = np.ones(len(boundary), bool)
    opens[1:] = (np.diff(boundary) != 1) | (np.diff(lag) != 0) | (np.diff(boundary // tile_size) != 0)
    first = np.flatnonzero(opens)
    last = np.r_[first[1:], len(boundary)][:len(first)] - 1
    lag, ahead = lag[first], np.arange(step)
    start, end = boundary[first] * step, boundary[last] * step + 2 * step
    return np.c_[start - _agreement(words, start - 1, lag, -ahead), end + lag + _agreement(words, end, lag, ahead), lag]


def find_fragments(docs: list[np.ndarray], tile_size: int = TILE) -> list[list[dict]]:
    """Fragments of the runs of each document, whose words are given as numbers."""
    found: list[list[dict]] = [[] for _ in docs]
    # Octaves end at a quarter of a document's length, so those with as many go together.
    octaves = np.array([(len(d) // LEAST_PERIODS).bit_length() if len(d) >= LEAST_WORDS else 0 for d in docs])
    for count in set(octaves.tolist()) - {0}:
        members = np.flatnonzero(octaves == count).tolist()
        size = np.array([len(docs[i]) + 1 for i in members])
        starts = np.cumsum(size) - size
        # Words that occur nowhere else end each document and fill up the last tile.
        words = -1 - np.arange(int(size.sum()) + (8 << count))
        for i, at in zip(members, starts.tolist()):
            words[at:at + len(docs[i])] = docs[i]
        code = words.astype(np.uint64)
        for k in range(count):
            # Each pass hashes twice as many words from every place.
            code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            code = (code[:-1 << k] ^ (code[:-1 << k] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + code[1 << k:]
            for start, end, period in _octave(words, code, 1 << k, tile_size).tolist():
                doc = int(np.searchsorted(starts, start, "right")) - 1
                base = int(starts[doc])
                found[members[doc]].append({"period": period, "start": start - base, "end": end - base})
    return found


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of a few texts at a time."""
    chunk, held = [], 0
    for value in texts:
        text = value.as_py() or b""
        chunk.append(text.split())
        held += len(text)
        if held > CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
    yield chunk


def collapse(words: list[bytes], runs: list[dict]) -> bytes:
    """The words, joined by one space, without those that repeat a run's first period."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False,
              tile_size: int = TILE) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to its first period.

    Returns (``id_col``, n_words, runs, collapsed). ``runs`` lists (start, length, period) in
    words, by start, then period: stretches that repeat with that smallest period at least
    four times over, six words or more, and that no neighbouring word extends. ``collapsed``
    joins the words left by single spaces; with ``digests`` it is their SHA-256 in lowercase
    hex instead, and only texts that repeat themselves are stored on the way.

    Words are split at ASCII white space and compared exactly. A null or wordless text has no
    words and no runs. One row per input row, also where ids are null or repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    finish = (lambda text: hashlib.sha256(text).hexdigest()) if digests else (lambda text: text.decode())

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in _chunks(batch.column(1)):
                numbers = _Numbers()
                fragments = find_fragments(
                    [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in chunk], tile_size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(chunk)),
                    pa.array([len(words) for words in chunk], pa.int64()),
                    pa.array(fragments, pa.list_(_FRAGMENT)),
                    pa.array([b" ".join(words).decode() if f else None for words, f in zip(chunk, fragments)], pa.string()),
                    pa.array([None if f else finish(b" ".join(words)) for words, f in zip(chunk, fragments)], pa.string()),
                ], ["id", "n_words", "fragments", "repeating", "collapsed"])
                done += len(chunk)

    fragment = "array<struct<period: long, start: long, end: long>>"
    id_type = rows.schema["id"].dataType.simpleString()
    tiled = rows.mapInArrow(solve, f"id {id_type}, n_words long, fragments {fragment}, repeating string, collapsed string")
    tiled = write_and_read(tiled.withColumn("row", F.monotonically_increasing_id()), "tiles")

    alike = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(alike.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("end") - F.col("start")
    runs = (tiled.select("row", F.inline("fragments"))
            .withColumn("opens", F.when(F.col("start") + F.col("period") <= reached, 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(alike))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
            # A text has fewer runs than words.
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", length.alias("length"), "period"))).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [finish(collapse(text.as_py().encode().split(), runs.as_py())) for text, runs in zip(batch["repeating"], batch["runs"])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], batch["runs"], pa.array(texts, pa.string())],
                                             ["id", "n_words", "runs", "collapsed"])

    run = "array<struct<start: long, length: long, period: long>>"
    none = F.array().cast(run)
    # Only texts with a fragment, about to be cut, are shuffled.
    whole = tiled.where("repeating is null").select("id", "n_words", none.alias("runs"), "collapsed")
    repeating = (tiled.where("repeating is not null").join(runs, "row", "left")
                 .select("id", "n_words", F.coalesce("runs", none).alias("runs"), "repeating")
                 .mapInArrow(cut, f"id {id_type}, n_words long, runs {run}, collapsed string"))
    return whole.unionByName(repeating).withColumnRenamed("id", id_col)
