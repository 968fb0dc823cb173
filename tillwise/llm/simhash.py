"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half the hashes of its word shingles
have it set, so texts that share most shingles differ in few bits. Two fingerprints that
differ in at most d bits agree on at least one of d + 1 bands of bits: each band's values
are spread over cells, and every cell is searched by a Gray-order tree (see ``hamming``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.components import connected_components
from tillwise.llm.hamming import near_groups
from tillwise.operators.ranking import write_and_read

HASH_SEED = 42
#: Fingerprints of one band value that are searched together; more are split over cells.
CELL_ROWS = 8192
_STEP = 255 * 256


def _fingerprint(text: bytes | None, shingle_words: int) -> bytes:
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, _STEP):
        part = words[start:start + _STEP + shingle_words - 1]
        runs = zip(*[part[i:] for i in range(shingle_words)]) if len(part) >= shingle_words else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(run), HASH_SEED) for run in runs])
        digests += bytes(-len(digests) % (8 * 255))
        # Sums of 255 rows fit in a byte, which numpy adds many at a time.
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 255, 64)
        ones += bits.sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > shingles).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """The 64-bit SimHash of every whole text, as (``id_col``, simhash long).

    ASCII letters are lower-cased, words are split at ASCII white space and every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one shingle. A null
    or wordless text has fingerprint 0. One row per input row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("simhash", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = b"".join([_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.frombuffer(codes, ">i8").astype(np.int64))], ["id", "simhash"])

    return rows.mapInArrow(sign, schema).withColumnRenamed("id", id_col)


def _links(codes: DataFrame, bits: int) -> DataFrame:
    """Edges (u, v) that connect all codes at ``bits`` or fewer differing bits. ``codes``
    has one row per distinct ``code``, with ``rep`` naming it."""
    bands = bits + 1
    width = 64 // bands
    key_bits = min(width, 16)
    spread = codes.select("rep", "code", F.explode(F.array(*[F.struct(
        F.lit(b).alias("band"),
        F.shiftrightunsigned("code", b * width).bitwiseAND((1 << key_bits) - 1).alias("key"))
        for b in range(bands)])).alias("b")).select("rep", "code", "b.*")
    # At most (bits + 1) * 2^16 rows, whatever the input: safe to broadcast.
    sizes = spread.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"))
    total = codes.count()
    cells = max(1, min(1 << key_bits, total // CELL_ROWS))
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    placed = (spread.join(F.broadcast(sizes), ["band", "key"]).withColumn("parts", parts)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("rep", "code", "band", "key",
                      F.when(F.col("parts") == 1, F.col("key") % cells).otherwise(F.col("key") + cells).alias("cell"),
                      F.least(part, "other").alias("low"), F.greatest(part, "other").alias("high")))
    kind = codes.schema["rep"].dataType

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        group = near_groups(cell["code"].to_numpy().view(np.uint64), cell["key"].to_numpy(), bits)
        reps, moved = cell["rep"].to_numpy(), group != np.arange(len(group))
        return pd.DataFrame({"u": reps[moved], "v": reps[group[moved]]})

    return placed.groupBy("band", "cell", "low", "high").applyInPandas(
        link, T.StructType([T.StructField("u", kind), T.StructField("v", kind)]))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``bits`` or fewer differing bits.

    Returns (``id_col``, simhash, component): the component is the smallest id reachable
    over links, the document's own included. Equal texts always share a component, and so
    do all wordless ones. One row per input row; rows that share an id share whatever
    their texts link. An empty table gives no rows.
    """
    signed = write_and_read(fingerprints(docs, id_col, text_col, shingle_words)
                            .select(F.col(id_col).alias("id"), F.col("simhash").alias("code")), "simhash")
    codes = write_and_read(signed.groupBy("code").agg(F.min("id").alias("rep")), "codes")
    # Two codes of one repeated id are one node of the graph.
    links = _links(codes.where(F.col("rep").isNotNull()), bits)
    merged = connected_components(links)
    named = codes.join(merged, codes["rep"] == merged["node"], "left").select(
        "code", F.coalesce("component", "rep").alias("component"))
    return signed.join(named, "code").select(
        F.col("id").alias(id_col), F.col("code").alias("simhash"), "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id, with all
    its columns. Ids need not be unique: rows are grouped by their texts alone, and rows
    without an id come after all others."""
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    signed = fingerprints(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", shingle_words)
    codes = write_and_read(signed.groupBy(F.col("simhash").alias("code")).agg(F.min("key").alias("first")), "codes")
    merged = connected_components(_links(codes.select(F.col("code").alias("rep"), "code"), bits))
    firsts = (codes.join(merged, codes["code"] == merged["node"], "left")
              .groupBy(F.coalesce("component", "code")).agg(F.min("first").alias("_first")).select("_first"))
    packed = docs.select(F.struct("*").alias("_row"), key.alias("_key"))
    kept = packed.join(firsts, F.col("_key") == F.col("_first"), "left_semi")
    return kept.dropDuplicates(["_key"]).select("_row.*")
