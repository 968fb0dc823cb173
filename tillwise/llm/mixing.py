"""Mix sources to target weights by capped water-filling.

The mix is to hold a given number of words. Each source gets a share by its weight, but no
more than ``max_repeats`` times its own size; what a full source cannot take is reshared
among the others by weight. The result has a closed form: with sources ordered by how soon
they fill up, every source that is not full stands at one common level of words per weight.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Documents whose repetitions are decided together.
GROUP_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """Words to take of each source: (source, source_size, source_rows, target).

    ``sizes`` has (source, size) per document. Sources in code-point order, null last,
    weigh ``weights`` in turn. If all sources are full, the mix holds what they give. The
    windows below run over one row per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = totals.withColumn("weight", F.get(cycle, place % len(weights))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, every = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = ((F.sum("source_size").over(every) * F.lit(float(share)) - before("cap"))
             / (F.sum("weight").over(every) - before("weight")))
    # Counting a source as full that is not lowers the level: the highest one holds.
    filled = full.withColumn("level", F.greatest(level, F.lit(0.0))).withColumn(
        "level", F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))).over(every))
    return filled.select("source", "source_size", "source_rows", F.least(
        "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def _repeat(docs: pd.DataFrame, max_repeats: float) -> pd.DataFrame:
    """Whole repetitions of each document, so that their words follow the wanted rate.

    Each document gets the whole part of what is due and, with the odds of the fraction,
    one more; what that leaves over or short is carried on to the next smaller document.
    """
    docs = docs.sort_values(["words", "draw", "size"], ascending=[False, True, True])
    due, copies = 0.0, []
    for words, rate, draw in zip(docs["words"], docs["rate"], docs["draw"]):
        due += rate * words
        n = min(int(max_repeats), int(max(0.0, due / words if words else rate) + draw))
        due -= n * words
        copies.append(n)
    return docs.assign(copies=copies)[["id", "source", "size", "source_size", "target", "copies", "rows"]]


def repetitions(docs: DataFrame, weights: list[float], share: float = 1.5, max_repeats: int = 2, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: (id, source, size, source_size, target, copies, rows).

    ``rows`` input rows that agree in id, source and size share one decision and one output
    row. Draws depend on ``seed`` and the id alone, so reruns agree. A source's documents
    are dealt by hash into groups of about ``GROUP_ROWS``, each of which meets the rate by
    itself. Null texts have size 0; an empty table gives no rows.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sizes = sizes.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")),
                             weights, share, max_repeats).withColumnRenamed("source", "_source")
    draw = F.xxhash64("id", "size", F.lit(seed))
    rated = (sizes.join(targets, sizes["source"].eqNullSafe(targets["_source"]))
             .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
             .withColumn("words", F.col("size") * F.col("rows"))
             .withColumn("draw", F.pmod(draw, F.lit(1_000_003)) / F.lit(1_000_003.0))
             .withColumn("part", F.pmod(F.xxhash64(draw), F.ceil(F.col("source_rows") / GROUP_ROWS))))
    kinds = {f.name: f.dataType.simpleString() for f in rated.schema}
    fields = ["id", "source", "size", "source_size", "target"]
    return (rated.groupBy("source", "part")
            .applyInPandas(lambda g: _repeat(g, max_repeats),
                           ", ".join(f"{c} {kinds[c]}" for c in fields) + ", copies int, rows long"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, max_repeats: int = 2, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` with all its columns, as often as it is taken."""
    taken = repetitions(docs, weights, share, max_repeats, seed, id_col, text_col, source_col).select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies")
    packed = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_key"),
                         F.col(source_col).alias("_from"), word_count(F.col(text_col)).alias("_words"))
    return (packed.join(taken.where("copies > 0"), F.col("_key").eqNullSafe(F.col("_id"))
                        & F.col("_from").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size")))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*"))
