"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

Each stage takes the documents that the last one kept and returns those it keeps, written
as Parquet in between, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import bpe, line_dedup, mixing, quality, queries, simhash
from tillwise.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad."""
    scored = quality.score_quality(docs, queries.quality_model(spark, sf_dir), score_col="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    return mixing.mix(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.read_ranks(bpe.vocabulary_file())).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
