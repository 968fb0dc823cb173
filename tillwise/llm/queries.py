"""Reports over a folder of tables: each applies one text operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import (bpe, codes, language, licences, line_dedup, mixing, neighbours, packing, private_data, quality,
                          simhash)

#: Weights of sources in code-point order, and the size of the mix in sizes of the corpus.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = [3, 1, 2], 1.5, 2
BASE_KINDS = ("email", "ip", "card", "phone")
#: Parts that rows of one label are dealt over when its total is joined to them.
LABEL_PARTS = 32


def _table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(key: Column) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id it is linked to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The 5 nearest vectors, by cosine, of every fiftieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~_held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def source_mix(spark, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half corpus sizes takes of each document."""
    taken = mixing.repetitions(_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    return (taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).cast("long").alias("taken"),
                         F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("_"))
            .drop("_"))


def document_licences(spark, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licences.find_licences(_table(spark, data_dir, "documents"))
    labels = lambda *c: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{x}.label") for x in c]))), ",")
    return found.select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
                        F.array_min("named.at").cast("long").alias("first_word"),
                        F.array_max("named.at").cast("long").alias("last_word"),
                        labels("named").alias("base_labels"), labels("named", "quoted").alias("labels"), "score")


def quality_model(spark, data_dir: str) -> quality.QualityModel | None:
    """The quality classifier, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").where(~_held_out(F.col("doc_id")))
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.train(docs.join(good, "doc_id", "left_semi"), docs)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Odds that each document is of good quality."""
    scored = quality.score_quality(_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def private_data_spans(spark, data_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    found = private_data.find_private_data(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    certainty = F.coalesce(F.array_max("spans.score"), F.lit(0.0))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(digest(base), 256).alias("base_sha256"),
                        digest("spans").alias("spans"), certainty.alias("certainty"))


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and decoded bytes."""
    coded = bpe.encode(_table(spark, data_dir, "documents"), bpe.read_ranks(bpe.vocabulary_file()), digests=True)
    return coded.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))


def vector_codes(spark, data_dir: str) -> DataFrame:
    """Each vector as 8 codebook entries, with its error and that of all vectors of its label."""
    coded, books = codes.compress(_table(spark, data_dir, "embeddings"), keep=("label",))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PARTS)).cast("int")
    totals = (coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1)))))
    entries = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, (part == F.col("_part")) & F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
                    "error", "label_error", F.lit(entries).alias("codebooks_sha256")))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Where the tokens of each document stand in sequences of 2048."""
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        pieces = packing.token_pieces(_table(spark, data_dir, "documents"), file.read())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
