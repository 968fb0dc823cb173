"""Language of every document by a bidirectional gated recurrent network over bytes.

A text is read in windows: its runs of letters, lower-cased, in pieces of at most
``gru.WINDOW`` bytes. The network labels every byte of every window, and a document's
probabilities pool the labels of all its positions. Equal windows get equal labels, so each
distinct one is computed once by a Python worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.gru import WINDOW, ByteGru

UNKNOWN = "und"
_letters = regex.compile(r"\p{L}+").findall
#: Windows labelled at once.
BLOCK = 4096
#: Distinct windows a Python worker remembers; beyond them it starts afresh.
KNOWN_WINDOWS = 600_000


@lru_cache(maxsize=1)
def _memory(model: str) -> dict:
    """What a Python worker knows of a model's labels; its tasks share it."""
    return {"number": {}, "labels": np.zeros((0, 0), np.float32)}


def _windows(text: str | None) -> list[bytes]:
    runs = [w.encode() for w in _letters((text or "").lower())]
    if all(len(w) <= WINDOW for w in runs):
        return runs
    return [w[i:i + WINDOW] for w in runs for i in range(0, len(w), WINDOW)]


class LanguageModel:
    """The trained network with the languages it knows."""

    def __init__(self, languages: list[str], network: ByteGru):
        self.languages, self.network = languages, network
        self.key = hashlib.sha256(b"".join([v.tobytes() for v in network.p.values()])).hexdigest()

    def _label(self, windows: list[bytes]) -> np.ndarray:
        """Mean log-probability of each language over the positions of each window."""
        out = np.zeros((len(windows), len(self.languages)), np.float32)
        lengths = np.array([len(w) for w in windows])
        for length in np.unique(lengths):
            members = np.flatnonzero(lengths == length)
            for some in np.array_split(members, -(-len(members) // BLOCK)):
                data = np.frombuffer(b"".join([windows[i] for i in some]), np.uint8).reshape(len(some), -1)
                out[some] = self.network.log_odds(data).mean(1)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; ``und`` and 0 without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        memory = _memory(self.key)
        if not memory["number"] or len(memory["number"]) > KNOWN_WINDOWS:
            memory |= {"number": {}, "labels": np.zeros((0, len(self.languages)), np.float32)}
        number = memory["number"]
        found = [np.array([number.setdefault(w, len(number)) for w in _windows(t)], np.int64) for t in texts]
        new = list(islice(number, len(memory["labels"]), None))
        labels = memory["labels"] = np.concatenate([memory["labels"], self._label(new)])
        names, scores = [], np.zeros(len(texts))
        for i, at in enumerate(found):
            if not len(at):
                names.append(UNKNOWN)
                continue
            total = labels[at].sum(0, dtype=np.float64)
            best = int(total.argmax())
            scores[i] = 1 / np.exp(total - total[best]).sum()
            names.append(self.languages[best])
        return names, scores


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
          docs_per_language: int = 400, windows_per_doc: int = 150, steps: int = 500, seed: int = 0) -> LanguageModel:
    """Fit the network on a bounded sample of the labelled rows.

    About ``docs_per_language`` documents of each language are drawn by a hash of
    ``key_col``, and of each at most ``windows_per_doc`` windows spread evenly over its
    whole text. Rows without text or label teach nothing; without any, every prediction is
    ``und``. One label only is always predicted.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(key_col, F.lit(seed)).alias("draw"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    # One row per language, the model's label set.
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], ByteGru(0, seed=seed))
    odds = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    sample = rows.where(F.pmod("draw", F.lit(1_000_003)) / 1_000_003.0 < F.try_element_at(odds, F.col("label")))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for label, text in zip(docs["label"], docs["text"]):
                found = _windows(text)
                at = np.unique(np.linspace(0, len(found) - 1, min(len(found), windows_per_doc)).astype(int))
                if len(at):
                    yield pd.DataFrame({"label": label, "window": [found[i] for i in at]})

    drawn = sample.select("label", "text").mapInPandas(spread, "label string, window binary").toPandas()
    drawn = drawn.sort_values(["label", "window"], kind="stable")
    network = ByteGru(len(languages), seed=seed)
    network.fit([bytes(w) for w in drawn["window"]], np.searchsorted(languages, drawn["label"]), steps=steps, seed=seed)
    return LanguageModel(languages, network)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, lang_pred, score) for every whole text, one row per input row.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is null or has
    no letters; ``score`` is the pooled probability of that language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return rows.mapInArrow(label, T.StructType(
        [rows.schema["id"], T.StructField("lang_pred", T.StringType()),
         T.StructField("score", T.DoubleType())])).withColumnRenamed("id", id_col)
