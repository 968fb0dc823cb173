"""Quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the unlabelled texts are a mix of good and bad ones, so their
loss as bad texts, less the share that good texts cause in it, is an unbiased estimate of
the loss on bad texts. Training minimises that risk and never lets the estimate go below
zero. The share of good texts (the class prior) is estimated from the data.

A text is described by how often characters of each class follow each other and how often
words repeat, over its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Class of each byte: letters, digits, white space, common punctuation and each other
#: printable character by itself; bytes beyond ASCII are letters of other scripts.
_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
           b".,;:'\"-()?", b"!", b"|", b"<>/=", b"#$%&*+@[]\\^_`{}~", bytes(range(128, 256))]
_CLASS = np.full(256, len(_GROUPS), np.int64)
for _i, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _i
_N = len(_GROUPS) + 1
FEATURES = _N * _N + 3


def features(text: str | None) -> np.ndarray:
    """Shares of class pairs, of words like the last one, of distinct words in stretches
    of 64, and of repeated lines."""
    data = (text or "").encode("utf-8", "replace")
    out = np.zeros(FEATURES, np.float32)
    if not data:
        return out
    kinds = _CLASS[np.frombuffer(b" " + data, np.uint8)]
    out[:_N * _N] = np.sqrt(np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) / len(data))
    words, lines = data.split(), data.split(b"\n")
    if words:
        out[-3] = sum(map(bytes.__eq__, words[1:], words)) / len(words)
        out[-2] = sum([len(set(words[i:i + 64])) for i in range(0, len(words), 64)]) / len(words)
    out[-1] = 1 - len(set(lines)) / len(lines)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class QualityModel:
    """One hidden layer over standardised features; plain arrays, so it can be pickled."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int = 16, seed: int = 0):
        g = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.p = [g.standard_normal((len(mean), hidden)) / np.sqrt(len(mean)), np.zeros(hidden),
                  g.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ self.p[0] + self.p[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._hidden(x) @ self.p[2] + self.p[3])

    def fit(self, good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, rows: int = 512,
            rate: float = 0.005, decay: float = 1e-3, seed: int = 0) -> "QualityModel":
        """Minimise the non-negative risk with sigmoid loss by Adam on random batches."""
        g = np.random.default_rng(seed)
        first, second = ([np.zeros_like(v) for v in self.p] for _ in range(2))
        for step in range(1, steps + 1):
            x = np.concatenate([good[g.integers(len(good), size=rows)], mixed[g.integers(len(mixed), size=rows)]])
            hidden = self._hidden(x)
            odds = _sigmoid(hidden @ self.p[2] + self.p[3])
            slope = odds * (1 - odds) / rows
            of_good, of_mixed = slope[:rows], slope[rows:]
            # Loss of a text taken for bad is its score, for good one less its score.
            bad_risk = odds[rows:].mean() - prior * odds[:rows].mean()
            if bad_risk >= 0:
                d = np.r_[-2 * prior * of_good, of_mixed]
            else:  # below zero the estimate is overfitted: step back up
                d = np.r_[prior * of_good, -of_mixed]
            back = np.outer(d, self.p[2]) * (1 - hidden ** 2)
            scaled = np.clip((x - self.mean) / self.scale, -8, 8)
            grads = [scaled.T @ back + decay * self.p[0] / rows, back.sum(0), hidden.T @ d, np.array([d.sum()])]
            pace = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for i, grad in enumerate(grads):
                first[i] += 0.1 * (grad - first[i])
                second[i] += 0.001 * (grad * grad - second[i])
                self.p[i] = self.p[i] - pace * first[i] / (np.sqrt(second[i]) + 1e-9)
        return self


def estimate_prior(good: np.ndarray, mixed: np.ndarray, seed: int = 0) -> float:
    """Share of good texts among the mixed ones.

    A classifier that tells good from mixed texts ranks good ones high. Above any threshold
    the mixed texts hold at least the share of good texts there times the prior, so the
    smallest ratio of both shares, with room for chance, bounds it.
    """
    half_good, half_mixed = len(good) // 2, len(mixed) // 2
    every = np.concatenate([good, mixed])
    model = QualityModel(every.mean(0), every.std(0) + 1e-3, seed=seed)
    # With a prior of one half and no correction both sides weigh alike.
    model.fit(good[:half_good], mixed[:half_mixed], 0.5, steps=600, seed=seed)
    a, b = np.sort(model.score(good[half_good:])), np.sort(model.score(mixed[half_mixed:]))
    at = np.unique(np.quantile(a, np.linspace(0, 0.9, 91)))
    above = lambda x: 1 - np.searchsorted(x, at) / len(x)
    room = np.sqrt(np.log(20) / 2 / len(a)) + np.sqrt(np.log(20) / 2 / len(b))
    best = np.argmin((above(b) + room) / above(a))
    return float(np.clip(above(b)[best] / above(a)[best], 0.05, 0.98))


def train(good: DataFrame, mixed: DataFrame, text_col: str = "text", key_col: str = "doc_id",
          sample_rows: int = 8000, prior: float | None = None, seed: int = 0) -> QualityModel | None:
    """Learn from texts known to be good and from unlabelled ones.

    At most about ``sample_rows`` of each, drawn by a hash of ``key_col``, are described on
    the executors, whole; only their features reach the driver. ``prior`` is the share of
    good texts among ``mixed``, estimated if not given. Without rows on either side there is
    no model.
    """
    def drawn(rows: DataFrame) -> np.ndarray:
        rows = rows.where(F.col(text_col).isNotNull())
        share = min(1.0, sample_rows / max(1, rows.count()))
        draw = F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0

        def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield pd.DataFrame({"key": b["key"], "x": [features(t).tobytes() for t in b["text"]]})
        found = (rows.where(draw < share).select(F.xxhash64(key_col).alias("key"), F.col(text_col).alias("text"))
                 .mapInPandas(describe, "key long, x binary").toPandas().sort_values(["key", "x"]))
        return np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, FEATURES)

    x_good, x_mixed = drawn(good), drawn(mixed)
    if len(x_good) < 2 or len(x_mixed) < 2:
        return None
    # The sample came in the order of a hash, so either half is a fair draw.
    prior = estimate_prior(x_good, x_mixed, seed) if prior is None else prior
    return QualityModel(x_mixed.mean(0), x_mixed.std(0) + 1e-3, seed=seed).fit(x_good, x_mixed, prior, seed=seed)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add the odds, 0 to 1, that each whole text is good; 0.5 for all without a model.

    Null and empty texts hold nothing to keep: they score 0. All rows and columns stay.
    """
    rows = docs.drop(score_col).select(F.struct("*").alias("row"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            x = np.array([features(t) for t in texts]).reshape(-1, FEATURES)
            odds = model.score(x) if model is not None else np.full(len(x), 0.5)
            odds = np.where([bool(t and t.strip()) for t in texts], odds, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(odds, pa.float64())], ["row", "score"])

    return (rows.mapInArrow(score, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
            .select("row.*", F.col("score").alias(score_col)))
