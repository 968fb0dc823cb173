"""Byte-level BPE encoding and decoding by a table of merge ranks.

A piece of text starts as single bytes. The neighbours whose joined bytes have the lowest
rank, leftmost first, become one token until no neighbours have a rank. A segment tree over
the byte positions holds the smallest rank below each node, so the next merge is read at
the root and a merge changes only the paths above the tokens beside it. The distinct pieces
of a batch are merged together, one tree per row of an array.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\p{White_Space}"
NONE = np.int64(1) << 62
#: Array cells of the trees merged at once.
TREE_CELLS = 1 << 18
#: Distinct pieces a Python worker remembers; beyond them it starts afresh.
KNOWN_PIECES = 600_000


def read_ranks(path: str) -> bytes:
    """The rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Tokens by id, ids by token, and the ids that two neighbours join to."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in
                    (line.split() for line in ranks.splitlines() if line)}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.size = max(self.tokens) + 1
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each joined pair, which is its rank too, or NONE."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == key), self.joined[at], NONE)


def _merge(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge each row of ``ids`` (-1 pads the end) as far as it goes; merged places get -1."""
    rows, length = ids.shape
    leaves = 1 << max(0, int(length - 1).bit_length())
    after = np.tile(np.arange(1, length + 1), (rows, 1))
    before = np.tile(np.arange(-1, length - 1), (rows, 1))
    ids = np.c_[ids, np.full(rows, -1)]
    tree = np.full((rows, 2 * leaves), NONE)
    # A node holds rank * leaves + position: the smallest is the leftmost lowest rank.
    place = np.arange(length - 1)
    rank = vocabulary.join(ids[:, :length - 1].ravel(), ids[:, 1:length].ravel()).reshape(rows, length - 1)
    tree[:, leaves:leaves + length - 1] = np.where(rank == NONE, NONE, rank * leaves + place)
    for node in range(leaves - 1, 0, -1) if leaves <= 64 else ():
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    if leaves > 64:
        width = leaves // 2
        while width:
            tree[:, width:2 * width] = tree[:, 2 * width:4 * width].reshape(rows, width, 2).min(2)
            width //= 2

    def update(row: np.ndarray, at: np.ndarray) -> None:
        right = after[row, at]
        rank = vocabulary.join(ids[row, at], ids[row, right])
        node = at + leaves
        tree[row, node] = np.where(rank == NONE, NONE, rank * leaves + at)
        while node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    live = np.flatnonzero(tree[:, 1] < NONE)
    while len(live):
        best = tree[live, 1]
        at = best % leaves
        gone = after[live, at]
        ids[live, at] = best // leaves
        ids[live, gone] = -1
        follower = after[live, gone]
        after[live, at] = follower
        inside = follower < length
        before[live[inside], follower[inside]] = at[inside]
        update(live, gone)
        update(live, at)
        left = before[live, at]
        some = left >= 0
        if some.any():
            update(live[some], left[some])
        live = live[tree[live, 1] < NONE]
    return ids[:, :length]


def _merge_long(piece: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Merge one long piece; its tree is kept in plain lists, which single steps read faster."""
    start = vocabulary.bytes[np.frombuffer(piece, np.uint8)]
    length, none = len(start), int(NONE)
    leaves = 1 << (length - 1).bit_length()
    rank = vocabulary.join(start[:-1], start[1:])
    base = np.full(leaves, NONE)
    base[:length - 1] = np.where(rank == NONE, NONE, rank * leaves + np.arange(length - 1))
    levels = [base]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(1))
    tree = [none] + np.concatenate(levels[::-1]).tolist()
    tokens = [vocabulary.tokens[i] for i in start.tolist()]
    after, before, known = list(range(1, length + 1)), list(range(-1, length - 1)), vocabulary.ids

    def update(at: int) -> None:
        right = after[at]
        rank = known.get(tokens[at] + tokens[right]) if tokens[at] is not None and right < length else None
        node = at + leaves
        tree[node] = none if rank is None else rank * leaves + at
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < none:
        at = tree[1] % leaves
        gone = after[at]
        tokens[at], tokens[gone] = tokens[at] + tokens[gone], None
        after[at] = follower = after[gone]
        if follower < length:
            before[follower] = at
        update(gone)
        update(at)
        if before[at] >= 0:
            update(before[at])
    return np.array([known[t] for t in tokens if t is not None], np.int64)


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each piece, as little-endian unsigned 32-bit integers."""
    out: list[bytes] = [b""] * len(pieces)
    by_length: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        whole = vocabulary.ids.get(piece)
        if whole is not None:
            out[i] = whole.to_bytes(4, "little")
        elif len(piece) > 64:
            out[i] = _merge_long(piece, vocabulary).astype("<u4").tobytes()
        elif piece:
            by_length.setdefault(len(piece), []).append(i)
    for length, members in by_length.items():
        step = max(1, TREE_CELLS // (4 * length))
        for start in range(0, len(members), step):
            part = members[start:start + step]
            data = np.frombuffer(b"".join([pieces[i] for i in part]), np.uint8)
            ids = _merge(vocabulary.bytes[data].reshape(len(part), length), vocabulary)
            kept = ids >= 0
            flat, ends = ids[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(1))
            for i, a, b in zip(part, np.r_[0, ends[:-1]].tolist(), ends.tolist()):
                out[i] = flat[a:b]
    return out


def _splitter(pattern: str) -> Callable[[str], list[str]]:
    return regex.compile(pattern.replace(r"[^\s", rf"[^{_SPACE}").replace(r"\s", _SPACE)
                         .replace(r"\S", rf"\P{{White_Space}}")).findall


class Encoder:
    """Encodes texts piece by piece; each distinct piece is merged once."""

    def __init__(self, ranks: bytes, pattern: str):
        self.vocabulary, self.split = Vocabulary(ranks), _splitter(pattern)
        self.number: dict[str, int] = {}
        self.pieces: list[bytes] = []

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.number) > KNOWN_PIECES:
            self.number, self.pieces = {}, []
        number = self.number
        found = [np.array([number.setdefault(p, len(number)) for p in self.split(text)], np.int32) for text in texts]
        new = list(islice(number, len(self.pieces), None))
        self.pieces += encode_pieces([p.encode() for p in new], self.vocabulary)
        return (b"".join([self.pieces[i] for i in at.tolist()]) for at in found)

    def decode(self, ids: bytes) -> bytes:
        tokens = self.vocabulary.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    """A Python worker serves many tasks, which share what it knows."""
    return Encoder(ranks, pattern)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT, digests: bool = False) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    Returns (``id_col``, n_tokens, ids, decoded), ids as little-endian unsigned 32-bit
    integers; with ``digests`` the SHA-256 of both in lowercase hex instead of the bytes.
    Each match of ``pattern`` is encoded by itself and no special token is known. A null
    text counts as empty and has no ids. One row per input row.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind, form = (T.StringType(), pa.string()) if digests else (T.BinaryType(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(known.value, pattern)
        finish = (lambda x: hashlib.sha256(x).hexdigest()) if digests else bytes
        for batch in batches:
            counts, ids, decoded = [], [], []
            for tokens in encoder.encode(batch.column(1).to_pylist()):
                counts.append(len(tokens) // 4)
                ids.append(finish(tokens))
                decoded.append(finish(encoder.decode(tokens)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, form), pa.array(decoded, form)],
                ["id", "n_tokens", "ids", "decoded"])

    return rows.mapInArrow(run, T.StructType(
        [rows.schema["id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids", kind),
         T.StructField("decoded", kind)])).withColumnRenamed("id", id_col)


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
