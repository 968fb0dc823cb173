"""Packing documents into sequences of a fixed number of tokens.

Pieces of equal length are interchangeable, so the plan works on how many there are of each
length: at most as many figures as a sequence has tokens, whatever the size of the corpus.

1. Dominance reduction (Martello and Toth): for a length, a set of up to three pieces may be
   provably as good a filling of its sequence as any other, such as a pair without a gap.
   Such sets are fixed, as many at once as there are pieces for, which leaves fewer pieces.
2. Best fit: what is left goes, longest first, where the least space remains that holds it.

Pieces are then numbered by length in one distributed sort, and each finds its place by its
number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillwise.operators.ranking import with_rank, write_and_read

#: Words up to this many bytes are remembered with their tokens: so many, and as many older ones.
SHORT_WORD, KNOWN_WORDS = 64, 700_000
#: Byte-level models read each byte as a letter: visible characters of Latin-1 stand for
#: themselves, the other bytes in turn for the letters from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = dict(zip(_VISIBLE, map(chr, _VISIBLE))) | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
#: Marks that end a word and have tokens of their own.
MARKS = b".,;:!?)]}\"*#&%$+-/"


class WordTokens(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of words and whole texts.

    A tokenizer that ignores white space and capitals encodes each word by itself, so words
    are encoded once and remembered. With any other tokenizer each text is encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.older = self.tokenizer.model, {}
        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        probe = "Words, it's\n(Ä  pröbe)?! これは"
        self.by_word = self.whole(probe) == b"".join(map(self.__getitem__, probe.lower().encode().split()))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters(self, word: str) -> bytes | None:
        """Tokens of a word of letters alone, which the model takes as it is; None for any other."""
        small = word.lower()
        # Capital sigma has two small forms.
        if not small.isalpha() or "\u03a3" in word or not is_normalized("NFC", word):
            return None
        return self.tokens(small.encode().decode("latin-1").translate(LETTERS))

    def tokens(self, written: str) -> bytes:
        codes = self.codes
        return b"".join([codes[token.id] for token in self.model.tokenize(written)])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None and word.isalpha():
            ids = self.tokens(word.decode())
        elif ids is None:
            text, stem = word.decode(), word.rstrip(MARKS)
            if 0 < len(stem) < len(word) and stem.decode().isalnum():
                ids = self[stem] + self[word[len(stem):]]
            else:
                ids = self.letters(text)
                ids = self.whole(text) if ids is None else ids
        if len(word) <= SHORT_WORD:
            self[word] = ids
        return ids

    def text(self, text: bytes) -> bytes:
        if not self.by_word:
            return self.whole(text.decode())
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _tokens(definition: str) -> WordTokens:
    """A Python worker serves many tasks, which share what it knows."""
    return WordTokens(definition)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and ``end_id``, cut only where they exceed ``capacity``.

    ``definition`` is the JSON text of a tokenizer. Returns (``id_col``, piece, start, length,
    ids): ``piece`` counts from 0, ``start`` is the number of tokens before it and ``ids`` are
    little-endian unsigned 32-bit integers. All pieces of a text but the last are full. A null
    text counts as empty, and an empty one has one piece, which holds ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            at, start, ids = [], [], []
            for i, text in enumerate(batch.column(1)):
                whole = tokens.text(text.as_py() or b"") + end
                for begin in range(0, len(whole), size):
                    at.append(i)
                    start.append(begin // 4)
                    ids.append(whole[begin:begin + size])
            begins = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array((begins // capacity).astype(np.int32)), pa.array(begins),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))


class Plan:
    """Places for pieces that are known by their number per length alone.

    ``places`` holds (length, number of the first piece, pieces per sequence, first sequence,
    offset): from that number on, pieces of the length fill sequences one after the other.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.used = np.zeros(capacity + 1, np.int64)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.reduce()
        self.best_fit()

    def put(self, length: int, count: int, per_sequence: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self.used[length]), per_sequence, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _others(self, length: int, space: int) -> list[int] | None:
        """Pieces that fill ``space`` beside one of ``length`` at least as well as any others, if provable."""
        left = self.left.copy()
        left[length] -= 1
        sizes = np.flatnonzero(left)
        smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3].tolist()
        if not smallest or smallest[0] > space:
            return []
        fitting = sizes[sizes <= space]
        largest = int(fitting[-1])
        if largest == space or sum(smallest[:2]) > space or len(smallest) < 2:
            return [largest]
        if sum(smallest) <= space and len(smallest) == 3:
            return None
        # At most two more pieces fit: the fullest pair, and of those the one with the largest piece.
        below = np.zeros(space + 1, np.int64)
        below[fitting] = fitting
        below = np.maximum.accumulate(below)
        second = below[np.minimum(space - fitting, np.where(left[fitting] > 1, fitting, fitting - 1))]
        pairs = np.where(second > 0, fitting + second, 0)
        best = len(pairs) - 1 - int(pairs[::-1].argmax())
        a, b = int(fitting[best]), int(second[best])
        if largest >= a + b:
            return [largest]
        between = fitting[(fitting > b) & (fitting < a)]
        smallest = np.repeat(between[:2], np.minimum(left[between[:2]], 2))[:2]
        if largest == a and (len(smallest) < 2 or smallest.sum() > space):
            return [a, b]
        return None

    def reduce(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                others = self._others(length, self.capacity - length)
                if others is None:
                    break
                group = [length, *others]
                # Removing pieces leaves the proof valid, so the set is repeated while it lasts.
                times = min(int(self.left[x]) // group.count(x) for x in group)
                offset = 0
                for x in group:
                    self.put(x, times, 1, self.sequences, offset)
                    offset += x
                self.sequences += times

    def best_fit(self) -> None:
        #: Sequences as (first, number of them) by the space left in them.
        open_: dict[int, list[tuple[int, int]]] = {}
        spaces = np.zeros(self.capacity + 1, bool)
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                space = length + int(spaces[length:].argmax())
                if spaces[space]:
                    first, number = open_[space].pop()
                else:
                    space = self.capacity
                    first, number = self.sequences, -(-count // (space // length))
                    self.sequences += number
                # The space left after one piece is the best fit for the next.
                each = min(space // length, count)
                filled = min(number, count // each)
                self.put(length, filled * each, each, first, self.capacity - space)
                for rest, at, n in ((space - each * length, first, filled), (space, first + filled, number - filled)):
                    if n:
                        open_.setdefault(rest, []).append((at, n))
                        spaces[rest] = rest > 0
                spaces[space] = bool(open_.get(space))


def pack(pieces: DataFrame, capacity: int = 2048, id_cols: tuple[str, ...] = ("doc_id", "piece"),
         length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, each 1 to ``capacity`` tokens long.

    Sequences are filled from offset 0 without gaps and hold ``capacity`` tokens at most.
    ``id_cols`` order pieces of one length; rows that share them may trade places. An empty
    table stays empty.
    """
    # Sorting reads its input twice, and tokens are costly.
    pieces = write_and_read(pieces, "pieces")
    numbered = with_rank(pieces, [F.col(length_col), *[F.col(c) for c in id_cols]], "_number")
    # One row per length.
    lengths = numbered.groupBy(length_col).agg(F.count(F.lit(1)).alias("n"), F.min("_number").alias("first")).collect()
    first = {r[length_col]: r["first"] for r in lengths}
    plan = Plan({r[length_col]: r["n"] for r in lengths}, capacity)
    places = np.array(sorted((first[length] + begin, each, sequence, offset, length)
                             for length, begin, each, sequence, offset in plan.places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy()
            begin, each, sequence, offset, length = places[np.searchsorted(places[:, 0], number, "right") - 1].T
            full, within = np.divmod(number - begin, each)
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_number"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + full), pa.array(offset + within * length)],
                                             [*[n for n in batch.schema.names if n != "_number"], "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema, *[T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")]])
    return numbered.select(*pieces.columns, "_number").mapInArrow(place, schema)
