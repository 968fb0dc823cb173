"""Vector codes, sequence packing and periodic runs against plain searches.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_root
from tillwise.llm import codes, packing, periodic, queries

ODD_TEXTS = [None, "", " \n\t", "one", "é " * 30_000, "a" * 70_000, "same text", "same text", "x y " * 4000 + "x"]


def odd_documents(spark):
    """Ids are null or repeated, and other columns have the names that operators use."""
    rows = [(None if i == 3 else min(i, 7), text, 1, "kept") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, runs string")


# ---------------------------------------------------------------- vector codes

def plain_codes(vectors: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lloyd's rounds with a full search every time."""
    parts = vectors.reshape(len(vectors), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        code = distance.argmin(2)
        if last:
            return code, distance.min(2).sum(1), books
        for p in range(8):
            for entry in range(books.shape[1]):
                members = parts[code[:, p] == entry, p]
                if len(members):
                    books[p, entry] = members.sum(0) // len(members)


def test_codes_equal_full_searches(spark):
    g = np.random.default_rng(5)
    # Few distinct values: distances tie often.
    vectors = g.integers(-3, 4, (900, 16)) / 4096
    vectors[100:300] = vectors[7]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)]
    bad = [(2000, None, ""), (2001, [float("nan")] * 16, ""), (2002, [None] * 16, ""), (2003, [1.0], ""), (2004, [float("inf")] * 16, "")]
    table = spark.createDataFrame(random.Random(0).sample(rows + bad, len(rows + bad)), "vec_id long, embedding array<double>, code string")
    coded, books = codes.compress(table)
    code, error, want = plain_codes(np.floor(4096 * vectors).astype(np.int64))
    assert (books == want).all()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == [
        (i, c, e) for i, (c, e) in enumerate(zip(code.tolist(), error.tolist()))]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8), (1, [0.25] * 8), (None, [0.5] * 8)], "vec_id long, embedding array<float>")
    coded, books = codes.compress(table)
    assert books.shape == (8, 3, 1) and [r["error"] for r in coded.collect()] == [0, 0, 0]
    coded, books = codes.compress(table.where("false"))
    assert coded.collect() == [] and books.size == 0


def test_code_report_sums_errors_by_label(spark):
    folder = f"{data_root()}/odd"
    rows = [r for r in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    rows.sort(key=lambda r: r["vec_id"])
    code, error, books = plain_codes(np.array([[math.floor(4096 * x) for x in r["embedding"]] for r in rows]))
    total: dict = {}
    for r, e in zip(rows, error.tolist()):
        total[r["label"]] = total.get(r["label"], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(map(tuple, queries.vector_codes(spark, folder).collect())) == [
        (r["vec_id"], bytes(c).hex(), e, total[r["label"]], digest) for r, c, e in zip(rows, code.tolist(), error.tolist())]


# ---------------------------------------------------------------- sequence packing

def fewest(sizes: list[int], capacity: int) -> int:
    """Fewest sequences for ``sizes``, by trying all places."""
    best, spaces = len(sizes), []

    def place(i: int) -> None:
        nonlocal best
        if len(spaces) >= best:
            return
        if i == len(sizes):
            best = len(spaces)
            return
        for j in {s: j for j, s in enumerate(spaces) if s >= sizes[i]}.values():
            spaces[j] -= sizes[i]
            place(i + 1)
            spaces[j] += sizes[i]
        spaces.append(capacity - sizes[i])
        place(i + 1)
        spaces.pop()

    sizes = sorted(sizes, reverse=True)
    place(0)
    return best


def test_fixed_sets_never_cost_a_sequence(monkeypatch):
    g = random.Random(1)
    fixed = 0
    for _ in range(300):
        capacity = g.choice([10, 20, 31])
        sizes = [g.randrange(1, capacity + 1) for _ in range(g.randrange(1, 11))]
        counts = {s: sizes.count(s) for s in sizes}
        want = fewest(sizes, capacity)
        assert packing.Plan(counts, capacity).sequences <= want + 1
        with monkeypatch.context() as only_reduced:
            only_reduced.setattr(packing.Plan, "best_fit", lambda plan: None)
            plan = packing.Plan(counts, capacity)
        rest = [s for s in range(capacity + 1) for _ in range(int(plan.left[s]))]
        assert plan.sequences + (fewest(rest, capacity) if rest else 0) == want
        fixed += plan.sequences
    assert fixed > 300


def check_sequences(rows, capacity: int) -> int:
    """Sequences are gapless and not too long; returns their number."""
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_packed_documents_hold_the_tokenizer_s_ids(spark, tokenizer):
    folder, want = f"{data_root()}/odd", []
    for r in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(r["doc_id"], i // 2048, i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes())) for i in range(0, len(ids), 2048)]
    got = queries.packed_documents(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert check_sequences(got, 2048) <= math.ceil(sum(w[3] for w in want) / 2048) + 3


def test_tokens_of_odd_texts(spark, tokenizer):
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        words = packing.WordTokens(file.read())
    assert words.by_word
    for text in ["A\x0bb\x0cC\x1cd\x85e f ǵ <|endoftext|> x<|startoftext|>'s ΑΣ İ ǅ 漢字 😀 it's 'LL\t'x'",
                 "ab1, é! ½, ²) ab_c, (x) 12.5, don't! á, … x…, DON'T, ſ K x'l, x'll,", "a" * 5000]:
        assert words.text(text.encode()) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    # This one keeps white space, so texts are encoded whole.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        assert not packing.WordTokens(file.read()).by_word


def test_packing_of_odd_and_empty_tables(spark):
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    docs = odd_documents(spark)
    pieces = packing.token_pieces(docs, definition, capacity=100).drop("ids")
    got = packing.pack(pieces, 100).collect()
    assert check_sequences(got, 100) and sum(r["piece"] == 0 for r in got) == len(ODD_TEXTS)
    assert packing.pack(pieces.where("false"), 100).collect() == []


# ---------------------------------------------------------------- periodic runs

def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by comparing all words with those one period later."""
    out = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at:end + period]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                out.append((at, len(run), period))
            at = max(end, at + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark):
    g, texts = random.Random(2), []
    for _ in range(400):
        words: list[str] = []
        while len(words) < g.choice([3, 8, 40, 150]):
            unit = [g.choice("ab") for _ in range(g.choice([1, 2, 3, 5, 8, 13]))]
            words += (unit * g.randrange(1, 9))[g.randrange(len(unit)):] if g.random() < 0.5 else [g.choice("abc") for _ in range(5)]
        texts.append("".join(w + g.choice([" ", "\n", " \t"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = 0
    for r in periodic.find_runs(docs, tile_size=4).collect():
        words = texts[r["doc_id"]].split()
        want = plain_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == want and r["n_words"] == len(words)
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        found += len(want)
    assert found > 300


def test_runs_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = sorted((r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.find_runs(docs).collect())
    assert got == [(0, [], "")] * 3 + [(1, [], "a" * 70_000), (1, [], "one"), (2, [], "same text"), (2, [], "same text"),
                                       (8001, [(0, 8001, 2)], "x y"), (30_000, [(0, 30_000, 1)], "é")]
    assert periodic.find_runs(docs.where("false"), digests=True).collect() == []
    digests = {r["collapsed"] for r in periodic.find_runs(docs, digests=True).where(F.col("n_words") > 100).collect()}
    assert digests == {hashlib.sha256(t.encode()).hexdigest() for t in ("x y", "é")}
