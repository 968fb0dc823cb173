"""The text reports and the corpus pipeline on whole tables, against plain Python.

Licence clauses are short quotes; all other texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from tests.conftest import data_root
from tillwise.llm import bpe, licences, queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source").collect()


def held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def fingerprint(text: str | None) -> int:
    words = WORDS.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicate_groups(spark, folder, documents):
    prints = [(r["doc_id"], fingerprint(r["text"])) for r in documents]
    distinct = sorted({p for _, p in prints})
    values = np.array(distinct, np.uint64)
    links = [np.flatnonzero(np.bitwise_count(values ^ v) <= 3) for v in values]
    none = 1 << 62
    low = np.array([min((i for i, p in prints if p == v and i is not None), default=none) for v in distinct])
    while True:
        new = np.array([low[at].min() for at in links])
        if (new == low).all():
            break
        low = new
    group = dict(zip(distinct, low.tolist()))
    want = Counter((i, f"{p:016x}", None if group[p] == none else group[p]) for i, p in prints)
    assert Counter(tuple(r)[:3] for r in queries.near_duplicate_groups(spark, folder).collect()) == want


def test_named_licences(spark, folder, documents):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = Counter()
    for r in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r["text"] or "").translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in found]
        want[r["doc_id"], len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))] += 1
    got = queries.document_licences(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)


def test_full_licence_texts_are_found_without_their_titles(spark):
    texts = {
        "gpl": "When we speak of free software ... You may convey verbatim copies of the Program's source code as you receive it",
        "apache": "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
                  "irrevocable copyright license to reproduce",
        "mpl": 'in Source Code Form ... Covered Software is provided under this License on an "as is" basis',
        "lgpl": 'a "work that uses the Library" ... verbatim copies of the Library\'s complete source code as you receive it',
        "agpl": "offer all users interacting with it remotely through a computer network ... the Corresponding Source",
        "": "We keep verbatim copies of the program's source code as you receive it"}
    got = licences.find_licences(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r["doc_id"]: ",".join(m["label"] for m in r["quoted"]) for r in got} == {label: label for label in texts}


def test_source_mix_reaches_its_targets(spark, folder, documents):
    sizes = Counter()
    for r in documents:
        sizes[r["source"]] += len(WORDS.findall(r["text"] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    share, full = {}, set()
    while True:
        free = [s for s in names if s not in full]
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        share = {s: 2.0 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in free) for s in names}
        above = {s for s in free if share[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    got = queries.source_mix(spark, folder).collect()
    assert len(got) == len(documents) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    assert sorted({round(r["target"], 3) for r in got}) == sorted({round(x, 3) for x in share.values()})
    assert sum(r["taken"] for r in got) == pytest.approx(sum(share.values()), rel=0.05)


def test_token_digests(spark, folder, documents):
    ranks = bpe.Vocabulary(bpe.read_ranks(bpe.vocabulary_file())).ids
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for r in documents:
        text = r["text"] or ""
        ids = plain.encode_ordinary(text)
        want[r["doc_id"], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in queries.document_tokens(spark, folder).collect()) == want


def test_private_data_counts(spark, folder, documents):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    want = Counter()
    for r in documents:
        text = r["text"] or ""
        ips = [m for m in address.finditer(text) if max(map(int, m.group().split("."))) <= 255]
        want[r["doc_id"], len(list(email.finditer(text))), len(ips)] += 1
    assert Counter(tuple(r)[:3] for r in queries.private_data_spans(spark, folder).collect()) == want


def test_languages_of_held_out_documents(spark, folder, documents):
    got = queries.document_languages(spark, folder).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in got) == Counter((r["doc_id"], held_out(r["doc_id"])) for r in documents)
    lang = {r["doc_id"]: r["lang"] for r in documents if held_out(r["doc_id"]) and r["lang"] and re.search("[a-z]{3}", r["text"] or "")}
    right = [r["lang_pred"] == lang[r["doc_id"]] for r in got if r["doc_id"] in lang]
    assert np.mean(right) > 0.9


def test_pipeline_keeps_documents_and_encodes_them(spark, folder, documents):
    got = corpus_pipeline.run(spark, folder).collect()
    ranks = bpe.Vocabulary(bpe.read_ranks(bpe.vocabulary_file())).ids
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in documents}
    assert got and {r["doc_id"] for r in got} <= set(texts)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["n_tokens"]
        # Stages delete passages but never add words.
        assert r["doc_id"] is None or len(WORDS.findall(plain.decode(ids))) <= max(
            len(WORDS.findall(d["text"] or "")) for d in documents if d["doc_id"] == r["doc_id"])


def test_pipeline_of_empty_tables(spark, out_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet").where("false").write.parquet(f"{out_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, out_dir).collect() == []
