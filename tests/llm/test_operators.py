"""The text operators against brute force, exact round trips and held-out rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillwise.llm import (bpe, language, licences, line_dedup, minhash, mixing, neighbours, private_data, quality,
                          simhash)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def prose(seed: int, words: int, pool: int = 400) -> str:
    g = random.Random(seed)
    return " ".join(f"w{g.randrange(pool)}" for _ in range(words))


def table(spark, rows):
    """Documents with a column whose name might clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en", s, 0, "kept") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [(1, None, None), (2, "", "a"), (3, "word", "a"), (3, "word", "a"), (None, "x y", "b"),
                         (5, "é " * 30_000, "b"), (6, "\n\n \t", None), (7, "a" * 70_000, "b"), (8, "7" * 70_000, "a")])


def test_simhash_groups_match_brute_force(spark):
    base = prose(1, 300)
    rows = [(i, base + f" tail{i}", "a") for i in range(40)] + [(100 + i, prose(i, 200), "a") for i in range(60)]
    rows += [(200, None, "a"), (201, "", "a")]
    got = {r["doc_id"]: (r["simhash"] % (1 << 64), r["component"]) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    low = {i: i for i in got}
    for _ in got:
        for i in got:
            low[i] = min(low[j] for j in got if (got[i][0] ^ got[j][0]).bit_count() <= 3)
    assert {i: c for i, (_, c) in got.items()} == low
    assert got[200] == got[201] == (0, 200)


def test_one_text_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(i, 200) for i in range(20, 24))
    rows = [(1, a), (1, b), (2, a), (3, b), (3, b), (None, c), (None, c), (None, d), (None, a), (4, d)]
    got = simhash.keep_one_per_group(table(spark, [(*r, "a") for r in rows])).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted([(1, a), (1, b), (0, c), (4, d)])


def test_nearest_vectors_are_found_and_ties_go_to_smaller_ids(spark):
    g = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in g.standard_normal(16)]) for i in range(600)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (None, vectors[1][1])]
    got = neighbours.nearest(spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0).collect()
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in ids[ids % 50 == 0]:
        near = np.round(x @ x[ids == q][0], 12)
        want = [i for i in ids[np.lexsort((ids, -near))] if i != q][:5]
        hits += len({*want} & {*found[q]})
    assert found[0] == [1000, 1001, 1002, 1003, 1004] and found[1000] == [0, 1001, 1002, 1003, 1004]
    assert hits / (5 * len(found)) >= 0.9
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_later_copies_of_a_passage_go_and_other_lines_stay(spark):
    shared = "\n".join(prose(50 + i, 15) for i in range(5))
    rows = [(1, f"first\n{shared}\nend", "a"), (2, f"other\n{shared}\nlast", "a"), (3, prose(9, 80), "a"), (4, None, "a"),
            (5, "\n".join([prose(8, 60)] * 3), "a")]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[2]["text"] == "other\nlast" and got[2]["n_chars"] == 10
    assert got[3]["text"] == rows[2][1] and got[4]["text"] is None and got[2]["row"] == "kept"
    assert got[5]["text"] == prose(8, 60)


def test_repeated_words_go_wherever_lines_break(spark):
    """Against a plain search for every window of 50 words, in (id, position) order."""
    g = random.Random(4)
    passages = [prose(70 + i, n, 5000).split() for i, n in enumerate([49, 50, 51, 90, 200])]
    texts = {}
    for i in range(40):
        words = prose(200 + i, 30, 5000).split()
        for passage in g.sample(passages, 2):
            a = g.randrange(0, 30)
            words += passage[a if g.random() < 0.5 else 0:] + prose(300 + 7 * i + a, g.randrange(0, 20), 5000).split()
        texts[i] = "".join(w + g.choice("     \n") for w in words).strip()
    texts[40], texts[41] = texts[7], "again " * 120
    seen, want = set(), {}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for a in range(len(words) - 49):
            window = tuple(words[a:a + 50])
            gone |= {*range(a, a + 50)} if window in seen else set()
            seen.add(window)
        want[i] = [w for a, w in enumerate(words) if a not in gone]
    got = line_dedup.drop_repeated_lines(table(spark, [(i, t, "a") for i, t in texts.items()])).collect()
    assert {r["doc_id"]: r["text"].split() for r in got} == want
    assert all(r["n_chars"] == len(r["text"]) for r in got if r["text"] != texts[r["doc_id"]])
    assert sum(map(len, want.values())) < 0.8 * sum(len(t.split()) for t in texts.values())


def test_languages_of_unseen_texts(spark):
    words = {"aa": ["the", "and", "with", "thing"], "bb": ["über", "nicht", "schön", "auch"]}
    g = random.Random(0)
    rows = [(i, " ".join(g.choices(words[k], k=30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    model = language.train(docs.where("doc_id < 80"), steps=150)
    got = {r["doc_id"]: r for r in language.identify(docs.union(spark.sql("select 999, '12 3', null, 1")), model).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows) and (got[999]["lang_pred"], got[999]["score"]) == ("und", 0.0)


def fill(sizes: list[int], weights: list[float], total: float, cap: float) -> list[float]:
    """Water-filling step by step: whoever is over its cap is set to it, the rest reshared."""
    full: set[int] = set()
    while True:
        left = total - sum(cap * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        now = [cap * s if i in full else left * w / free for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, s in enumerate(sizes) if i not in full and now[i] > cap * s}
        if not over:
            return now
        full |= over


def test_mix_reaches_water_filling_targets(spark):
    per_source = [900, 100, 400, 300, 1500]
    rows = [(1000 * s + i, prose(i, 10), f"s{s}") for s, n in enumerate(per_source) for i in range(n // 10)]
    docs = table(spark, rows)
    got = mixing.repetitions(docs, [3, 1, 2]).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).orderBy("source").collect()
    want = fill(per_source, [3, 1, 2, 3, 1], 1.5 * sum(per_source), 2)
    assert [r["target"] for r in got] == pytest.approx(want)
    assert [r["taken"] for r in got] == pytest.approx(want, abs=25)
    assert mixing.mix(docs, [3, 1, 2]).columns == docs.columns


def test_licences_match_a_plain_search(spark):
    texts = ["Under the MIT License. mit-license!", "GNU General\nPublic License and Apache License", "license mit by cc",
             "CC BY-NC 4.0, CC BY", "gnu general license", None,
             "Permission is hereby granted, free of charge, to any person obtaining a copy ... without restriction"]
    got = {r["doc_id"]: r for r in licences.find_licences(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        want = sorted((t.label, at) for t in licences.NAMES for at in range(len(words))
                      if words[at:at + len(t.words.split())] == t.words.split())
        assert sorted(tuple(m) for m in got[i]["named"]) == want and got[i]["n_words"] == len(words)
        assert (got[i]["score"] > 0) == bool(got[i]["named"] or got[i]["quoted"])
    assert [m["label"] for m in got[6]["quoted"]] == ["mit"]


def test_fingerprints_estimate_jaccard(spark):
    texts = [prose(3, 300)] + [" ".join(prose(3, 300).split()[:n] + prose(n, 300 - n).split()) for n in (30, 150, 240, 290)]
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    docs = minhash.add_fingerprints(table(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    first = F.lit(docs.where("doc_id = 0").first()["fingerprint"])
    for r in docs.withColumn("near", minhash.likeness("fingerprint", first)).collect():
        a, b = shingles(texts[0]), shingles(r["text"])
        assert r["near"] == pytest.approx(len(a & b) / len(a | b), abs=0.12)


def test_quality_of_unseen_texts(spark):
    good = [(i, prose(i, 80), "a") for i in range(300)]
    bad = [(1000 + i, prose(i, 80).upper().replace(" ", "!! "), "a") for i in range(80)]
    docs = table(spark, good + bad)
    model = quality.train(docs.where("doc_id < 100"), docs.where("doc_id % 2 = 0"))
    got = quality.score_quality(docs.where("doc_id % 2 = 1"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 1000) for r in got]) >= 0.95


def test_private_data_positions(spark):
    text = "é mail a.b@c.de, 10.0.0.1 999.1.1.1 card 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32"
    got = private_data.find_private_data(table(spark, [(1, text, "a"), (2, None, "a")])).collect()
    spans = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in got}
    assert spans == {1: [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")], 2: []}


def test_account_numbers_end_at_their_country_s_length(spark):
    # Published sample numbers, in sentences made up for the test.
    de, gb, be = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE71 0961 2345 6769"
    texts = [f"{de} Bitte zahlen", f"{de} BIC COBADEFFXXX", f"{de} {gb} {be} 5 EUR", f"AT20 {be}", f"{de}1", f"x{gb}"]
    got = private_data.find_private_data(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "iban"] for r in got}
    assert spans == {0: [de], 1: [de], 2: [de, gb, be], 3: [be], 4: [], 5: []}


def test_tokens_match_the_reference_encoder_and_decode_to_the_text(spark, odd):
    ranks = bpe.read_ranks(bpe.vocabulary_file())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=bpe.Vocabulary(ranks).ids, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()} | {20: "Naïve 你好 <|endoftext|>   x\n\n y's 123"}
    for r in bpe.encode(table(spark, [(i, t, "a") for i, t in texts.items()]), ranks).collect():
        text = texts[r["doc_id"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert r["decoded"] == text.encode() and r["n_tokens"] == len(r["ids"]) // 4


def _every_operator(docs):
    model = quality.train(docs, docs)
    return {
        "simhash": simhash.near_duplicates(docs), "kept": simhash.keep_one_per_group(docs),
        "lines": line_dedup.drop_repeated_lines(docs), "language": language.identify(docs, language.train(docs, steps=2)),
        "mix": mixing.mix(docs, [1, 2]), "repetitions": mixing.repetitions(docs, [1, 2]), "licences": licences.find_licences(docs),
        "fingerprints": minhash.add_fingerprints(docs), "quality": quality.score_quality(docs, model),
        "private": private_data.find_private_data(docs), "tokens": bpe.encode(docs, bpe.read_ranks(bpe.vocabulary_file())),
    }


def test_odd_and_empty_tables(odd):
    same = {"simhash", "lines", "language", "licences", "fingerprints", "quality", "private", "tokens"}
    for name, result in _every_operator(odd).items():
        assert result.count() == odd.count() or name not in same, name
        result.collect()
    for name, result in _every_operator(odd.where("false")).items():
        assert result.count() == 0, name
