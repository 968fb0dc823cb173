"""Licences named or quoted in texts, by a positional index of rare words.

Each text is reduced to the places of words that occur in licence templates. A template is
looked up by its rarest words in the corpus first: each place, less the word's place in the
template, is a possible start, and starts that all words share are matches. Texts without
the rarest word are passed over at once. A longer template needs its key phrase as well.

Everything is built from Spark's own functions; only word counts are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import write_and_read

SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A run of words that shows a licence; ``needs`` must stand anywhere in the text too."""

    label: str
    words: str
    needs: str = ""


NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
PASSAGES = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0"),
    Template("all-rights-reserved", "all rights reserved"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistributions of source code must retain"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "with or without fee"),
    # Clauses that only the full texts hold, so that these are found without their titles too.
    Template("gpl", "verbatim copies of the program s source code as you receive it", "free software"),
    Template("agpl", "all users interacting with it remotely through a computer network", "corresponding source"),
    Template("lgpl", "verbatim copies of the library s complete source code as you receive it", "work that uses the library"),
    Template("apache", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
             "each contributor hereby grants to you"),
    Template("mpl", "covered software is provided under this license on an as is basis", "source code form"),
)


def _starts(hits: Column, phrase: list[str], idf: dict[str, float]) -> Column:
    """Places where the words of ``phrase`` stand in a row, the rarest looked up first."""
    order = sorted(range(len(phrase)), key=lambda i: (-idf.get(phrase[i], 0.0), i))
    none = F.array().cast("array<int>")
    at = lambda i: F.transform(F.filter(hits, lambda h: h["word"] == phrase[i]), lambda h: h["at"] - i)

    def narrow(found: Column, rest: list[int]) -> Column:
        if not rest:
            return found
        # The one-element array binds what is found so far, so that it is computed once.
        return F.flatten(F.transform(F.array(found), lambda f: F.when(
            F.size(f) > 0, narrow(F.array_intersect(f, at(rest[0])), rest[1:])).otherwise(none)))
    return narrow(at(order[0]), order[1:])


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: tuple[Template, ...] = NAMES, passages: tuple[Template, ...] = PASSAGES) -> DataFrame:
    """Licences of every whole text: (``id_col``, n_words, named, quoted, score), one row per input row.

    ``named`` and ``quoted`` list the places of ``names`` and ``passages`` as
    array<struct<label, at>>, in words from 0. Words are runs of ASCII letters, digits and
    other characters beyond ASCII, with A-Z in lower case. ``score`` is 0 without a match
    and nears 1 with the summed rarity (IDF over all texts) of the longest match's words.
    A null text counts as empty.
    """
    every = (*names, *passages)
    vocabulary = sorted({w for t in every for w in f"{t.words} {t.needs}".split()})
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    # No word, or an empty one before or after a separator, is not a word.
    words = F.filter(F.split(text, SPLIT), lambda w: w != "")

    def reduce(found: Column) -> Column:
        placed = F.transform(found, lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at"))))
        return F.struct(F.size(found).alias("n_words"), F.filter(placed, lambda h: h.isNotNull()).alias("hits"))
    index = docs.select(F.col(id_col).alias("id"), F.transform(F.array(words), reduce)[0].alias("x")).select("id", "x.*")
    index = write_and_read(index, "licence-words")
    # One row per template word at most, whatever the corpus holds.
    total = index.count()
    held = index.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in held}
    idf = {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}

    hits = F.col("hits")

    def needed(starts: Column, phrase: str) -> Column:
        held = F.size(_starts(hits, phrase.split(), idf)) > 0
        return F.flatten(F.transform(F.array(starts), lambda s: F.when((F.size(s) > 0) & held, s).otherwise(
            F.array().cast("array<int>"))))

    def places(template: Template) -> Column:
        phrase = template.words.split()
        starts = _starts(hits, phrase, idf)
        rarity = sum(idf[w] for w in phrase)
        return F.transform(needed(starts, template.needs) if template.needs else starts, lambda s: F.struct(
            F.lit(template.label).alias("label"), s.alias("at"), F.lit(rarity).alias("rarity")))

    def matches(templates: tuple[Template, ...]) -> Column:
        return F.concat(*[places(t) for t in templates])
    none = F.array().cast("array<struct<label:string,at:int,rarity:double>>")
    some = index.select("id", "n_words", F.when(F.size(hits) > 0, matches(names)).otherwise(none).alias("named"),
                        F.when(F.size(hits) > 0, matches(passages)).otherwise(none).alias("quoted"))
    best = F.greatest(F.array_max("named.rarity"), F.array_max("quoted.rarity"))
    plain = lambda c: F.transform(c, lambda m: F.struct(m["label"].alias("label"), m["at"].alias("at"))).alias(c)
    return some.select(F.col("id").alias(id_col), F.col("n_words").cast("long"), plain("named"), plain("quoted"),
                       F.when(best.isNull(), 0.0).otherwise(F.lit(1.0) - F.exp(-best)).alias("score"))
