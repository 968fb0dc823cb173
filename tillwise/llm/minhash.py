"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once; the top bits of the hash name its bin, and each bin keeps its
smallest hash. An empty bin borrows from the first filled bin of its own pseudo-random
order, so that two texts borrow alike as far as they agree. The low bits of the bins are
packed into a string of hex digits, and the share of equal digits, less what chance gives,
estimates the Jaccard similarity of the shingle sets.

Everything is built from Spark's own functions and stays within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of 2^56 hash values each, and the hex digits of a fingerprint.
BINS = 256
#: Bins that an empty one tries in turn before it orders all filled ones.
TRIES = 6
_TOP = (1 << 56) - 1


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Hashes of all runs of ``shingle_words`` words; a shorter text is one run."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - shingle_words)
        return F.when(F.size(w) < shingle_words, F.array(F.xxhash64(F.concat_ws(" ", w)))).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle_words)])))
    return _let(F.transform(words, lambda w: F.xxhash64(w)) if shingle_words > 1 else words,
                lambda w: runs(w.cast("array<bigint>")) if shingle_words > 1 else F.transform(w, lambda x: F.xxhash64(x)))


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """Fingerprint of a whole text: ``BINS`` hex digits. Null counts as empty."""
    # The largest value of each bin stands for an empty one; after sorting, the first value
    # of each bin is its smallest.
    empty = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                        lambda b: F.shiftleft(b.cast("bigint"), 56).bitwiseOR(F.lit(_TOP)))
    hashes = F.sort_array(F.concat(shingle_hashes(F.coalesce(text, F.lit("")), shingle_words), empty))
    bins = _let(hashes, lambda h: F.filter(h, lambda x, i: (i == 0) | (
        F.shiftright(x, 56) != F.shiftright(F.get(h, i - 1), 56))))
    filled = lambda x: x.bitwiseAND(F.lit(_TOP)) != _TOP

    def densify(d: Column) -> Column:
        def borrow(i: Column) -> Column:
            tried = [F.get(d, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
            first = F.array_min(F.transform(F.filter(d, filled), lambda x: F.struct(
                F.xxhash64(i, F.shiftright(x, 56)).alias("order"), x.alias("x"))))["x"]
            return F.coalesce(*[F.when(filled(x), x) for x in tried], first)
        return F.array_join(F.transform(d, lambda x, i: F.lower(F.hex(
            F.when(filled(x), x).otherwise(borrow(i)).bitwiseAND(F.lit(15))))), "")
    return _let(bins, densify)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / 16
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 5,
                     fingerprint_col: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text; equal texts have equal ones.

    ASCII white space separates words and case does not count. A text without words, null
    included, has the fingerprint of an empty text.
    """
    return docs.withColumn(fingerprint_col, fingerprint(F.col(text_col), shingle_words))
