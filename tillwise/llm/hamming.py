"""Links between 64-bit codes at a small Hamming distance, by a Gray-order tree.

Codes sorted by their rank in the reflected Gray order lie next to codes that share most
of their bits. Every ``FANOUT`` neighbours form a node that holds the bits they all share;
a child keeps only the bits its parent does not hold. A search starts at a root, adds up
the differing bits on the way down and drops a whole group once the sum is too large.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Candidate pairs held at once while searching.
BLOCK_PAIRS = 1 << 21


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected binary Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _bits(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int8)


def _levels(codes: np.ndarray, keys: np.ndarray) -> list[dict]:
    """Tree levels from the codes up to one root per key; ``codes`` are in tree order."""
    shared, pattern = np.full(len(codes), ~np.uint64(0)), codes
    levels = [{"own": shared, "pattern": pattern}]
    while True:
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[heads, len(keys)])
        if sizes.max() == 1:
            return levels
        place = np.arange(len(keys)) - np.repeat(heads, sizes)
        first = np.flatnonzero(place % FANOUT == 0)
        count = np.diff(np.r_[first, len(keys)])
        ones = np.bitwise_and.reduceat(pattern & shared, first)
        zeros = np.bitwise_and.reduceat(~pattern & shared, first)
        levels[-1]["own"] = shared & ~np.repeat(ones | zeros, count)
        shared, pattern, keys = ones | zeros, ones, keys[first]
        levels.append({"own": shared, "pattern": pattern, "first": first, "count": count})


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked members; a group is named by its smallest member."""
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := group[group]).tobytes() != group.tobytes():
            group = up
    return group


def near_groups(codes: np.ndarray, keys: np.ndarray, distance: int) -> np.ndarray:
    """Group codes linked, directly or in a chain, by pairs of equal key that differ in at
    most ``distance`` bits. Returns for each code the position of one member of its group."""
    if not len(codes):
        return np.zeros(0, np.int64)
    order = np.lexsort((gray_rank(codes), keys))
    codes, keys = codes[order], keys[order]
    levels = _levels(codes, keys)
    _, root, size = np.unique(keys, return_inverse=True, return_counts=True)
    group, start = np.arange(len(codes)), 0
    reach = np.cumsum(size[root])
    while start < len(codes):
        end = max(start + 1, int(np.searchsorted(reach, (reach[start - 1] if start else 0) + BLOCK_PAIRS)))
        query, node = np.arange(start, end), root[start:end]
        apart = np.zeros(len(query), np.int8)
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            apart = apart + _bits((codes[query] ^ level["pattern"][node]) & level["own"][node])
            keep = apart <= distance
            query, node, apart = query[keep], node[keep], apart[keep]
            if depth:
                count = level["count"][node]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                node = np.repeat(level["first"][node], count) + step
                query, apart = np.repeat(query, count), np.repeat(apart, count)
        later = node > query
        group = _join(group, query[later], node[later])
        start = end
    out = np.empty(len(codes), np.int64)
    out[order] = order[group]
    return out
