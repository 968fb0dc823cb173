"""Connected components of an edge table, computed by Spark joins.

Each round applies a large-star and a small-star step: every node's larger neighbours,
then its smaller ones, are linked to the smallest node it knows. Only a minimum per node
is aggregated, so a node with very many links is combined before the shuffle, and each
round's edges are written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import write_and_read


def _low(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``u``, ``v``) to the smallest node it can reach.

    Returns (node, component) for every node that is not itself the smallest of its
    component. Self-links, repeated edges and null ends are ignored; no edges, no rows.
    """
    links = write_and_read(edges.where(F.col("u") != F.col("v"))
                           .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                           .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.where(F.col("v") > F.col("u")).join(_low(both), "u")
                     .select(F.col("v").alias("u"), F.least("low", "u").alias("v")))
        low = _low(large)
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .unionByName(low.select("u", F.col("low").alias("v"))))
        links = write_and_read(small.where(F.col("u") != F.col("v")).distinct(), "links")
