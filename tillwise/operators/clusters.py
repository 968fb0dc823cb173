"""Customer segments found in the data: k-means on recency, frequency and spend.

Every round is one aggregation over a stored narrow table.
Rounds start from the means of the rule-based segments and never increase the squared
distance, so the result is at least as tight as those segments, and the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import write_and_read

METRICS = ("Recency", "Frequency", "Monetary")
#: Rounds end when at most this share of customers changes cluster.
SETTLED, MOST_ROUNDS = 0.004, 200

Centre = tuple[float, float, float]


def _nearest(points: DataFrame, centres: list[Centre]) -> Column:
    """Squared distance ``d`` and number ``i`` of the nearest centre, the first of equals."""
    # Read at run time instead of standing in the code as literals, so all rounds share compiled code.
    row = points.sparkSession.sql(f"VALUES ({', '.join(f'{x!r}D' for centre in centres for x in centre)})")
    values = row.select(F.struct("*")).scalar()
    gap = lambda i, j: F.pow(F.col(f"x{j}") - values[f"col{3 * i + j + 1}"], 2)
    return F.array_min(F.array(*[F.struct((gap(i, 0) + gap(i, 1) + gap(i, 2)).alias("d"), F.lit(i).alias("i")) for i in range(len(centres))]))


def _farthest(points: DataFrame, centres: list[Centre]) -> Centre | None:
    """The point farthest from its nearest centre, if any lies off all centres."""
    top = (points.withColumn("near", _nearest(points, centres)).where(F.col("near.d") > 1e-18)
           .orderBy(F.desc("near.d"), "customer_id").limit(1).collect())
    return (top[0]["x0"], top[0]["x1"], top[0]["x2"]) if top else None


def _means(groups: list) -> list[Centre]:
    return [(r["m0"], r["m1"], r["m2"]) for r in groups]


def customer_clusters(scores: DataFrame, k: int = 4) -> DataFrame:
    """Scored customers with a ``cluster`` of 1 to ``k``, by descending mean spend.

    A customer's point holds the logarithms of 1 + recency, frequency and spend (negative
    spend counts as 0), each scaled to mean 0 and deviation 1. With fewer than ``k`` different
    points there are as many clusters as points.
    """
    logs = [F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in METRICS]
    stored = write_and_read(scores.select("customer_id", *METRICS, "Segment", *[x.alias(f"l{i}") for i, x in enumerate(logs)]), "rfm-logs")
    scale = stored.agg(*[f(f"l{i}").alias(f"{n}{i}") for i in range(3) for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    if scale["mean0"] is None:
        return scores.where(F.lit(False)).select("customer_id", *METRICS, F.lit(0).alias("cluster"))
    # Rounding leaves a tiny deviation where all values are equal.
    points = stored.select("customer_id", *METRICS, "Segment", *[
        ((F.col(f"l{i}") - scale[f"mean{i}"]) / scale[f"dev{i}"] if scale[f"dev{i}"] > 1e-12 else F.lit(0.0)).alias(f"x{i}")
        for i in range(3)])
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(3)]
    centres = _means(points.groupBy("Segment").agg(*means, F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "Segment").limit(k).collect())
    before: list[Centre] = []
    for _ in range(MOST_ROUNDS):
        while len(centres) < k and (extra := _farthest(points, centres)):
            centres.append(extra)
        placed = points.withColumn("i", _nearest(points, centres)["i"])
        moved = placed.withColumn("was", _nearest(points, before)["i"] if len(before) == len(centres) else F.lit(-1))
        groups = moved.groupBy("i").agg(*means, F.count(F.lit(1)).alias("n"), F.count_if(F.col("i") != F.col("was")).alias("moved"),
                                        F.avg("Monetary").alias("spend")).collect()
        if len(groups) == len(centres) and sum(r["moved"] for r in groups) <= SETTLED * sum(r["n"] for r in groups):
            break
        before, centres = centres, _means(sorted(groups, key=lambda r: r["i"]))
    order = sorted(groups, key=lambda r: (-r["spend"], r["i"]))
    numbers = F.create_map(*[F.lit(x) for place, r in enumerate(order, 1) for x in (r["i"], place)])
    return placed.select("customer_id", *METRICS, F.element_at(numbers, F.col("i")).cast("int").alias("cluster"))
