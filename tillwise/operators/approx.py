"""Approximate reports for dashboards over very large customer bases.

Each is a single aggregation whose partial states (HyperLogLog++ registers, quantile
summaries) merge map-side, so cost stays linear and nothing gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import month_label
from tillwise.operators.current import kept

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
SPEND_PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.99)


def approx_monthly_unique_buyers(priced: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Kept purchases (exact) and estimated distinct buyers per month."""
    return (kept(priced)
            .groupBy(month_label(F.col("transaction_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_buyers_approx")))


def approx_rfm_quartile_edges(base: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quartiles of recency, frequency and spend over the RFM population.

    ``base`` has columns Recency, Frequency, Monetary (see ``rfm.rfm_base``).
    """
    qs = [0.25, 0.5, 0.75]
    one = base.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(F.col("Recency").cast("double"), qs, accuracy).alias("r"),
                   F.percentile_approx(F.col("Frequency").cast("double"), qs, accuracy).alias("f"),
                   F.percentile_approx(F.col("Monetary").cast("double"), qs, accuracy).alias("m"))
    rows = [F.struct(F.lit(name).alias("metric"), F.col("n").alias("n"),
                     F.col(c)[0].alias("q1"), F.col(c)[1].alias("q2"), F.col(c)[2].alias("q3"))
            for name, c in (("recency", "r"), ("frequency", "f"), ("monetary", "m"))]
    return one.select(F.explode(F.array(*rows)).alias("e")).select("e.*")


def approx_spend_percentiles(stats: DataFrame, percentiles=SPEND_PERCENTILES,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated percentiles of customer total spend; each estimate is an actual customer's spend."""
    one = stats.agg(F.count(F.lit(1)).alias("num_customers"),
                    F.percentile_approx("total_spend", list(percentiles), accuracy).alias("v"))
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col("num_customers"),
                     F.col("v")[i].cast("decimal(20,2)").alias("total_spend_approx"))
            for i, p in enumerate(percentiles)]
    return one.select(F.explode(F.array(*rows)).alias("e")).select("e.*")
