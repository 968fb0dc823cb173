"""Business labels and the thresholds that assign them.

The label texts and edges below are the analysis's definitions; reports and charts
key on these exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Purchase-frequency classes by number of purchases: 1, 2 to 5, 6 or more.
ONE_TIME = "One-Time"
REPEAT = "Repeat (2-5)"
LOYAL = "Loyal (6+)"

# RFM segments by the sum of the three 1-4 scores: >= 10, >= 7, >= 5, >= 3, otherwise.
SEGMENTS = ["Champions", "Loyal", "Potential", "At Risk", "Lost"]

# Spend bins over a customer's kept spend, closed on the right at 150, 500 and 1200.
SPEND_BIN_EDGES = (150, 500, 1200)
SPEND_BIN_LABELS = [
    "Budget\n<$150",
    "Mid-Range\n$150-$500",
    "High-Value\n$500-$1.2K",
    "Premium\n>$1.2K",
]

# SQL spend tiers: below 150, 150-499, 500-1199 (inclusive, whole units), anything else.
SPEND_TIER_LABELS = [
    "1_Budget (<$150)",
    "2_Mid-Range ($150-$500)",
    "3_High-Value ($500-$1.2K)",
    "4_Premium (>$1.2K)",
]

# Known channel and region spellings; categories come from the category_prices table.
CHANNELS = ["Web", "Mobile App", "In-Store"]
REGIONS = ["North", "South", "East", "West", "Central"]
GENDERS = ["M", "F", "Other"]
LOYALTY_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]


def frequency_class(txn_count: Column) -> Column:
    return (F.when(txn_count == 1, F.lit(ONE_TIME))
            .when(txn_count.between(2, 5), F.lit(REPEAT))
            .when(txn_count >= 6, F.lit(LOYAL)))


def segment(score: Column) -> Column:
    return (F.when(score >= 10, F.lit(SEGMENTS[0]))
            .when(score >= 7, F.lit(SEGMENTS[1]))
            .when(score >= 5, F.lit(SEGMENTS[2]))
            .when(score >= 3, F.lit(SEGMENTS[3]))
            .when(score.isNotNull(), F.lit(SEGMENTS[4])))


def ordinal(label: Column, labels: list[str]) -> Column:
    """Position (1-based) of ``label`` in ``labels``, for sorting by a fixed label order."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), label)
