"""Tables that a sales dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import month_label
from tillwise.operators.cleaning import clean_regions

DIMENSIONS = ["transaction_date", "category", "channel", "region", "loyalty_tier"]
#: What the dashboard tables need to know of a priced purchase.
SALE_COLUMNS = ["customer_id", *DIMENSIONS[:3], "quantity", "returned", "net_amount"]


def daily_sales(priced: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchases, returns, units and net revenue per day, category, channel, region and tier.

    Every current purchase counts in exactly one row; a missing value, or a buyer who is no
    shopper, is a null of its own. Purchases are summed per customer before shoppers are
    joined, so a customer has a few rows a day at most.
    """
    sold = F.col("returned") == 0
    sums = {"num_purchases": F.count(F.lit(1)), "num_returned": F.count_if(F.col("returned") == 1),
            "units": F.sum(F.when(sold, F.col("quantity").cast("long"))), "cents": F.sum((F.col("net_amount") * 100).cast("long"))}
    per_customer = priced.groupBy("customer_id", *DIMENSIONS[:3]).agg(*[x.alias(name) for name, x in sums.items()])
    known = clean_regions(shoppers).select("customer_id", "region", "loyalty_tier").dropDuplicates(["customer_id"])
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return (per_customer.join(known, "customer_id", "left").groupBy(*DIMENSIONS)
            .agg(*[total(name, "long") for name in ("num_purchases", "num_returned", "units")],
                 (total("cents", T.DecimalType(20, 0)) / 100).cast(T.DecimalType(20, 2)).alias("net_revenue")))


def calendar(sales: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale, days without sales included."""
    span = sales.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")).where("first is not null")
    day = F.col("day")
    return span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", month_label(day).alias("month"), F.year(day).alias("year"), F.quarter(day).alias("quarter"),
        F.weekday(day).alias("weekday"), (F.weekday(day) >= 5).alias("is_weekend"))
