"""Revenue reports over priced current purchases.

Inputs are the output of :func:`tillwise.operators.current.price_purchases` applied to
current purchases (one row per transaction_id), so counting rows counts distinct
transactions. Every report aggregates before it joins: the customer table is joined
to per-customer partial sums, never to raw purchase rows, which also removes the skew
of the reseller account (at most one row per customer and key survives the partial
aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import exact, mean_half_up, month_label, pct
from tillwise.operators.current import kept

MONEY_SUM = T.DecimalType(20, 2)


def _cents(col):
    return F.round(col, 2).cast(MONEY_SUM)


def grand_total(df: DataFrame, col: str):
    """Sum of ``col`` over all rows of ``df`` as a scalar subquery (never a single-partition window)."""
    return df.agg(F.sum(col)).scalar()


def monthly_revenue(priced: DataFrame) -> DataFrame:
    """Kept purchases per ``yyyy-MM`` month: transactions, distinct buyers, net revenue.

    Kept rows with a null date form one row with a null month; empty months have no row.
    """
    return (kept(priced)
            .groupBy(month_label(F.col("transaction_date")).alias("month"))
            .agg(F.count("transaction_id").alias("num_transactions"),
                 F.countDistinct("customer_id").alias("unique_buyers"),
                 _cents(F.sum("net_amount")).alias("net_revenue"))
            .orderBy("month"))


def monthly_revenue_series(priced: DataFrame) -> DataFrame:
    """Kept net revenue per calendar month on a date axis (``month_dt`` = first day)."""
    return (kept(priced).where(F.col("transaction_date").isNotNull())
            .groupBy(month_label(F.col("transaction_date")).alias("month"),
                     F.trunc("transaction_date", "month").alias("month_dt"))
            .agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"))
            .select("month", "net_amount", "month_dt")
            .orderBy("month"))


def category_performance(priced: DataFrame) -> DataFrame:
    """Per stored category value, returns included: orders, revenue, mean unit price, share."""
    g = (priced.groupBy("category")
         .agg(F.count(F.lit(1)).alias("num_orders"),
              F.sum("net_amount").alias("_net"),
              F.sum("unit_price").alias("_price_sum"),
              F.count("unit_price").alias("_price_n")))
    total = grand_total(g, "_net")
    return (g.select(
                "category", "num_orders",
                _cents(F.col("_net")).alias("total_revenue"),
                mean_half_up(F.col("_price_sum"), F.col("_price_n"), 2).cast(T.DecimalType(12, 2)).alias("avg_unit_price"),
                pct(F.col("_net"), total).alias("revenue_share_pct"))
            .orderBy(F.col("total_revenue").desc()))


def thousands_label(amount):
    """'$' + amount / 1000 rounded half up to one place + 'K' (e.g. 12345.67 -> '$12.3K')."""
    k = F.round(exact(amount) / F.lit(1000).cast(T.DecimalType(4, 0)), 1)
    return F.concat(F.lit("$"), k.cast("string"), F.lit("K"))


def category_net_revenue(priced: DataFrame) -> DataFrame:
    """Kept net revenue per non-null category with a short thousands label, ascending."""
    g = (kept(priced).where(F.col("category").isNotNull())
         .groupBy("category").agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_amount")))
    return (g.withColumn("label", thousands_label(F.col("net_amount")))
             .orderBy("net_amount"))


def channel_mix(priced: DataFrame) -> DataFrame:
    """Share of kept purchases per non-null channel, by count of purchases."""
    g = (kept(priced).where(F.col("channel").isNotNull())
         .groupBy("channel").agg(F.count(F.lit(1)).alias("num_transactions")))
    total = grand_total(g, "num_transactions")
    return (g.withColumn("share_pct", pct(F.col("num_transactions"), total, scale=0))
             .orderBy(F.col("num_transactions").desc()))


def channel_revenue_share(priced: DataFrame) -> DataFrame:
    """Kept net revenue and revenue share per channel (null channel is its own row)."""
    g = kept(priced).groupBy("channel").agg(F.sum("net_amount").alias("_net"))
    total = grand_total(g, "_net")
    return g.select("channel", _cents(F.col("_net")).alias("net_revenue"),
                    pct(F.col("_net"), total).alias("revenue_share_pct"))


def _customer_region(shoppers: DataFrame, *cols: str) -> DataFrame:
    return shoppers.select("customer_id", *cols)


def region_category_revenue(priced: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Kept net revenue per observed (shopper region, category); unmatched buyers are dropped."""
    per_customer = (kept(priced).groupBy("customer_id", "category")
                    .agg(F.sum("net_amount").alias("_net")))
    joined = per_customer.join(_customer_region(shoppers, "region"), "customer_id", "inner")
    return (joined.groupBy("region", "category")
            .agg(_cents(F.sum("_net")).alias("revenue"))
            .orderBy(F.col("region").asc(), F.col("revenue").desc()))


def region_category_matrix(priced: DataFrame, shoppers: DataFrame,
                           categories: list[str] | None = None, unit: int = 1) -> DataFrame:
    """The region x category revenue table in wide form, empty cells 0.

    ``categories`` fixes the columns (and spares the pass that discovers them);
    ``unit=1000`` gives figures in thousands as the heat map shows them.
    """
    long = region_category_revenue(priced, shoppers).where(F.col("category").isNotNull())
    value = F.col("revenue") if unit == 1 else F.col("revenue").cast("double") / F.lit(float(unit))
    long = long.select("region", "category", value.alias("v"))
    cats = sorted(categories) if categories is not None else None
    zero = F.lit(0).cast(MONEY_SUM) if unit == 1 else F.lit(0.0)
    wide = long.groupBy("region").pivot("category", cats).agg(F.first("v"))
    # Category spellings may differ only in case, so cells are filled by position.
    names = wide.columns
    slots = wide.toDF(*[f"_c{i}" for i in range(len(names))])
    filled = slots.select(F.col("_c0"), *[F.coalesce(F.col(f"_c{i}"), zero) for i in range(1, len(names))])
    return filled.toDF(*names).orderBy(F.col(names[0]))


def monthly_category_revenue(priced: DataFrame) -> DataFrame:
    """Kept purchases and net revenue per (month, category); null dates left out."""
    return (kept(priced).where(F.col("transaction_date").isNotNull())
            .groupBy(month_label(F.col("transaction_date")).alias("month"), "category")
            .agg(F.count("transaction_id").alias("num_transactions"),
                 _cents(F.sum("net_amount")).alias("net_revenue")))


def monthly_channel_revenue(priced: DataFrame) -> DataFrame:
    """Kept purchases and net revenue per (month, channel); null dates left out."""
    return (kept(priced).where(F.col("transaction_date").isNotNull())
            .groupBy(month_label(F.col("transaction_date")).alias("month"), "channel")
            .agg(F.count("transaction_id").alias("num_transactions"),
                 _cents(F.sum("net_amount")).alias("net_revenue")))


def monthly_revenue_by_region(priced: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Kept net revenue and buyers per (month, shopper region); unmatched buyers dropped."""
    per_customer = (kept(priced).where(F.col("transaction_date").isNotNull())
                    .groupBy("customer_id", month_label(F.col("transaction_date")).alias("month"))
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("net_amount").alias("_net")))
    joined = per_customer.join(_customer_region(shoppers, "region"), "customer_id", "inner")
    return (joined.groupBy("month", "region")
            .agg(F.sum("_n").alias("num_transactions"),
                 F.count("customer_id").alias("unique_buyers"),
                 _cents(F.sum("_net")).alias("net_revenue")))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of ``monthly_revenue`` (the calendar month before, not the previous row)."""
    m = (monthly.where(F.col("month").isNotNull())
         .select("month", "net_revenue",
                 F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("_m")))
    prev = m.select(F.add_months(F.col("_m"), 1).alias("_m"),
                    F.col("net_revenue").alias("prev_net_revenue"))
    j = m.join(prev, "_m", "left")
    growth = F.round(F.try_divide(exact(F.col("net_revenue") - F.col("prev_net_revenue")) * F.lit(100).cast(T.DecimalType(3, 0)),
                                  exact(F.col("prev_net_revenue"))), 1).cast("double")
    return j.select("month", "net_revenue", "prev_net_revenue", growth.alias("growth_pct")).orderBy("month")


def monthly_average_order_value(priced: DataFrame) -> DataFrame:
    """Kept purchases and mean net per month (half up to cents); null dates left out."""
    return (kept(priced).where(F.col("transaction_date").isNotNull())
            .groupBy(month_label(F.col("transaction_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.sum("net_amount").alias("_s"), F.count("net_amount").alias("_c"))
            .select("month", "num_transactions",
                    mean_half_up(F.col("_s"), F.col("_c"), 2).cast(MONEY_SUM).alias("avg_order_value"))
            .orderBy("month"))


def top_category_per_region(region_category: DataFrame) -> DataFrame:
    """Per region, the category with the highest revenue (ties: category ascending) and its share.

    The input has one row per (region, category), so each window partition holds only
    a region's categories.
    """
    rc = region_category.where(F.col("region").isNotNull() & F.col("category").isNotNull())
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc_nulls_last(), F.col("category"))
    totals = Window.partitionBy("region")
    return (rc.withColumn("_rank", F.row_number().over(w))
              .withColumn("_total", F.sum("revenue").over(totals))
              .where(F.col("_rank") == 1)
              .select("region", "category", "revenue",
                      pct(F.col("revenue"), F.col("_total")).alias("region_share_pct")))


def return_rate(current: DataFrame, key, name: str) -> DataFrame:
    """Returned share of current purchases per ``key``; rows with a null flag are left out."""
    rows = current.where(F.col("returned").isin(0, 1))
    g = rows.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("num_orders"),
                                          F.count_if(F.col("returned") == 1).alias("num_returned"))
    return g.withColumn("return_rate_pct", pct(F.col("num_returned"), F.col("num_orders"), scale=0))
