"""Customer features, lifetime value and churn risk.

``customer_stats`` is the hub: one row per buying customer, aggregated once with
partial (map-side) aggregation so the reseller account's many rows collapse before
the shuffle. The snapshot date is a scalar subquery, never the wall clock.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import exact, half_even, mean_half_up, pct
from tillwise.operators.current import kept
from tillwise.operators.ranking import write_and_read

MONEY_SUM = T.DecimalType(20, 2)
STATS_COLUMNS = ["customer_id", "total_spend", "num_orders", "avg_order", "first_order",
                 "last_order", "tenure_days", "recency_days", "freq_yr"]


def snapshot_date(current: DataFrame) -> DataFrame:
    """One row, ``snap``: the latest transaction date over all current purchases, returns included."""
    return current.agg(F.max("transaction_date").alias("snap"))


def snapshot_value(current: DataFrame) -> Column:
    """The snapshot date as a scalar-subquery column."""
    return snapshot_date(current).scalar()


def _tenure(first: Column, last: Column) -> Column:
    return F.when(last.isNotNull(), F.greatest(F.datediff(last, first), F.lit(1)))


def customer_stats(priced: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Per customer with a kept purchase: spend, orders, mean order, first/last order,
    tenure (at least one day), recency from the snapshot and yearly frequency.

    ``freq_yr = num_orders / (tenure_days / 365)``: a one-order customer counts as 365
    orders a year. ``snapshot`` defaults to the latest date over ``priced``.
    """
    features = [F.sum("net_amount").alias("_net"),
                F.count("_kept").alias("num_orders"),
                F.count("net_amount").alias("_net_n"),
                F.min("transaction_date").alias("first_order"),
                F.max("transaction_date").alias("last_order")]
    if snapshot is not None:
        g = kept(priced).withColumn("_kept", F.lit(1)).groupBy("customer_id").agg(*features)
        snap = snapshot
    else:
        # One pass over the purchases: returns and guests count for the snapshot only. The
        # snapshot is then read from the stored customer table.
        is_kept = F.col("returned") == 0
        rows = priced.select("customer_id", F.col("transaction_date").alias("_any_date"), F.when(is_kept, 1).alias("_kept"),
                             *[F.when(is_kept, F.col(c)).alias(c) for c in ("net_amount", "transaction_date")])
        stored = write_and_read(rows.groupBy("customer_id").agg(*features, F.max("_any_date").alias("_latest")), "customers")
        snap = stored.agg(F.max("_latest")).scalar()
        g = stored.where(F.col("num_orders") > 0)
    return stats_from_sums(g, snap)


def stats_from_sums(sums: DataFrame, snap: Column, *keep: str) -> DataFrame:
    """Customer features from per-customer sums: ``_net`` and ``_net_n`` (kept amounts and how
    many there are), ``num_orders``, ``first_order`` and ``last_order``. Columns in ``keep`` come last."""
    tenure = _tenure(F.col("first_order"), F.col("last_order"))
    return sums.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.coalesce(F.col("_net"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_spend"),
        "num_orders",
        F.try_divide(exact(F.col("_net")), exact(F.col("_net_n"), 0)).cast("double").alias("avg_order"),
        "first_order", "last_order",
        tenure.cast("int").alias("tenure_days"),
        F.datediff(snap, F.col("last_order")).cast("int").alias("recency_days"),
        (F.col("num_orders").cast("double") / (tenure.cast("double") / F.lit(365.0))).alias("freq_yr"),
        *keep)


def customer_clv(stats: DataFrame, years: int = 3) -> DataFrame:
    """Adds ``clv = avg_order x freq_yr x years`` in doubles, rounded half to even to cents.

    No margin, discounting or churn term; one-order customers get a very large value.
    """
    clv = half_even(F.col("avg_order") * F.col("freq_yr") * F.lit(float(years)), 2)
    return stats.withColumn("clv", clv)


def clv_report(priced: DataFrame, shoppers: DataFrame, years: int = 3) -> DataFrame:
    """CLV per known customer with tier and region, rounding the mean order to cents first.

    ``clv = round(avg_order) x num_orders x 365 x years / tenure_days``, exact decimal
    arithmetic with one final division, rounded half up to cents.
    """
    g = (kept(priced).where(F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("num_orders"),
              F.sum("net_amount").alias("_net"),
              F.count("net_amount").alias("_net_n"),
              F.min("transaction_date").alias("_first"),
              F.max("transaction_date").alias("_last")))
    avg_order = mean_half_up(F.col("_net"), F.col("_net_n"), 2).cast(T.DecimalType(14, 2))
    tenure = _tenure(F.col("_first"), F.col("_last"))
    numerator = (F.col("avg_order") * F.col("num_orders").cast(T.DecimalType(20, 0))
                 * F.lit(365 * years).cast(T.DecimalType(6, 0))).cast(T.DecimalType(30, 2))
    clv = F.round(F.try_divide(numerator, F.col("_tenure").cast(T.DecimalType(10, 0))), 2).cast(T.DecimalType(24, 2))
    stats = (g.select("customer_id", "num_orders",
                      F.round(F.col("_net"), 2).cast(MONEY_SUM).alias("total_spend"),
                      avg_order.alias("avg_order"), tenure.alias("_tenure"))
              .withColumn("clv_3yr", clv))
    return (stats.join(shoppers.select("customer_id", "loyalty_tier", "region"), "customer_id", "inner")
            .select("customer_id", "loyalty_tier", "region", "num_orders", "total_spend",
                    "avg_order", "clv_3yr")
            .orderBy(F.col("clv_3yr").desc()))


def top_customers_by_clv(clv: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest clv (ties by customer_id); a top-k, not a full sort."""
    return (clv.where(F.col("clv").isNotNull())
            .orderBy(F.col("clv").desc(), F.col("customer_id").asc())
            .limit(n)
            .select("customer_id", "total_spend", "num_orders", "clv"))


def top_customers_by_spend(stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest kept spend, ranked 1..n (ties by customer_id)."""
    top = (stats.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(n)
           .select("customer_id", "total_spend", "num_orders", "last_order"))
    # The window runs over the n rows left after the limit.
    w = Window.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
               .select("rank", "customer_id", "total_spend", "num_orders", "last_order"))


def churn_risk(stats: DataFrame, shoppers: DataFrame, days: int = 90) -> DataFrame:
    """Known customers whose last kept purchase is more than ``days`` before the snapshot."""
    at_risk = stats.where(F.col("recency_days") > days)
    return (at_risk.join(shoppers.select("customer_id", "loyalty_tier", "region"), "customer_id", "inner")
            .select("customer_id", F.col("last_order").alias("last_txn"),
                    F.col("num_orders").alias("total_orders"), "total_spend",
                    F.col("recency_days").alias("days_since"), "loyalty_tier", "region")
            .orderBy(F.col("total_spend").desc()))


def churn_risk_by_region(churn: DataFrame) -> DataFrame:
    """At-risk customers, their spend and mean idle days per (region, loyalty tier)."""
    return (churn.groupBy("region", "loyalty_tier")
            .agg(F.count(F.lit(1)).alias("at_risk_customers"),
                 F.sum("total_spend").cast(MONEY_SUM).alias("at_risk_spend"),
                 F.sum("days_since").alias("_d"), F.count("days_since").alias("_n"))
            .select("region", "loyalty_tier", "at_risk_customers", "at_risk_spend",
                    mean_half_up(F.col("_d"), F.col("_n"), 1, scale=0).cast(T.DecimalType(20, 1)).alias("avg_days_since")))


def loyalty_tier_revenue(stats: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buying customers, spend, mean spend and revenue share per loyalty tier."""
    j = stats.select("customer_id", "total_spend").join(
        shoppers.select("customer_id", "loyalty_tier"), "customer_id", "inner")
    g = j.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("num_customers"),
                                      F.sum("total_spend").alias("_s"))
    total = g.agg(F.sum("_s")).scalar()
    return g.select("loyalty_tier", "num_customers",
                    F.col("_s").cast(MONEY_SUM).alias("total_spend"),
                    mean_half_up(F.col("_s"), F.col("num_customers"), 2).cast(MONEY_SUM).alias("avg_spend"),
                    pct(F.col("_s"), total).alias("revenue_share_pct"))


def signup_to_first_purchase(stats: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Days from signup to the first kept purchase (negative if signup was recorded later)."""
    s = shoppers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    f = stats.where(F.col("first_order").isNotNull()).select("customer_id", "first_order")
    # Both sides grow with the customers: merged, neither is held whole in memory.
    return (s.join(f.hint("merge"), "customer_id", "inner")
            .select("customer_id", "signup_date", "first_order",
                    F.datediff("first_order", "signup_date").cast("int").alias("days_to_first_order")))


TOP_FRACTIONS = (Decimal("0.01"), Decimal("0.10"), Decimal("0.20"))


def revenue_concentration(ranked_stats: DataFrame, fractions=TOP_FRACTIONS) -> DataFrame:
    """Share of kept revenue from the top 1%, 10% and 20% of customers by spend.

    ``ranked_stats`` carries ``spend_rank`` (1 = highest spend, ties by customer_id) and
    ``n``; see :func:`tillwise.operators.rfm.rank_by_spend`. Each fraction is one
    conditional sum over the whole table, so nothing is gathered in one task.
    """
    aggs = [F.sum("total_spend").alias("_all"), F.max("n").alias("_n")]
    for i, f in enumerate(fractions):
        cut = F.ceil(F.lit(f) * F.col("n").cast(T.DecimalType(20, 0)))
        aggs.append(F.sum(F.when(F.col("spend_rank") <= cut, F.col("total_spend"))).alias(f"_top{i}"))
        aggs.append(F.max(cut).alias(f"_cut{i}"))
    one = ranked_stats.agg(*aggs)
    rows = [F.struct(F.lit(float(f)).alias("top_fraction"),
                     F.coalesce(F.col(f"_cut{i}"), F.lit(0)).cast("bigint").alias("top_customers"),
                     F.coalesce(F.col(f"_top{i}"), F.lit(0)).cast(MONEY_SUM).alias("top_spend"),
                     F.round(F.try_divide(exact(F.col(f"_top{i}")) * F.lit(100).cast(T.DecimalType(3, 0)),
                                          exact(F.col("_all"))), 2).cast("double").alias("revenue_share_pct"))
            for i, f in enumerate(fractions)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rank_by_spend(stats: DataFrame) -> DataFrame:
    """customer_stats with ``spend_rank`` (1 = highest spend, ties by customer_id) and ``n``."""
    from tillwise.operators.ranking import with_rank
    return with_rank(stats.select("customer_id", "total_spend"),
                     [F.col("total_spend").desc(), F.col("customer_id").asc()], "spend_rank", count_col="n")


def clv_by_loyalty_tier(report: DataFrame) -> DataFrame:
    """Customers, mean and median 3-year CLV and spend per loyalty tier (exact, half up)."""
    from tillwise.operators.ranking import group_medians
    g = report.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("clv_3yr").alias("_c"), F.count("clv_3yr").alias("_cn"),
        F.sum("total_spend").cast(MONEY_SUM).alias("total_spend"))
    med = group_medians(report, "loyalty_tier", "clv_3yr", "customer_id", "_median").withColumnRenamed("loyalty_tier", "_t")
    j = g.join(med, F.col("loyalty_tier").eqNullSafe(F.col("_t")), "left")
    return j.select("loyalty_tier", "num_customers",
                    F.round(F.try_divide(F.col("_c").cast(T.DecimalType(30, 2)), exact(F.col("_cn"), 0)), 2)
                     .cast(T.DecimalType(24, 2)).alias("avg_clv_3yr"),
                    "total_spend",
                    F.round(F.col("_median"), 2).cast(T.DecimalType(24, 2)).alias("median_clv_3yr"))
