"""What was known at a past date: purchases as delivered by then, and what came after.

Every delivered record is valid from the time it was loaded until a later record of the same
transaction replaced it. That takes one shuffle by transaction, whatever number of dates is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import month_number, month_start, utc_date
from tillwise.operators.current import price_purchases
from tillwise.operators.ranking import write_and_read

MONEY_SUM = T.DecimalType(20, 2)
HORIZON_DAYS = 90


def versions(purchases: DataFrame) -> DataFrame:
    """Priced records with the UTC dates on which they were ``loaded`` and ``replaced`` (null: current)."""
    deliveries = Window.partitionBy("transaction_id").orderBy("loaded_at")
    return (price_purchases(purchases).withColumn("_next", F.lead("loaded_at").over(deliveries))
            .withColumn("_last", F.lead(F.lit(True)).over(deliveries).isNull())
            .select("customer_id", "transaction_date", "returned", "net_amount", utc_date(F.col("loaded_at")).alias("loaded"),
                    F.when(~F.col("_last"), utc_date(F.col("_next"))).alias("replaced")))


def known_on(day: Column) -> Column:
    """True for the versions that were the latest at the end of ``day`` and are dated by then."""
    return ((F.col("loaded") <= day) & (F.col("replaced").isNull() | (F.col("replaced") > day))
            & (F.col("transaction_date") <= day))


def churn_training_set(purchases: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Each customer as known at every month end, and whether they then stayed away for ``days``.

    Records loaded after a month end change nothing but ``churned``. Records are summed per
    customer and the months in which they were valid, so a customer with very many purchases
    has no more rows than others when the months are listed.
    """
    is_kept, date = F.col("returned") == 0, F.col("transaction_date")
    is_current = F.col("replaced").isNull()
    sold = month_number(date)
    spans = write_and_read(
        versions(purchases).where(date.isNotNull())
        .groupBy("customer_id", sold.alias("sold"), F.greatest(sold, month_number(F.col("loaded"))).alias("since"),
                 month_number(F.col("replaced")).alias("until"))
        .agg(F.count_if(is_kept).alias("orders"), F.sum(F.when(is_kept, F.col("net_amount"))).alias("spend"),
             F.max(F.when(is_kept, date)).alias("last"), F.count_if(F.col("returned") == 1).alias("returns"),
             F.min(F.when(is_kept & is_current, date)).alias("first_kept"), F.max(F.when(is_current, date)).alias("latest")),
        "known-months")
    # The last month that ended ``days`` before the snapshot date.
    end = month_number(F.date_sub(spans.agg(F.max("latest")).scalar(), days - 1)) - 1
    month_end = F.last_day(month_start(F.col("month")))
    # Spans are dealt by customer before their months are listed, so the listed months, which
    # are many more, are summed where they are.
    buyers = spans.where(F.col("customer_id").isNotNull()).repartition("customer_id")
    none, last_known = F.array().cast("array<int>"), F.least(F.col("until") - 1, end)
    known = F.when(F.col("since") <= last_known, F.sequence("since", last_known)).otherwise(none)
    before = F.when(F.col("first_kept").isNotNull(), F.sequence(F.col("sold") - (days // 28 + 1), F.col("sold") - 1)).otherwise(none)
    months = buyers.select("*", F.size(known).alias("num_known"), F.posexplode(F.concat(known, before)).alias("place", "month"))
    if_known = lambda name: F.when(F.col("place") < F.col("num_known"), F.col(name))
    came_back = (F.col("place") >= F.col("num_known")) & (F.col("first_kept") <= F.date_add(month_end, days))
    return (months.groupBy("customer_id", "month")
            .agg(F.coalesce(F.sum(if_known("orders")), F.lit(0)).alias("num_orders"), F.sum(if_known("spend")).alias("spend"),
                 F.max(if_known("last")).alias("last"), F.sum(if_known("returns")).alias("num_returned"),
                 F.coalesce(F.max(came_back), F.lit(False)).alias("active"))
            .where("num_orders > 0")
            .select("customer_id", month_end.alias("month_end"), F.datediff(month_end, "last").alias("recency_days"), "num_orders",
                    F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("total_spend"), "num_returned",
                    (~F.col("active")).alias("churned")))


#: Shares of a customer's spend so far among which the estimate of the next months' spend is chosen.
SHARES = [i / 100 for i in range(1, 101)]


def _best_share(known: str, later: str) -> Column:
    """The share of ``known`` that comes closest to ``later``, by the sum of absolute errors."""
    errors = [F.struct(F.sum(F.abs(F.col(known).cast("double") * share - F.col(later).cast("double"))).alias("error"),
                       F.lit(share).alias("share")) for share in SHARES]
    return F.array_min(F.array(*errors))["share"]


def spend_prediction(shoppers: DataFrame, purchases: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Kept net spend expected of every shopper in the ``days`` after the snapshot date.

    The estimate is a share of what the customer has spent so far, the same for all: the one
    that would have served best ``days`` earlier. So customers rank by proven spend, and one
    large order does not count as a habit. ``backtest_spend`` is the estimate made in the same
    way ``days`` before the snapshot date, from what was known then, and ``actual_spend`` what
    followed; both are null for shoppers without a kept sale at that time.
    """
    stored = write_and_read(versions(purchases), "versions")
    is_current, date = F.col("replaced").isNull(), F.col("transaction_date")
    now = stored.where(is_current).agg(F.max("transaction_date")).scalar()
    cut, before = F.date_sub(now, days), F.date_sub(now, 2 * days)
    amount = lambda rule: F.coalesce(F.sum(F.when(rule, F.col("net_amount"))), F.lit(0)).cast(MONEY_SUM)
    sums = write_and_read(
        stored.where((F.col("returned") == 0) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            amount(is_current & date.isNotNull()).alias("spent"), amount(known_on(cut)).alias("spent_cut"),
            amount(known_on(before)).alias("spent_before"), amount(is_current & (date > cut)).alias("after_cut"),
            amount(known_on(cut) & (date > before)).alias("after_before"), F.max(known_on(cut)).alias("was_known")),
        "customer-spend")
    share = lambda known, later: F.coalesce(sums.where(F.col(known) > 0).agg(_best_share(known, later)).scalar(), F.lit(0.0))
    estimate = lambda known, fitted: F.greatest(F.coalesce(F.col(known), F.lit(0)).cast("double") * fitted, F.lit(0.0))
    tested = lambda value: F.when(F.col("was_known"), value)
    return (shoppers.select("customer_id").join(sums, "customer_id", "left")
            .select("customer_id", estimate("spent", share("spent_cut", "after_cut")).alias("predicted_spend"),
                    tested(estimate("spent_cut", share("spent_before", "after_before"))).alias("backtest_spend"),
                    tested(F.col("after_cut")).alias("actual_spend")))
