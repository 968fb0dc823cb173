"""What revenue misses or has since changed: restated months, and purchases without an amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import month_label
from tillwise.operators.current import price_purchases

MONEY_SUM = T.DecimalType(20, 2)
#: From this amount on, a purchase does not fit the cents of a priced one.
TOO_LARGE = 100_000_000


def _month_end(day: Column) -> Column:
    """Midnight UTC after the last day of a date's month, in microseconds."""
    return F.unix_date(F.add_months(F.trunc(day, "month"), 1)).cast("long") * F.lit(86_400_000_000)


def revenue_restatement(purchases: DataFrame) -> DataFrame:
    """How far each month's revenue moved after month end.

    ``month_end_revenue`` counts what had been delivered by then, ``late_sales`` purchases
    first delivered later, and ``corrections`` the rest of the change, such as returns.

    Every delivery learns from its transaction's others when the first came and when it was
    replaced: one shuffle of the purchases, then one aggregation per month.
    """
    deliveries = Window.partitionBy("transaction_id").orderBy("loaded_at")
    loaded, end = F.unix_micros("loaded_at"), _month_end(F.col("transaction_date"))
    rows = (price_purchases(purchases)
            .select("transaction_date", "returned", "net_amount", loaded.alias("loaded"), end.alias("month_end"),
                    # Of copies, which load at the same time, all but the last are replaced at once.
                    F.lead(loaded).over(deliveries).alias("replaced"), F.first(loaded).over(deliveries).alias("first"))
            .where(F.col("transaction_date").isNotNull()))
    kept = F.col("returned") == 0
    now = kept & F.col("replaced").isNull()
    then = (kept & (F.col("loaded") < F.col("month_end"))
            & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("month_end"))))
    total = lambda rule: F.coalesce(F.sum(F.when(rule, F.col("net_amount"))), F.lit(0)).cast(MONEY_SUM)
    months = rows.groupBy(month_label(F.col("transaction_date")).alias("month")).agg(
        total(then).alias("month_end_revenue"), total(now & (F.col("first") >= F.col("month_end"))).alias("late_sales"),
        total(now).alias("current_revenue"))
    corrections = F.col("current_revenue") - F.col("month_end_revenue") - F.col("late_sales")
    return months.select("month", "month_end_revenue", "late_sales", corrections.cast(MONEY_SUM).alias("corrections"),
                         "current_revenue").orderBy("month")


def unpriced_purchases(current: DataFrame) -> DataFrame:
    """Current purchases that no revenue figure counts, with the first reason that applies.

    ``exact_amount`` is the amount before rounding, or null if a factor is missing. Returns
    count as priced: their net amount is zero.
    """
    whole = T.DecimalType(10, 0)
    amount = (F.col("unit_price") * F.col("quantity").cast(whole) * (F.lit(1).cast(T.DecimalType(1, 0)) - F.col("discount")))
    flag = F.col("returned")
    reason = (F.when(flag.isNull() | ~flag.isin(0, 1), "unknown_return_flag")
              .when(flag == 1, None)
              .when(F.col("exact_amount").isNull(), "missing_factor")
              .when(F.abs(F.round("exact_amount", 2)) >= TOO_LARGE, "amount_too_large"))
    return (current.withColumn("exact_amount", amount.cast(T.DecimalType(30, 4))).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("transaction_id", "customer_id", "transaction_date", "quantity", "unit_price", "discount", "returned",
                    "exact_amount", "reason"))
