"""Current purchases and pricing: the base every purchase report starts from.

A purchase can be delivered more than once: exact copies, and re-sends with a later
``loaded_at`` (which may turn a kept sale into a return). The *current* purchase is
the row with the latest ``loaded_at`` per ``transaction_id``; rows equal in both are
identical, so which copy survives does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into all of the session's shuffle partitions.

    With their number given, adaptive execution does not merge them, so a task that sorts one
    holds no more rows than that; and nothing is sorted before the shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first in ``order`` (give descending columns for "latest").

    Expressed as ``row_number() == 1`` over one shuffle on ``key`` (see :func:`deal`).
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (deal(df, *keys).withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per transaction_id: the delivery with the greatest loaded_at."""
    return latest_per_key(purchases, "transaction_id", [F.col("loaded_at").desc()])


def total_amount(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price x quantity x (1 - discount), exact, rounded half away from zero to cents.

    Values are used as given (zero or negative quantities, discounts outside 0..1).
    A null factor gives null; an amount too large for decimal(10,2) also gives null
    rather than failing the job.
    """
    one = F.lit(1).cast(T.DecimalType(1, 0))
    return F.round(unit_price * quantity.cast(T.DecimalType(10, 0)) * (one - discount), 2).try_cast(MONEY)


def net_amount(total: Column, returned: Column) -> Column:
    """The total for a kept sale, 0.00 for a return, null for any other return flag."""
    return (F.when(returned == 0, total)
             .when(returned == 1, F.lit(0).cast(MONEY)))


def price_purchases(purchases: DataFrame) -> DataFrame:
    """Add ``total_amount`` and ``net_amount`` to purchase rows."""
    total = total_amount(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    return (purchases.withColumn("total_amount", total)
                     .withColumn("net_amount", net_amount(F.col("total_amount"), F.col("returned"))))


def kept(df: DataFrame) -> DataFrame:
    """Rows of kept sales (returned = 0; a null flag is not kept)."""
    return df.where(F.col("returned") == 0)
