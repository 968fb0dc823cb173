"""Data-quality audits: key rules, value rules, spelling variants, repeated deliveries,
arrival lag. Each audit returns one row per finding so it can be stored as a
quarantine table and reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.labels import CHANNELS, GENDERS, LOYALTY_TIERS, REGIONS
from tillwise.functions.numeric import month_label, utc_date
from tillwise.operators.current import deal


def key_violations(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Repeated purchase ids, repeated or null shopper ids, and current purchases naming no
    shopper.

    One window over ``transaction_id`` gives both each id's delivery count and its current
    delivery (latest ``loaded_at``). What the rules count is then summed per key, whether it
    comes from purchases or shoppers, so the purchases are sorted once and nothing is joined.
    """
    w = Window.partitionBy("transaction_id").orderBy(F.col("loaded_at").desc())
    per_id = (deal(purchases.select("transaction_id", "customer_id", "loaded_at"), "transaction_id")
              .withColumn("_pick", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)))
              .where(F.col("_pick") == 1))
    counted = lambda key, **n: F.struct(F.col(key).alias("key"), *[
        n.get(c, F.lit(0)).cast("long").alias(c) for c in ("delivered", "bought", "listed")])
    bought, repeated = counted("customer_id", bought=F.lit(1)), counted("transaction_id", delivered=F.col("_n"))
    of_purchases = per_id.select(F.inline(F.when(F.col("_n") > 1, F.array(bought, repeated)).otherwise(F.array(bought))))
    of_shoppers = shoppers.select(F.inline(F.array(counted("customer_id", listed=F.lit(1)))))
    per_key = (of_purchases.unionByName(of_shoppers).groupBy("key")
               .agg(*[F.sum(c).alias(c) for c in ("delivered", "bought", "listed")]))
    has_key, delivered, listed = F.col("key").isNotNull(), F.col("delivered"), F.col("listed")
    rules = {"duplicate_transaction_id": (delivered > 0, delivered), "duplicate_customer_id": (has_key & (listed > 1), listed),
             "null_customer_key": (~has_key & (listed > 0), listed),
             "orphan_customer_id": (has_key & (listed == 0) & (F.col("bought") > 0), F.col("bought"))}
    broken = F.array(*[F.when(is_broken, F.struct(F.lit(rule).alias("rule"), "key", n.alias("num_rows")))
                       for rule, (is_broken, n) in rules.items()])
    return per_key.select(F.inline(F.filter(broken, lambda x: x.isNotNull())))


def table_counts(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: shopper rows, distinct purchase ids, purchase rows."""
    num_customers = shoppers.agg(F.count(F.lit(1))).scalar()
    return purchases.agg(num_customers.alias("num_customers"),
                         F.countDistinct("transaction_id").alias("num_transactions"),
                         F.count(F.lit(1)).alias("num_records"))


def _rules(key: str, checks: list[tuple[str, F.Column]], df: DataFrame) -> DataFrame:
    flagged = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return df.select(key, F.explode(flagged).alias("rule"))


def purchase_value_checks(current: DataFrame, category_prices: DataFrame) -> DataFrame:
    """(transaction_id, rule) per current purchase and broken value rule; exact comparisons."""
    cats = (category_prices.select(F.col("category").alias("_known_category")).distinct())
    j = current.join(cats, F.col("category") == F.col("_known_category"), "left")
    missing = F.lit(False)
    for c in ("transaction_date", "category", "quantity", "unit_price", "discount", "channel", "returned"):
        missing = missing | F.col(c).isNull()
    checks = [
        ("missing_value", missing),
        ("quantity_not_positive", F.col("quantity") <= 0),
        ("price_not_positive", F.col("unit_price") <= 0),
        ("discount_out_of_range", (F.col("discount") < 0) | (F.col("discount") > 1)),
        ("unknown_category", F.col("category").isNotNull() & F.col("_known_category").isNull()),
        ("unknown_channel", F.col("channel").isNotNull() & ~F.col("channel").isin(*CHANNELS)),
        ("returned_not_flag", F.col("returned").isNotNull() & ~F.col("returned").isin(0, 1)),
    ]
    return _rules("transaction_id", [(n, F.coalesce(c, F.lit(False))) for n, c in checks], j)


def price_outliers(current: DataFrame, category_prices: DataFrame) -> DataFrame:
    """Current purchases priced outside their category's plausible range."""
    prices = (category_prices.select(F.col("category").alias("_cat"), "min_price", "max_price", "valid_from"))
    j = current.join(prices, (F.col("category") == F.col("_cat"))
                     & (F.col("transaction_date") >= F.col("valid_from")), "inner")
    side = (F.when(F.col("unit_price") < F.col("min_price"), F.lit("below"))
             .when(F.col("unit_price") > F.col("max_price"), F.lit("above")))
    return (j.where(F.col("unit_price").isNotNull()).withColumn("side", side)
            .where(F.col("side").isNotNull())
            .select("transaction_id", "category", "unit_price", "min_price", "max_price", "side"))


def shopper_value_checks(shoppers: DataFrame) -> DataFrame:
    """(customer_id, rule) per shopper row and broken value rule."""
    missing = F.lit(False)
    for c in ("age", "gender", "region", "signup_date", "loyalty_tier"):
        missing = missing | F.col(c).isNull()
    checks = [
        ("missing_value", missing),
        ("age_out_of_range", (F.col("age") < 18) | (F.col("age") > 100)),
        ("unknown_gender", F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS)),
        ("unknown_region", F.col("region").isNotNull() & ~F.col("region").isin(*REGIONS)),
        ("unknown_loyalty_tier", F.col("loyalty_tier").isNotNull() & ~F.col("loyalty_tier").isin(*LOYALTY_TIERS)),
    ]
    return _rules("customer_id", [(n, F.coalesce(c, F.lit(False))) for n, c in checks], shoppers)


def _variants(values: DataFrame, column_name: str, known: DataFrame) -> DataFrame:
    """Stored values that are not known but match one after trimming spaces and ignoring case."""
    counts = values.groupBy(F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    k = known.select(F.col("known").alias("canonical"), F.lower(F.col("known")).alias("_norm"))
    exact = known.select(F.col("known").alias("_exact"))
    return (counts.where(F.col("value").isNotNull())
            .join(exact, F.col("value") == F.col("_exact"), "left_anti")
            .join(k, F.lower(F.trim(F.col("value"))) == F.col("_norm"), "inner")
            .select(F.lit(column_name).alias("column_name"), "value", "canonical", "num_rows"))


def text_variant_report(current: DataFrame, shoppers: DataFrame, category_prices: DataFrame) -> DataFrame:
    """Category, channel and region spellings that differ from a known value only in case
    or surrounding spaces, with row counts."""
    spark = current.sparkSession
    cats = (category_prices.select(F.col("category").alias("known")).distinct())
    channels = spark.createDataFrame([(c,) for c in CHANNELS], "known string")
    regions = spark.createDataFrame([(r,) for r in REGIONS], "known string")
    return (_variants(current.select(F.col("category").alias("v")), "category", cats)
            .unionByName(_variants(current.select(F.col("channel").alias("v")), "channel", channels))
            .unionByName(_variants(shoppers.select(F.col("region").alias("v")), "region", regions)))


def duplicate_purchase_records(purchases: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: rows, versions, load span, flag changes."""
    per_version = (purchases.groupBy("transaction_id", "loaded_at")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.min("returned").alias("_rmin"), F.max("returned").alias("_rmax")))
    g = per_version.groupBy("transaction_id").agg(
        F.sum("_rows").alias("num_rows"),
        F.count(F.lit(1)).alias("num_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("_rmin").alias("_rmin"), F.max("_rmax").alias("_rmax"))
    return (g.where(F.col("num_rows") > 1)
            .select("transaction_id", F.col("num_rows").cast("bigint").alias("num_rows"), "num_versions",
                    "first_loaded_at", "last_loaded_at",
                    F.coalesce(F.col("_rmin") != F.col("_rmax"), F.lit(False)).alias("returned_changed")))


def arrival_lag_by_month(purchases: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per sale month, over every delivered row: rows, rows loaded more than a week late,
    the longest lag and the late share (UTC calendar days)."""
    rows = purchases.where(F.col("transaction_date").isNotNull()).withColumn(
        "_lag", F.datediff(utc_date(F.col("loaded_at")), F.col("transaction_date")))
    g = rows.groupBy(month_label(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(F.col("_lag") > late_after_days).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"))
    return g.withColumn("late_pct", F.round(F.try_divide(
        F.col("late_rows").cast(T.DecimalType(22, 0)) * F.lit(100).cast(T.DecimalType(3, 0)),
        F.col("num_rows").cast(T.DecimalType(22, 0))), 2).cast("double"))
