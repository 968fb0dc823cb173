"""Typed access to the shop tables.

Every reader selects its columns by name and casts them to the declared type, so
extra or reordered input columns never change a result, and values are kept
exactly as stored (no trimming, case change or range repair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHOPPER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("loyalty_tier", T.StringType()),
])

PURCHASE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DecimalType(5, 2)),
    T.StructField("channel", T.StringType()),
    T.StructField("returned", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

CATEGORY_PRICE_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("min_price", T.DecimalType(10, 2)),
    T.StructField("max_price", T.DecimalType(10, 2)),
    T.StructField("valid_from", T.DateType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name from ``df`` and cast each to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_shoppers(df: DataFrame) -> DataFrame:
    """The six typed customer columns of a shopper table, values as stored."""
    return conform(df, SHOPPER_SCHEMA)


def load_purchases(df: DataFrame) -> DataFrame:
    """The ten typed purchase columns; every delivered record is kept, copies included."""
    return conform(df, PURCHASE_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_shoppers(read_table(spark, data_dir, "shoppers"))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_purchases(read_table(spark, data_dir, "purchases"))


def read_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "purchase_feed"), FEED_SCHEMA)


def read_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "category_prices"), CATEGORY_PRICE_SCHEMA)
