"""Profile of a table: what each column holds, before anyone relies on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import utc_date

DAY_MICROS = 86_400_000_000


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text; timestamps in UTC with all six decimals, whatever the session's time zone."""
    if not isinstance(kind, T.TimestampType):
        return value.cast("string")
    micros = F.pmod(F.unix_micros(value), F.lit(DAY_MICROS))
    unit = lambda size, count: (F.floor(micros / size) % count).cast("long")
    return F.when(value.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d.%06d", utc_date(value).cast("string"), unit(3_600_000_000, 24), unit(60_000_000, 60),
        unit(1_000_000, 60), micros % 1_000_000))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, range and most frequent value of every column.

    Each column is counted by value on its own, so a scan reads that column only and frequent
    values are summed before the shuffle. Of equally frequent values the smallest is shown.
    """
    def profile(table: str, df: DataFrame, name: str) -> DataFrame:
        kind, value = df.schema[name].dataType, F.col("value")
        counts = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        top = F.min(F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("rows"), "value")))
        one = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("num_rows"),
                         F.coalesce(F.sum(F.when(value.isNull(), F.col("rows"))), F.lit(0)).alias("num_nulls"),
                         F.count("value").alias("num_distinct"), F.min("value").alias("least"), F.max("value").alias("most"),
                         top.alias("top"))
        return one.select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "num_rows", "num_nulls",
                          "num_distinct", as_text(F.col("least"), kind).alias("min_value"),
                          as_text(F.col("most"), kind).alias("max_value"), as_text(F.col("top.value"), kind).alias("top_value"),
                          F.coalesce(-F.col("top.rows"), F.lit(0)).alias("top_rows"))
    return reduce(DataFrame.union, [profile(table, df, name) for table, df in tables.items() for name in df.columns])
