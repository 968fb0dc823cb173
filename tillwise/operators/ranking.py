"""Exact global ranking without gathering rows in one task.

An unpartitioned window (``Window.orderBy(...)`` with no partition) or an exact
``percentile`` pulls every row into a single task. Instead:

1. range-partition on the full ordering (which ends in a unique key, so heavy ties
   spread over partitions) and sort within each partition;
2. tag each row with ``monotonically_increasing_id`` - partition index in the high
   bits, position within the partition in the low 33 bits - and write the result to
   the shared checkpoint folder, so that the sampled range bounds and positions are
   fixed for every later reader and survive executor loss;
3. count rows per partition (one row per partition) and take running offsets over
   that small table, which is broadcast back;
4. rank = offset of the partition + position within it + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import scratch_path

_POS_BITS = 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back (cuts lineage)."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
              count_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1..n in ``order``) and optionally ``count_col`` (n) to ``df``.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    reproducible. The result is backed by a written table.
    """
    parts = _partitions(df, num_partitions)
    tagged = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id()))
    tagged = write_and_read(tagged, "rank")
    tagged = (tagged.withColumn("_pid", F.shiftright(F.col("_rid"), _POS_BITS))
                    .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    # One row per range partition: the size of this table is bounded by ``parts``.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy()).alias("_n"))
    out = (tagged.join(F.broadcast(offsets), "_pid")
                 .withColumn(rank_col, F.col("_off") + F.col("_pos") + F.lit(1)))
    if count_col:
        out = out.withColumn(count_col, F.col("_n"))
    return out.drop("_rid", "_pid", "_pos", "_off", "_n")


# Common type of sort values ranked together: exact for whole numbers and for money.
SORT_VALUE = T.DecimalType(38, 2)


def with_ranks(df: DataFrame, key: str, orders: dict[str, Column], count_col: str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Add one rank column per entry of ``orders`` (1..n by ascending sort value, ties by
    ascending ``key``) from a single distributed sort, and optionally ``count_col`` (n).

    ``key`` must be unique and non-null, and each sort value non-null and exact in
    decimal(38,2); negate a column to rank it in descending order. ``df`` is written once
    below the checkpoint folder. Its sort values are stacked into one narrow table of
    (order, value, key) rows and ranked by :func:`with_rank` on (order, value, key), so
    order i holds the ranks i*n + 1 .. (i+1)*n; the ranks are then gathered back per key.
    """
    names = list(orders)
    stored = write_and_read(df, "rank-input")
    stacked = stored.select(F.col(key).alias("_k"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("_o"), orders[name].cast(SORT_VALUE).alias("_v")) for i, name in enumerate(names)])))
    ranked = with_rank(stacked, [F.col("_o").asc(), F.col("_v").asc(), F.col("_k").asc()], "_r",
                       count_col="_total", num_partitions=num_partitions)
    n = F.expr(f"_total div {len(names)}")
    rank = F.col("_r") - F.col("_o").cast("long") * n
    gathered = ranked.groupBy("_k").agg(*[F.max(F.when(F.col("_o") == i, rank)).alias(name)
                                          for i, name in enumerate(names)],
                                        F.max(n).alias("_n"))
    out = stored.join(gathered, stored[key] == gathered["_k"], "inner").drop("_k")
    if count_col:
        out = out.withColumnRenamed("_n", count_col)
    return out.drop("_n")


#: Rows next to each other in key order that are counted together at first.
_PLACES = 14


def with_place(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """``df`` written in the order of ``key``, with ``place``, which rises with it."""
    ordered = df.repartitionByRange(_partitions(df, None), key).sortWithinPartitions(key)
    return write_and_read(ordered.withColumn("place", F.monotonically_increasing_id()), purpose)


def coarse_place() -> Column:
    return F.shiftright("place", _PLACES)


def quartile_values(df: DataFrame, group: str, value: Column, coarse: Column, name: str) -> DataFrame:
    """Per ``group``, the values at the ascending positions floor(k(n-1)/4)+1 as ``name``1 to ``name``3.

    ``coarse`` must never fall as ``value`` rises. Rows are counted by it first, and only those
    that share it with a wanted position are counted by value, so no rows are sorted or ranked.
    """
    upto = lambda *keys: F.sum("n").over(Window.partitionBy(*keys).orderBy("v"))
    k = F.col("k")
    found = (df.groupBy(F.col(group).alias("g"), coarse.alias("v")).agg(F.count(F.lit(1)).alias("n"))
             .withColumns({"upto": upto("g"), "total": F.sum("n").over(Window.partitionBy("g"))})
             .withColumn("k", F.explode(F.array(*[F.lit(i) for i in (1, 2, 3)])))
             .withColumn("left", F.floor(k * (F.col("total") - 1) / F.lit(4)) + 1 - F.col("upto") + F.col("n"))
             .where("left > 0 and left <= n").select("g", "k", "left", F.col("v").alias("near")))
    rows = df.select(F.col(group).alias("_g"), coarse.alias("_near"), value.alias("v"))
    counts = (rows.join(F.broadcast(found), (F.col("_g") == F.col("g")) & (F.col("_near") == F.col("near")))
              .groupBy("g", "k", "left", "v").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", upto("g", "k")))
    return (counts.where("left <= upto and left > upto - n").groupBy(F.col("g").alias(group))
            .agg(*[F.max(F.when(k == i, F.col("v"))).alias(f"{name}{i}") for i in (1, 2, 3)]))


def ntile(rank: Column, n: Column, buckets: int = 4) -> Column:
    """SQL ``NTILE(buckets)`` from a 1-based rank and the row count: the first
    ``n mod buckets`` buckets hold one row more."""
    q = F.floor(n / F.lit(buckets)).cast("long")
    m = (n % F.lit(buckets)).cast("long")
    big = m * (q + F.lit(1))
    return (F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
             .otherwise(m + F.floor((rank - 1 - big) / q) + 1)).cast("int")


def group_medians(df: DataFrame, group: str, value: str, key: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values when the count
    is even), ranked globally so no group is gathered into one task. Null values are ignored.
    Returns (group, out_col) with the median as an exact decimal when ``value`` is decimal.
    """
    base = df.where(F.col(value).isNotNull()).select(group, value, key)
    ranked = with_rank(base, [F.col(group).asc_nulls_first(), F.col(value).asc(), F.col(key).asc()], "_gr")
    bounds = (ranked.groupBy(F.col(group).alias("_g"))
              .agg(F.min("_gr").alias("_start"), F.count(F.lit(1)).alias("_gn")))
    # The one or two middle ranks of each group: joined on the unique rank, not the group.
    middle = bounds.select(F.explode(F.array_distinct(F.array(
        F.col("_start") + F.floor((F.col("_gn") - 1) / 2), F.col("_start") + F.floor(F.col("_gn") / 2)))).alias("_gr"))
    return ranked.join(middle, "_gr").groupBy(group).agg(F.avg(value).alias(out_col))
