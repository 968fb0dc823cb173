"""RFM segmentation: recency, frequency and monetary scores of 1 to 4.

Two scorings exist and are kept apart:

* **quantile scores** cut recency and spend at value quartiles (equal values always
  share a score) and score frequency by the quartile of its rank;
* **NTILE scores** split the ranked customers into four equal-count quarters (equal
  values may get different scores), as the SQL report does.

Both derive from one exact distributed ranking per metric (see ``ranking``), with
every tie broken by customer_id ascending.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.labels import SEGMENTS, ordinal, segment
from tillwise.functions.numeric import exact, month_number, month_start, pct
from tillwise.operators.ranking import coarse_place, ntile, quartile_values, with_place, with_ranks, write_and_read

MONEY_SUM = T.DecimalType(20, 2)
SCORE_COLUMNS = ["customer_id", "Recency", "Frequency", "Monetary", "R", "F", "M", "RFM_Score", "Segment"]


def rfm_base(stats: DataFrame) -> DataFrame:
    """Scored population: customers with a recency, and their three metrics."""
    return (stats.where(F.col("recency_days").isNotNull())
            .select("customer_id",
                    F.col("recency_days").cast("int").alias("Recency"),
                    F.col("num_orders").cast("bigint").alias("Frequency"),
                    F.col("total_spend").cast(MONEY_SUM).alias("Monetary")))


def rank_rfm(base: DataFrame) -> DataFrame:
    """Add ``r_rank`` (recency descending), ``f_rank`` (frequency ascending), ``m_rank``
    (spend ascending), all tie-broken by customer_id, and the population size ``n``.
    The three ranks come from one distributed sort of the stacked metrics."""
    return with_ranks(base, "customer_id", {"r_rank": -F.col("Recency"), "f_rank": F.col("Frequency"),
                                            "m_rank": F.col("Monetary")}, count_col="n")


def _ascending_rank(metric: str):
    """The rank column giving the ascending position of ``metric``'s values."""
    if metric == "Recency":
        return F.col("n") - F.col("r_rank") + 1
    return F.col("f_rank") if metric == "Frequency" else F.col("m_rank")


def _value_at(metric: str, position) -> F.Column:
    return F.max(F.when(_ascending_rank(metric) == position, F.col(metric)))


def quartile_edges(base: DataFrame) -> DataFrame:
    """Per ``month`` of ``base``, a struct ``edge`` of the recency, frequency and spend at its quartile
    positions. Equal frequencies are told apart by ``place``, which follows the customer id."""
    frequency = F.struct("Frequency", "place")
    r = quartile_values(base, "month", F.col("Recency"), F.col("Recency"), "r")
    f = quartile_values(base, "month", frequency, F.struct("Frequency", coarse_place()), "f")
    m = quartile_values(base, "month", F.col("Monetary"), F.floor(F.col("Monetary") / 16), "m")
    # One row per month.
    edges = write_and_read(r.join(f, "month").join(m, "month"), "quartiles")
    return edges.select("month", F.struct(*edges.columns[1:]).alias("edge"))


def _quartile(x, v1, v2, v3):
    return (F.lit(1) + F.when(x > v1, 1).otherwise(0) + F.when(x > v2, 1).otherwise(0)
            + F.when(x > v3, 1).otherwise(0))


def rfm_quantile_scores(base: DataFrame) -> DataFrame:
    """Quantile RFM scores per customer of :func:`rfm_base`.

    M = 1 + #{k : Monetary > v_M(k)}, R = 5 - (1 + #{k : Recency > v_R(k)}), and
    F = max(1, ceil(4 (r - 1) / (n - 1))) from the frequency rank r (1 when n = 1), which is
    1 + #{k : r > floor(k (n - 1) / 4) + 1}: one more than the quartile positions below r.
    """
    placed = with_place(base.select("customer_id", "Recency", "Frequency", "Monetary", F.lit(0).alias("month")),
                        "customer_id", "rfm-base")
    return _scored(placed, quartile_edges(placed), "customer_id")


def _scored(base: DataFrame, edges: DataFrame, *keep: str) -> DataFrame:
    """Scores of ``base`` against the :func:`quartile_edges` of its month; columns in ``keep`` come first."""
    edge = F.col("edge")
    quartile = lambda x, name: _quartile(x, *[edge[f"{name}{k}"] for k in (1, 2, 3)])
    scored = (base.join(F.broadcast(edges), "month")
              .select(*keep, "Recency", "Frequency", "Monetary",
                      (F.lit(5) - quartile(F.col("Recency"), "r")).cast("int").alias("R"),
                      quartile(F.struct("Frequency", "place"), "f").cast("int").alias("F"),
                      quartile(F.col("Monetary"), "m").cast("int").alias("M")))
    score = F.col("R") + F.col("F") + F.col("M")
    return (scored.withColumn("RFM_Score", score.cast("int"))
                  .withColumn("Segment", segment(F.col("RFM_Score"))))


def rfm_quantile_summary(scores: DataFrame) -> DataFrame:
    """Customers, mean spend and mean recency per segment, Champions to Lost."""
    g = scores.groupBy("Segment").agg(F.count(F.lit(1)).alias("Count"),
                                      F.sum("Monetary").alias("_m"),
                                      F.count("Monetary").alias("_mn"),
                                      F.avg(F.col("Recency").cast("double")).alias("Avg_Recency"))
    return (g.select("Segment", "Count",
                     F.try_divide(exact(F.col("_m")), exact(F.col("_mn"), 0)).cast("double").alias("Avg_Spend"),
                     "Avg_Recency")
             .orderBy(ordinal(F.col("Segment"), SEGMENTS)))


def rfm_ntile_scores(ranked: DataFrame) -> DataFrame:
    """Equal-count quarter scores per customer (recency descending, so recent buyers get 4)."""
    n = F.col("n")
    out = ranked.select(F.col("customer_id"),
                        F.col("Recency").alias("recency_days"),
                        F.col("Frequency").alias("frequency"),
                        F.col("Monetary").alias("monetary"),
                        ntile(F.col("r_rank"), n).alias("r_score"),
                        ntile(F.col("f_rank"), n).alias("f_score"),
                        ntile(F.col("m_rank"), n).alias("m_score"))
    return out.withColumn("segment", segment(F.col("r_score") + F.col("f_score") + F.col("m_score")))


def rfm_ntile_summary(scores: DataFrame) -> DataFrame:
    """Customers and mean recency, orders and spend per NTILE segment, highest spend first."""
    g = scores.groupBy("segment").agg(F.count(F.lit(1)).alias("num_customers"),
                                      F.sum("recency_days").alias("_r"), F.count("recency_days").alias("_rn"),
                                      F.sum("frequency").alias("_f"), F.count("frequency").alias("_fn"),
                                      F.sum("monetary").alias("_m"), F.count("monetary").alias("_mn"))

    def mean(s, c, places, scale):
        return F.round(F.try_divide(exact(F.col(s), scale), exact(F.col(c), 0)), places)

    return (g.select("segment", "num_customers",
                     mean("_r", "_rn", 0, 0).cast(T.DecimalType(20, 0)).alias("avg_recency"),
                     mean("_f", "_fn", 1, 0).cast(T.DecimalType(20, 1)).alias("avg_orders"),
                     mean("_m", "_mn", 2, 2).cast(T.DecimalType(20, 2)).alias("avg_spend"))
             .orderBy(F.col("avg_spend").desc()))


def rfm_quartile_edges(ranked: DataFrame) -> DataFrame:
    """Exact linearly interpolated quartiles (k/4, positions from 0) of each metric."""
    aggs = [F.max("n").alias("n")]
    for metric in ("Recency", "Frequency", "Monetary"):
        for k in (1, 2, 3):
            h_lo = F.floor(F.lit(k) * (F.col("n") - 1) / F.lit(4))
            aggs.append(_value_at(metric, h_lo + 1).alias(f"{metric}_{k}_lo"))
            aggs.append(F.coalesce(_value_at(metric, h_lo + 2), _value_at(metric, h_lo + 1)).alias(f"{metric}_{k}_hi"))
    one = ranked.agg(*aggs)
    rows = []
    for metric in ("Recency", "Frequency", "Monetary"):
        qs = []
        for k in (1, 2, 3):
            frac = ((F.lit(k) * (F.col("n") - 1)) % F.lit(4)).cast(T.DecimalType(3, 0)) / F.lit(4).cast(T.DecimalType(3, 0))
            lo = F.col(f"{metric}_{k}_lo").cast(T.DecimalType(22, 2))
            hi = F.col(f"{metric}_{k}_hi").cast(T.DecimalType(22, 2))
            qs.append((lo + frac * (hi - lo)).cast("double").alias(f"q{k}"))
        rows.append(F.struct(F.lit(metric.lower()).alias("metric"),
                             F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), *qs))
    return one.select(F.explode(F.array(*rows)).alias("e")).select("e.*")


def rfm_cell_counts(scores: DataFrame) -> DataFrame:
    """Customers and spend per observed (R, F, M) combination, with its segment."""
    return (scores.groupBy("R", "F", "M")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.sum("Monetary").cast(MONEY_SUM).alias("total_monetary"))
            .withColumn("Segment", segment(F.col("R") + F.col("F") + F.col("M"))))


def segment_by_region(scores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers, spend and within-region share per (shopper region, segment)."""
    j = scores.select("customer_id", "Segment", "Monetary").join(
        shoppers.select("customer_id", "region"), "customer_id", "inner")
    g = j.groupBy("region", "Segment").agg(F.count(F.lit(1)).alias("num_customers"),
                                           F.sum("Monetary").cast(MONEY_SUM).alias("total_spend"))
    # The window holds one region's segments (at most five rows per region).
    region_total = F.sum("num_customers").over(Window.partitionBy("region"))
    return g.withColumn("share_pct", pct(F.col("num_customers"), region_total, scale=0))


def segment_by_loyalty_tier(scores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers and mean RFM score per (loyalty tier, segment)."""
    j = scores.select("customer_id", "Segment", "RFM_Score").join(
        shoppers.select("customer_id", "loyalty_tier"), "customer_id", "inner")
    return j.groupBy("loyalty_tier", "Segment").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.avg(F.col("RFM_Score").cast("double")).alias("avg_score"))


def segment_tier_crosstab(scores: DataFrame, bins: DataFrame) -> DataFrame:
    """Customers and spend per (RFM segment, spend bin); a null bin is its own group."""
    j = scores.select("customer_id", "Segment").join(
        bins.select("customer_id", "tier", "total_spend"), "customer_id", "inner")
    return j.groupBy("Segment", "tier").agg(F.count(F.lit(1)).alias("num_customers"),
                                            F.sum("total_spend").cast(MONEY_SUM).alias("total_spend"))


def segment_migration(before: DataFrame, now: DataFrame) -> DataFrame:
    """Customers per (earlier segment, current segment); 'New' for customers scored only now."""
    j = now.select("customer_id", F.col("Segment").alias("to_segment")).join(
        before.select("customer_id", F.col("Segment").alias("from_segment")), "customer_id", "left")
    return (j.withColumn("from_segment", F.coalesce(F.col("from_segment"), F.lit("New")))
             .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("num_customers")))


def customer_spans(priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of months over which a customer's purchases so far stayed the same, and for every
    month the ``latest`` sale of anyone by its end, from which recency counts.

    Purchases are first summed per customer and month, so what follows grows with customers
    and months only.
    """
    is_kept = F.col("returned") == 0
    monthly = write_and_read(
        priced.where(F.col("transaction_date").isNotNull())
        .groupBy("customer_id", month_number(F.col("transaction_date")).alias("month"))
        .agg(F.count_if(is_kept).alias("orders"), F.sum(F.when(is_kept, F.col("net_amount"))).alias("spend"),
             F.max(F.when(is_kept, F.col("transaction_date"))).alias("last"), F.max("transaction_date").alias("latest")),
        "customer-months")
    # One row per calendar month.
    latest = monthly.groupBy("month").agg(F.max("latest").alias("latest"))
    end = latest.agg(F.max("month")).scalar()
    until = F.coalesce(F.lead("month").over(Window.orderBy("month")) - 1, end)
    snapshots = latest.withColumn("until", until).select(F.explode(F.sequence("month", "until")).alias("month"), "latest")
    past = Window.partitionBy("customer_id").orderBy("month")
    known = (monthly.where((F.col("orders") > 0) & F.col("customer_id").isNotNull())
             .select("customer_id", F.col("month").alias("since"), F.coalesce(F.lead("month").over(past) - 1, end).alias("until"),
                     F.sum("orders").over(past).alias("Frequency"), F.max("last").over(past).alias("last"),
                     F.coalesce(F.sum("spend").over(past), F.lit(0)).cast(MONEY_SUM).alias("Monetary")))
    return with_place(known, "customer_id", "customer-spans"), write_and_read(snapshots, "month-ends")


def at_month_ends(spans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The scored population at every month end: each span once for every month it lasts."""
    return (spans.withColumn("month", F.explode(F.sequence("since", "until"))).join(F.broadcast(snapshots), "month")
            .select("month", "customer_id", "place", F.datediff("latest", "last").alias("Recency"), "Frequency", "Monetary"))


def segment_history(priced: DataFrame) -> DataFrame:
    """From which month to which each customer was in which segment, judged at every month end
    by the quantile scores of all customers known by then."""
    spans, snapshots = customer_spans(priced)
    edges = quartile_edges(at_month_ends(spans, snapshots))
    # Spans are dealt by customer before their months are listed: the months stay where they are.
    scores = _scored(at_month_ends(spans.repartition("customer_id"), snapshots), edges, "month", "customer_id")
    # Without gaps between a customer's months, month minus position within a segment is fixed in a run.
    position = F.row_number().over(Window.partitionBy("customer_id", "Segment").orderBy("month"))
    label = lambda month: F.date_format(month_start(month), "yyyy-MM")
    return (scores.select("customer_id", "Segment", "month").withColumn("run", F.col("month") - position)
            .groupBy("customer_id", "Segment", "run")
            .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).cast("int").alias("num_months"))
            .select("customer_id", "Segment", label(F.col("first")).alias("from_month"), label(F.col("last")).alias("to_month"),
                    "num_months"))


AS_OF_DEFAULT = "2024-06-30"
