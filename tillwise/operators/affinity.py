"""Which categories the same customers buy, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.current import kept


def category_affinity(purchases: DataFrame) -> DataFrame:
    """Per ordered pair of categories: customers who bought both, confidence and lift.

    ``purchases`` are current, with clean categories. Confidence is the share of the first
    category's customers who also buy the second; lift compares it with the share among all
    customers. Each customer counts once per category, however often they buy, so what is
    paired is one short list per customer.
    """
    lists = (kept(purchases).where(F.col("customer_id").isNotNull() & F.col("category").isNotNull())
             .groupBy("customer_id").agg(F.sort_array(F.collect_set("category")).alias("bought")))
    # A pair of a category with itself counts its customers, and the empty pair all customers.
    one = lists.select(F.explode(F.concat(F.array(F.lit(None).cast("string")), "bought")).alias("a"), "bought")
    pairs = one.select("a", F.explode(F.when(F.col("a").isNull(), F.array(F.lit(None).cast("string")))
                                      .otherwise(F.filter("bought", lambda b: b >= F.col("a")))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    everyone = counts.where(F.col("a").isNull()).select("n").scalar()
    single = counts.where(F.col("a") == F.col("b"))
    first, second = single.select(F.col("a").alias("category"), F.col("n").alias("_first")), single.select(
        F.col("a").alias("other_category"), F.col("n").alias("_second"))
    both = counts.where(F.col("a") < F.col("b")).select("n", F.inline(F.array(
        F.struct(F.col("a").alias("category"), F.col("b").alias("other_category")),
        F.struct(F.col("b").alias("category"), F.col("a").alias("other_category")))))
    n = F.col("n").cast("double")
    return (both.join(first, "category").join(second, "other_category")
            .select("category", "other_category", F.col("n").alias("customers_both"), (n / F.col("_first")).alias("confidence"),
                    (n * everyone / (F.col("_first").cast("double") * F.col("_second"))).alias("lift")))
