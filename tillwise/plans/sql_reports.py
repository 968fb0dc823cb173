"""The eight reporting queries as Spark SQL over declared, typed views.

``run_sql_reports`` registers these temporary views and runs each statement:

* ``purchases`` - current priced purchases (latest delivery per transaction_id);
* ``customers`` - the shoppers table with its declared types;
* ``customer_stats`` - per-customer features with recency from the snapshot date;
* ``rfm_ntile_scores`` - equal-count RFM quarters from the distributed ranking (a
  SQL ``NTILE`` window without a partition would run in a single task).

Grand totals are scalar subqueries, never windows over the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTHLY_REVENUE = """
SELECT date_format(transaction_date, 'yyyy-MM') AS month,
       count(DISTINCT transaction_id) AS num_transactions,
       count(DISTINCT customer_id) AS unique_buyers,
       CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS net_revenue
FROM purchases WHERE returned = 0
GROUP BY 1 ORDER BY 1"""

CATEGORY_PERFORMANCE = """
SELECT category, count(*) AS num_orders,
       CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(try_divide(CAST(sum(unit_price) AS DECIMAL(22,2)), CAST(count(unit_price) AS DECIMAL(22,0))), 2) AS DECIMAL(12,2)) AS avg_unit_price,
       CAST(round(try_divide(CAST(sum(net_amount) AS DECIMAL(22,2)) * CAST(100 AS DECIMAL(3,0)),
                             CAST((SELECT sum(net_amount) FROM purchases) AS DECIMAL(22,2))), 1) AS DOUBLE) AS revenue_share_pct
FROM purchases GROUP BY category ORDER BY total_revenue DESC"""

FREQUENCY_SEGMENTS = """
WITH counts AS (
  SELECT customer_id, count(*) AS txn_count FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id),
typed AS (
  SELECT CASE WHEN txn_count = 1 THEN 'One-Time' WHEN txn_count BETWEEN 2 AND 5 THEN 'Repeat (2-5)'
              ELSE 'Loyal (6+)' END AS customer_type, txn_count FROM counts)
SELECT customer_type, count(*) AS num_customers,
       CAST(round(try_divide(CAST(sum(txn_count) AS DECIMAL(22,0)), CAST(count(*) AS DECIMAL(22,0))), 1) AS DOUBLE) AS avg_orders,
       CAST(round(try_divide(CAST(count(*) AS DECIMAL(22,0)) * CAST(100 AS DECIMAL(3,0)),
                             CAST((SELECT count(*) FROM counts) AS DECIMAL(22,0))), 1) AS DOUBLE) AS share_pct
FROM typed GROUP BY customer_type ORDER BY num_customers DESC"""

CLV_REPORT = """
WITH per_customer AS (
  SELECT customer_id, count(*) AS num_orders, sum(net_amount) AS spend, count(net_amount) AS priced_orders,
         CASE WHEN max(transaction_date) IS NOT NULL
              THEN greatest(datediff(max(transaction_date), min(transaction_date)), 1) END AS tenure_days
  FROM purchases WHERE returned = 0 AND customer_id IS NOT NULL GROUP BY customer_id),
rounded AS (
  SELECT *, CAST(round(try_divide(CAST(spend AS DECIMAL(22,2)), CAST(priced_orders AS DECIMAL(22,0))), 2) AS DECIMAL(14,2)) AS avg_order
  FROM per_customer)
SELECT r.customer_id, c.loyalty_tier, c.region, r.num_orders,
       CAST(round(r.spend, 2) AS DECIMAL(20,2)) AS total_spend, r.avg_order,
       CAST(round(try_divide(CAST(r.avg_order * CAST(r.num_orders AS DECIMAL(20,0)) * CAST(1095 AS DECIMAL(6,0)) AS DECIMAL(30,2)),
                             CAST(r.tenure_days AS DECIMAL(10,0))), 2) AS DECIMAL(24,2)) AS clv_3yr
FROM rounded r JOIN customers c ON c.customer_id = r.customer_id
ORDER BY clv_3yr DESC"""

RFM_SEGMENTS = """
SELECT segment, count(*) AS num_customers,
       CAST(round(try_divide(CAST(sum(recency_days) AS DECIMAL(22,0)), CAST(count(recency_days) AS DECIMAL(22,0))), 0) AS DECIMAL(20,0)) AS avg_recency,
       CAST(round(try_divide(CAST(sum(frequency) AS DECIMAL(22,0)), CAST(count(frequency) AS DECIMAL(22,0))), 1) AS DECIMAL(20,1)) AS avg_orders,
       CAST(round(try_divide(CAST(sum(monetary) AS DECIMAL(22,2)), CAST(count(monetary) AS DECIMAL(22,0))), 2) AS DECIMAL(20,2)) AS avg_spend
FROM rfm_ntile_scores GROUP BY segment ORDER BY avg_spend DESC"""

SPEND_TIERS = """
WITH tiers AS (
  SELECT total_spend,
         CASE WHEN total_spend < 150 THEN '1_Budget (<$150)'
              WHEN total_spend BETWEEN 150 AND 499 THEN '2_Mid-Range ($150-$500)'
              WHEN total_spend BETWEEN 500 AND 1199 THEN '3_High-Value ($500-$1.2K)'
              ELSE '4_Premium (>$1.2K)' END AS spend_tier
  FROM customer_stats)
SELECT spend_tier, count(*) AS num_customers,
       CAST(round(try_divide(CAST(sum(total_spend) AS DECIMAL(22,2)), CAST(count(*) AS DECIMAL(22,0))), 2) AS DECIMAL(20,2)) AS avg_spend,
       CAST(sum(total_spend) AS DECIMAL(20,2)) AS tier_revenue,
       CAST(round(try_divide(CAST(sum(total_spend) AS DECIMAL(22,2)) * CAST(100 AS DECIMAL(3,0)),
                             CAST((SELECT sum(total_spend) FROM tiers) AS DECIMAL(22,2))), 1) AS DOUBLE) AS revenue_share_pct
FROM tiers GROUP BY spend_tier ORDER BY spend_tier"""

CHURN_RISK = """
SELECT s.customer_id, s.last_order AS last_txn, s.num_orders AS total_orders, s.total_spend,
       s.recency_days AS days_since, c.loyalty_tier, c.region
FROM customer_stats s JOIN customers c ON c.customer_id = s.customer_id
WHERE s.recency_days > 90
ORDER BY s.total_spend DESC"""

REGION_CATEGORY_REVENUE = """
WITH per_customer AS (
  SELECT customer_id, category, sum(net_amount) AS net FROM purchases WHERE returned = 0
  GROUP BY customer_id, category)
SELECT c.region, p.category, CAST(round(sum(p.net), 2) AS DECIMAL(20,2)) AS revenue
FROM per_customer p JOIN customers c ON c.customer_id = p.customer_id
GROUP BY c.region, p.category
ORDER BY c.region, revenue DESC"""

SQL_REPORTS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "category_performance": CATEGORY_PERFORMANCE,
    "frequency_segments": FREQUENCY_SEGMENTS,
    "clv_report": CLV_REPORT,
    "rfm_ntile_summary": RFM_SEGMENTS,
    "spend_tier_summary": SPEND_TIERS,
    "churn_risk": CHURN_RISK,
    "region_category_revenue": REGION_CATEGORY_REVENUE,
}


def register_views(shoppers: DataFrame, purchases: DataFrame) -> None:
    """Declare the typed views the SQL reports read."""
    from tillwise.operators import lifetime, rfm
    from tillwise.operators.current import current_purchases, price_purchases
    from tillwise.operators.ranking import write_and_read
    # Most statements read the purchases, some twice: finding the latest deliveries is done once.
    priced = write_and_read(price_purchases(current_purchases(purchases)), "report-purchases")
    stats = write_and_read(lifetime.customer_stats(priced), "report-customers")
    priced.createOrReplaceTempView("purchases")
    shoppers.createOrReplaceTempView("customers")
    stats.createOrReplaceTempView("customer_stats")
    rfm.rfm_ntile_scores(rfm.rank_rfm(rfm.rfm_base(stats))).createOrReplaceTempView("rfm_ntile_scores")


def run_sql_reports(spark: SparkSession, shoppers: DataFrame, purchases: DataFrame, out_dir: str) -> DataFrame:
    """Run every SQL report, save each result under ``out_dir/<report>``, and return
    one row per report with its row count, read from the saved results."""
    register_views(shoppers, purchases)
    counts = []
    for name, sql in SQL_REPORTS.items():
        path = f"{out_dir}/{name}"
        spark.sql(sql).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows"))
                      .select(F.lit(name).alias("report"), "num_rows", F.lit(path).alias("path")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
