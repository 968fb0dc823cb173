"""Reference SQL (DuckDB dialect) for the named reports, written independently of the
DataFrame code so the two can be compared on the same tables.

Each constant is a complete query over views named after the tables (``purchases``,
``shoppers``, ``purchase_feed``, ``category_prices``). Ratios that are rounded half up
are computed on whole cents with integer arithmetic, so they are exact; unrounded means
are one division of whole cents by a whole count, so they are correctly rounded doubles.
"""

from __future__ import annotations


def _q(num: str, den: str, places: int, mult: int = 1) -> str:
    """Half-up rounding of mult * num / den, as an integer count of 10**-places units.
    ``num`` and ``den`` are exact values with at most two decimals."""
    x = f"(CAST(round(({num}) * 100) AS HUGEINT) * {mult * 10 ** places})"
    y = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (f"(CASE WHEN {y} = 0 THEN NULL ELSE sign({x}) * sign({y}) * "
            f"((2 * abs({x}) + abs({y})) // (2 * abs({y}))) END)")


def ratio_double(num: str, den: str, places: int, mult: int = 1) -> str:
    return f"(CAST({_q(num, den, places, mult)} AS DOUBLE) / {10 ** places})"


def ratio_decimal(num: str, den: str, places: int, decimal_type: str, mult: int = 1) -> str:
    scale = "" if places == 0 else f" * 0.{'0' * (places - 1)}1"
    return f"CAST(CAST({_q(num, den, places, mult)} AS DECIMAL(38,0)){scale} AS {decimal_type})"


def pct(num: str, den: str, places: int = 1) -> str:
    return ratio_double(num, den, places, mult=100)


MONTH = "strftime(transaction_date, '%Y-%m')"

CURRENT_CTE = """cur AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)"""

PRICED_CTE = CURRENT_CTE + """,
tot AS (SELECT *, TRY_CAST(round(unit_price * quantity * (1 - discount), 2) AS DECIMAL(10,2)) AS total_amount FROM cur),
p AS (SELECT *, CASE WHEN returned = 0 THEN total_amount WHEN returned = 1 THEN CAST(0 AS DECIMAL(10,2)) END AS net_amount FROM tot),
k AS (SELECT * FROM p WHERE returned = 0)"""

STATS_CTE = PRICED_CTE + """,
snap AS (SELECT max(transaction_date) AS snap FROM cur),
agg AS (SELECT customer_id, sum(net_amount) AS s, count(*) AS num_orders, count(net_amount) AS cn,
               min(transaction_date) AS first_order, max(transaction_date) AS last_order
        FROM k WHERE customer_id IS NOT NULL GROUP BY customer_id),
stats AS (SELECT customer_id, CAST(coalesce(s, 0) AS DECIMAL(20,2)) AS total_spend, num_orders,
                 CAST(round(s * 100) AS DOUBLE) / CAST(cn * 100 AS DOUBLE) AS avg_order, first_order, last_order,
                 CAST(CASE WHEN last_order IS NOT NULL THEN greatest(datediff('day', first_order, last_order), 1) END AS INTEGER) AS tenure_days,
                 CAST(datediff('day', last_order, (SELECT snap FROM snap)) AS INTEGER) AS recency_days
          FROM agg),
st AS (SELECT *, CAST(num_orders AS DOUBLE) / (CAST(tenure_days AS DOUBLE) / 365.0) AS freq_yr FROM stats)"""

SEGMENT_OF = """CASE WHEN {s} >= 10 THEN 'Champions' WHEN {s} >= 7 THEN 'Loyal' WHEN {s} >= 5 THEN 'Potential'
     WHEN {s} >= 3 THEN 'At Risk' ELSE 'Lost' END"""


def _quantile_scores_cte(stats_source: str) -> str:
    """CTE chain ending in ``qs``: quantile RFM scores over ``stats_source``."""
    seg = SEGMENT_OF.format(s="(R + F + M)")
    return f""",
base AS (SELECT customer_id, recency_days AS Recency, num_orders AS Frequency, total_spend AS Monetary
         FROM {stats_source} WHERE recency_days IS NOT NULL),
nn AS (SELECT count(*) AS n FROM base),
ro AS (SELECT Recency, row_number() OVER (ORDER BY Recency) AS pos FROM base),
mo AS (SELECT Monetary, row_number() OVER (ORDER BY Monetary) AS pos FROM base),
cut AS (SELECT
  (SELECT Recency FROM ro WHERE pos = (SELECT floor(1 * (n - 1) / 4) + 1 FROM nn)) AS r1,
  (SELECT Recency FROM ro WHERE pos = (SELECT floor(2 * (n - 1) / 4) + 1 FROM nn)) AS r2,
  (SELECT Recency FROM ro WHERE pos = (SELECT floor(3 * (n - 1) / 4) + 1 FROM nn)) AS r3,
  (SELECT Monetary FROM mo WHERE pos = (SELECT floor(1 * (n - 1) / 4) + 1 FROM nn)) AS m1,
  (SELECT Monetary FROM mo WHERE pos = (SELECT floor(2 * (n - 1) / 4) + 1 FROM nn)) AS m2,
  (SELECT Monetary FROM mo WHERE pos = (SELECT floor(3 * (n - 1) / 4) + 1 FROM nn)) AS m3),
fr AS (SELECT customer_id, row_number() OVER (ORDER BY Frequency, customer_id) AS r FROM base),
sc AS (SELECT b.customer_id, b.Recency, b.Frequency, b.Monetary,
  CAST(5 - (1 + (b.Recency > c.r1)::INT + (b.Recency > c.r2)::INT + (b.Recency > c.r3)::INT) AS INTEGER) AS R,
  CAST(CASE WHEN nn.n = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0 * (fr.r - 1) / (nn.n - 1)) AS BIGINT)) END AS INTEGER) AS F,
  CAST(1 + (b.Monetary > c.m1)::INT + (b.Monetary > c.m2)::INT + (b.Monetary > c.m3)::INT AS INTEGER) AS M
  FROM base b JOIN fr USING (customer_id) CROSS JOIN cut c CROSS JOIN nn),
qs AS (SELECT customer_id, Recency, Frequency, CAST(Monetary AS DECIMAL(20,2)) AS Monetary, R, F, M,
              CAST(R + F + M AS INTEGER) AS RFM_Score, {seg} AS Segment FROM sc)"""


QUANTILE_SCORES_CTE = STATS_CTE + _quantile_scores_cte("st")

SPEND_BIN_OF = """CASE WHEN total_spend <= 0 THEN NULL WHEN total_spend <= 150 THEN 'Budget' || chr(10) || '<$150'
     WHEN total_spend <= 500 THEN 'Mid-Range' || chr(10) || '$150-$500'
     WHEN total_spend <= 1200 THEN 'High-Value' || chr(10) || '$500-$1.2K'
     ELSE 'Premium' || chr(10) || '>$1.2K' END"""

SPEND_TIER_OF = """CASE WHEN total_spend < 150 THEN '1_Budget (<$150)'
     WHEN total_spend BETWEEN 150 AND 499 THEN '2_Mid-Range ($150-$500)'
     WHEN total_spend BETWEEN 500 AND 1199 THEN '3_High-Value ($500-$1.2K)'
     ELSE '4_Premium (>$1.2K)' END"""

FREQUENCY_CTE = CURRENT_CTE + """,
cf AS (SELECT customer_id, count(*) AS txn_count,
              CASE WHEN count(*) = 1 THEN 'One-Time' WHEN count(*) <= 5 THEN 'Repeat (2-5)' ELSE 'Loyal (6+)' END AS type
       FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

STATS_COLUMNS = ("customer_id, total_spend, num_orders, avg_order, first_order, last_order, "
                 "tenure_days, recency_days, freq_yr")

# ---------------------------------------------------------------------------- loading

LOAD_SHOPPERS_SQL = "SELECT customer_id, age, gender, region, signup_date, loyalty_tier FROM shoppers"

LOAD_PURCHASES_SQL = """SELECT transaction_id, customer_id, transaction_date, category, quantity, unit_price,
       discount, channel, returned, loaded_at FROM purchases"""

PRICED_PURCHASES_SQL = f"""WITH {PRICED_CTE}
SELECT transaction_id, customer_id, transaction_date, category, quantity, unit_price, discount, channel,
       returned, loaded_at, total_amount, net_amount FROM p"""

CURRENT_PURCHASES_SQL = f"""WITH {CURRENT_CTE}
SELECT transaction_id, customer_id, transaction_date, category, quantity, unit_price, discount, channel,
       returned, loaded_at FROM cur"""

TABLE_COUNTS_SQL = """SELECT (SELECT count(*) FROM shoppers) AS num_customers,
       count(DISTINCT transaction_id) AS num_transactions, count(*) AS num_records FROM purchases"""

KEY_VIOLATIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT 'duplicate_transaction_id' AS rule, transaction_id AS key, count(*) AS num_rows
  FROM purchases GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_customer_id', customer_id, count(*) FROM shoppers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'null_customer_key', NULL, count(*) FROM shoppers WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'orphan_customer_id', customer_id, count(*) FROM cur
  WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = cur.customer_id)
  GROUP BY customer_id"""

# ---------------------------------------------------------------------------- revenue

MONTHLY_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT {MONTH} AS month, count(DISTINCT transaction_id) AS num_transactions,
       count(DISTINCT customer_id) AS unique_buyers,
       CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS net_revenue
FROM k GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_SERIES_SQL = f"""WITH {PRICED_CTE}
SELECT {MONTH} AS month, CAST(sum(net_amount) AS DECIMAL(20,2)) AS net_amount,
       CAST(date_trunc('month', transaction_date) AS DATE) AS month_dt
FROM k WHERE transaction_date IS NOT NULL GROUP BY 1, 3 ORDER BY 1"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {PRICED_CTE}
SELECT category, count(*) AS num_orders,
       CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS total_revenue,
       {ratio_decimal('sum(unit_price)', 'count(unit_price)', 2, 'DECIMAL(12,2)')} AS avg_unit_price,
       {pct('sum(net_amount)', '(SELECT sum(net_amount) FROM p)')} AS revenue_share_pct
FROM p GROUP BY category"""

CATEGORY_NET_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT category, CAST(sum(net_amount) AS DECIMAL(20,2)) AS net_amount,
       '$' || CAST(CAST({_q('sum(net_amount)', '1000', 1)} AS DECIMAL(38,0)) * 0.1 AS VARCHAR) || 'K' AS label
FROM k WHERE category IS NOT NULL GROUP BY category"""

CHANNEL_MIX_SQL = f"""WITH {PRICED_CTE},
kc AS (SELECT * FROM k WHERE channel IS NOT NULL)
SELECT channel, count(*) AS num_transactions, {pct('count(*)', '(SELECT count(*) FROM kc)')} AS share_pct
FROM kc GROUP BY channel"""

CHANNEL_REVENUE_SHARE_SQL = f"""WITH {PRICED_CTE}
SELECT channel, CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS net_revenue,
       {pct('sum(net_amount)', '(SELECT sum(net_amount) FROM k)')} AS revenue_share_pct
FROM k GROUP BY channel"""

REGION_CATEGORY_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT s.region, k.category, CAST(round(sum(k.net_amount), 2) AS DECIMAL(20,2)) AS revenue
FROM k JOIN shoppers s ON s.customer_id = k.customer_id
GROUP BY 1, 2"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT {MONTH} AS month, category, count(DISTINCT transaction_id) AS num_transactions,
       CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS net_revenue
FROM k WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_CHANNEL_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT {MONTH} AS month, channel, count(DISTINCT transaction_id) AS num_transactions,
       CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS net_revenue
FROM k WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_REVENUE_BY_REGION_SQL = f"""WITH {PRICED_CTE}
SELECT {MONTH} AS month, s.region, count(*) AS num_transactions, count(DISTINCT k.customer_id) AS unique_buyers,
       CAST(round(sum(k.net_amount), 2) AS DECIMAL(20,2)) AS net_revenue
FROM k JOIN shoppers s ON s.customer_id = k.customer_id
WHERE k.transaction_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_REVENUE_GROWTH_SQL = f"""WITH {PRICED_CTE},
m AS (SELECT {MONTH} AS month, CAST(round(sum(net_amount), 2) AS DECIMAL(20,2)) AS net_revenue
      FROM k WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.net_revenue, b.net_revenue AS prev_net_revenue,
       {pct('a.net_revenue - b.net_revenue', 'b.net_revenue')} AS growth_pct
FROM m a LEFT JOIN m b
  ON CAST(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE) = CAST(strptime(b.month || '-01', '%Y-%m-%d') AS DATE)
ORDER BY 1"""

MONTHLY_AVERAGE_ORDER_VALUE_SQL = f"""WITH {PRICED_CTE}
SELECT {MONTH} AS month, count(*) AS num_transactions,
       {ratio_decimal('sum(net_amount)', 'count(net_amount)', 2, 'DECIMAL(20,2)')} AS avg_order_value
FROM k WHERE transaction_date IS NOT NULL GROUP BY 1"""

TOP_CATEGORY_PER_REGION_SQL = f"""WITH {PRICED_CTE},
rc AS (SELECT s.region, k.category, CAST(round(sum(k.net_amount), 2) AS DECIMAL(20,2)) AS revenue
       FROM k JOIN shoppers s ON s.customer_id = k.customer_id
       WHERE s.region IS NOT NULL AND k.category IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST, category) AS rn,
                  sum(revenue) OVER (PARTITION BY region) AS total FROM rc)
SELECT region, category, revenue, {pct('revenue', 'total')} AS region_share_pct FROM ranked WHERE rn = 1"""

RETURN_RATE_BY_CATEGORY_SQL = f"""WITH {CURRENT_CTE}
SELECT category, count(*) AS num_orders, count(*) FILTER (WHERE returned = 1) AS num_returned,
       {pct('count(*) FILTER (WHERE returned = 1)', 'count(*)')} AS return_rate_pct
FROM cur WHERE returned IN (0, 1) GROUP BY category"""

RETURN_RATE_BY_MONTH_SQL = f"""WITH {CURRENT_CTE}
SELECT {MONTH} AS month, count(*) AS num_orders, count(*) FILTER (WHERE returned = 1) AS num_returned,
       {pct('count(*) FILTER (WHERE returned = 1)', 'count(*)')} AS return_rate_pct
FROM cur WHERE returned IN (0, 1) AND transaction_date IS NOT NULL GROUP BY 1"""

# ---------------------------------------------------------------------------- repeat purchases

CUSTOMER_FREQUENCY_SQL = f"WITH {FREQUENCY_CTE} SELECT customer_id, txn_count, type FROM cf"

FREQUENCY_SEGMENTS_SQL = f"""WITH {FREQUENCY_CTE}
SELECT type AS customer_type, count(*) AS num_customers,
       {ratio_double('sum(txn_count)', 'count(*)', 1)} AS avg_orders,
       {pct('count(*)', '(SELECT count(*) FROM cf)')} AS share_pct
FROM cf GROUP BY type"""

REPEAT_RATE_SQL = f"""WITH {FREQUENCY_CTE}
SELECT count(*) AS num_customers, count(*) FILTER (WHERE txn_count > 1) AS num_repeat,
       {pct('count(*) FILTER (WHERE txn_count > 1)', 'count(*)')} AS repeat_rate_pct
FROM cf"""

# ---------------------------------------------------------------------------- lifetime value

SNAPSHOT_DATE_SQL = f"WITH {CURRENT_CTE} SELECT max(transaction_date) AS snap FROM cur"

CUSTOMER_STATS_SQL = f"WITH {STATS_CTE} SELECT {STATS_COLUMNS} FROM st"

CLV_CTE = STATS_CTE + """,
clv AS (SELECT *, round_even(avg_order * freq_yr * 3.0 * 100.0, 0) / 100.0 AS clv FROM st)"""

CUSTOMER_CLV_SQL = f"WITH {CLV_CTE} SELECT {STATS_COLUMNS}, clv FROM clv"

CLV_REPORT_CTE = PRICED_CTE + f""",
c AS (SELECT customer_id, count(*) AS num_orders, sum(net_amount) AS s, count(net_amount) AS cn,
             min(transaction_date) AS f, max(transaction_date) AS l
      FROM k WHERE customer_id IS NOT NULL GROUP BY customer_id),
a AS (SELECT *, {ratio_decimal('s', 'cn', 2, 'DECIMAL(14,2)')} AS avg_order,
             CASE WHEN l IS NOT NULL THEN greatest(datediff('day', f, l), 1) END AS tenure FROM c),
report AS (SELECT a.customer_id, sh.loyalty_tier, sh.region, a.num_orders,
                  CAST(round(a.s, 2) AS DECIMAL(20,2)) AS total_spend, a.avg_order,
                  {ratio_decimal('a.avg_order * a.num_orders * 1095', 'a.tenure', 2, 'DECIMAL(24,2)')} AS clv_3yr
           FROM a JOIN shoppers sh ON sh.customer_id = a.customer_id)"""

CLV_REPORT_SQL = f"WITH {CLV_REPORT_CTE} SELECT * FROM report"

TOP_CUSTOMERS_BY_CLV_SQL = f"""WITH {CLV_CTE}
SELECT customer_id, total_spend, num_orders, clv FROM clv WHERE clv IS NOT NULL
ORDER BY clv DESC, customer_id LIMIT 10"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spend, num_orders, last_order
FROM st ORDER BY total_spend DESC, customer_id LIMIT 10"""

CHURN_CTE = STATS_CTE + """,
churn AS (SELECT st.customer_id, st.last_order AS last_txn, st.num_orders AS total_orders, st.total_spend,
                 st.recency_days AS days_since, sh.loyalty_tier, sh.region
          FROM st JOIN shoppers sh ON sh.customer_id = st.customer_id WHERE st.recency_days > 90)"""

CHURN_RISK_SQL = f"WITH {CHURN_CTE} SELECT * FROM churn"

CHURN_RISK_BY_REGION_SQL = f"""WITH {CHURN_CTE}
SELECT region, loyalty_tier, count(*) AS at_risk_customers, CAST(sum(total_spend) AS DECIMAL(20,2)) AS at_risk_spend,
       {ratio_decimal('sum(days_since)', 'count(days_since)', 1, 'DECIMAL(20,1)')} AS avg_days_since
FROM churn GROUP BY 1, 2"""

CLV_BY_LOYALTY_TIER_SQL = f"""WITH {CLV_REPORT_CTE},
med AS (SELECT loyalty_tier, quantile_cont(CAST(clv_3yr * 100 AS BIGINT), 0.5) AS mc FROM report
        WHERE clv_3yr IS NOT NULL GROUP BY 1)
SELECT r.loyalty_tier, count(*) AS num_customers,
       {ratio_decimal('sum(r.clv_3yr)', 'count(r.clv_3yr)', 2, 'DECIMAL(24,2)')} AS avg_clv_3yr,
       CAST(sum(r.total_spend) AS DECIMAL(20,2)) AS total_spend,
       CAST(CAST(any_value(sign(m.mc) * floor(abs(m.mc) + 0.5)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS median_clv_3yr
FROM report r LEFT JOIN med m ON r.loyalty_tier IS NOT DISTINCT FROM m.loyalty_tier
GROUP BY r.loyalty_tier"""

LOYALTY_TIER_REVENUE_SQL = f"""WITH {STATS_CTE},
j AS (SELECT sh.loyalty_tier, st.total_spend FROM st JOIN shoppers sh ON sh.customer_id = st.customer_id)
SELECT loyalty_tier, count(*) AS num_customers, CAST(sum(total_spend) AS DECIMAL(20,2)) AS total_spend,
       {ratio_decimal('sum(total_spend)', 'count(*)', 2, 'DECIMAL(20,2)')} AS avg_spend,
       {pct('sum(total_spend)', '(SELECT sum(total_spend) FROM j)')} AS revenue_share_pct
FROM j GROUP BY 1"""

SIGNUP_TO_FIRST_PURCHASE_SQL = f"""WITH {STATS_CTE}
SELECT sh.customer_id, sh.signup_date, st.first_order,
       CAST(datediff('day', sh.signup_date, st.first_order) AS INTEGER) AS days_to_first_order
FROM shoppers sh JOIN st ON st.customer_id = sh.customer_id
WHERE sh.signup_date IS NOT NULL AND st.first_order IS NOT NULL"""

REVENUE_CONCENTRATION_SQL = f"""WITH {STATS_CTE},
r AS (SELECT total_spend, row_number() OVER (ORDER BY total_spend DESC, customer_id) AS rk,
             count(*) OVER () AS n FROM st),
f AS (SELECT * FROM (VALUES (0.01), (0.10), (0.20)) t(fr)),
x AS (SELECT f.fr, CAST(ceil(f.fr * (SELECT count(*) FROM st)) AS BIGINT) AS top_customers FROM f)
SELECT CAST(x.fr AS DOUBLE) AS top_fraction, x.top_customers,
       CAST(coalesce((SELECT sum(total_spend) FROM r WHERE rk <= x.top_customers), 0) AS DECIMAL(20,2)) AS top_spend,
       {ratio_double('(SELECT sum(total_spend) FROM r WHERE rk <= x.top_customers)', '(SELECT sum(total_spend) FROM st)', 2, 100)} AS revenue_share_pct
FROM x"""

# ---------------------------------------------------------------------------- RFM

RFM_QUANTILE_SCORES_SQL = f"WITH {QUANTILE_SCORES_CTE} SELECT * FROM qs"

RFM_QUANTILE_SUMMARY_SQL = f"""WITH {QUANTILE_SCORES_CTE}
SELECT Segment, count(*) AS Count,
       CAST(round(sum(Monetary) * 100) AS DOUBLE) / CAST(count(Monetary) * 100 AS DOUBLE) AS Avg_Spend,
       avg(CAST(Recency AS DOUBLE)) AS Avg_Recency
FROM qs GROUP BY Segment"""

NTILE_CTE = STATS_CTE + f""",
nb AS (SELECT customer_id, recency_days, num_orders AS frequency, total_spend AS monetary FROM st
       WHERE recency_days IS NOT NULL),
nt AS (SELECT customer_id, recency_days, frequency, CAST(monetary AS DECIMAL(20,2)) AS monetary,
              CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
              CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
              CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM nb),
ns AS (SELECT *, {SEGMENT_OF.format(s='(r_score + f_score + m_score)')} AS segment FROM nt)"""

RFM_NTILE_SCORES_SQL = f"WITH {NTILE_CTE} SELECT * FROM ns"

RFM_NTILE_SUMMARY_SQL = f"""WITH {NTILE_CTE}
SELECT segment, count(*) AS num_customers,
       {ratio_decimal('sum(recency_days)', 'count(recency_days)', 0, 'DECIMAL(20,0)')} AS avg_recency,
       {ratio_decimal('sum(frequency)', 'count(frequency)', 1, 'DECIMAL(20,1)')} AS avg_orders,
       {ratio_decimal('sum(monetary)', 'count(monetary)', 2, 'DECIMAL(20,2)')} AS avg_spend
FROM ns GROUP BY segment"""

RFM_QUARTILE_EDGES_SQL = f"""WITH {STATS_CTE},
b AS (SELECT recency_days, num_orders, total_spend FROM st WHERE recency_days IS NOT NULL)
SELECT 'recency' AS metric, count(*) AS n,
       quantile_cont(CAST(recency_days AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(recency_days AS DOUBLE), 0.5) AS q2,
       quantile_cont(CAST(recency_days AS DOUBLE), 0.75) AS q3 FROM b
UNION ALL
SELECT 'frequency', count(*), quantile_cont(CAST(num_orders AS DOUBLE), 0.25), quantile_cont(CAST(num_orders AS DOUBLE), 0.5),
       quantile_cont(CAST(num_orders AS DOUBLE), 0.75) FROM b
UNION ALL
SELECT 'monetary', count(*), quantile_cont(CAST(total_spend AS DOUBLE), 0.25), quantile_cont(CAST(total_spend AS DOUBLE), 0.5),
       quantile_cont(CAST(total_spend AS DOUBLE), 0.75) FROM b"""

RFM_CELL_COUNTS_SQL = f"""WITH {QUANTILE_SCORES_CTE}
SELECT R, F, M, count(*) AS num_customers, CAST(sum(Monetary) AS DECIMAL(20,2)) AS total_monetary,
       {SEGMENT_OF.format(s='(R + F + M)')} AS Segment
FROM qs GROUP BY R, F, M"""

AS_OF_STATS_CTE = PRICED_CTE + """,
pa AS (SELECT * FROM p WHERE transaction_date <= DATE '2024-06-30'),
snap_a AS (SELECT max(transaction_date) AS snap FROM pa),
agg_a AS (SELECT customer_id, sum(net_amount) AS s, count(*) AS num_orders,
                 min(transaction_date) AS first_order, max(transaction_date) AS last_order
          FROM pa WHERE returned = 0 AND customer_id IS NOT NULL GROUP BY customer_id),
st_a AS (SELECT customer_id, CAST(coalesce(s, 0) AS DECIMAL(20,2)) AS total_spend, num_orders,
                CAST(datediff('day', last_order, (SELECT snap FROM snap_a)) AS INTEGER) AS recency_days FROM agg_a)"""

RFM_SCORES_AS_OF_SQL = f"WITH {AS_OF_STATS_CTE}{_quantile_scores_cte('st_a')} SELECT * FROM qs"

SEGMENT_BY_REGION_SQL = f"""WITH {QUANTILE_SCORES_CTE},
j AS (SELECT sh.region, qs.Segment, qs.Monetary FROM qs JOIN shoppers sh ON sh.customer_id = qs.customer_id),
g AS (SELECT region, Segment, count(*) AS num_customers, CAST(sum(Monetary) AS DECIMAL(20,2)) AS total_spend FROM j GROUP BY 1, 2)
SELECT region, Segment, num_customers, total_spend,
       {pct('num_customers', 'sum(num_customers) OVER (PARTITION BY region)')} AS share_pct FROM g"""

SEGMENT_BY_LOYALTY_TIER_SQL = f"""WITH {QUANTILE_SCORES_CTE}
SELECT sh.loyalty_tier, qs.Segment, count(*) AS num_customers, avg(CAST(qs.RFM_Score AS DOUBLE)) AS avg_score
FROM qs JOIN shoppers sh ON sh.customer_id = qs.customer_id GROUP BY 1, 2"""

SEGMENT_TIER_CROSSTAB_SQL = f"""WITH {QUANTILE_SCORES_CTE},
bins AS (SELECT customer_id, total_spend, {SPEND_BIN_OF} AS tier FROM st)
SELECT qs.Segment, bins.tier, count(*) AS num_customers, CAST(sum(bins.total_spend) AS DECIMAL(20,2)) AS total_spend
FROM qs JOIN bins USING (customer_id) GROUP BY 1, 2"""

SEGMENT_MIGRATION_SQL = f"""WITH {QUANTILE_SCORES_CTE},
now AS (SELECT customer_id, Segment FROM qs),
before AS (WITH {AS_OF_STATS_CTE}{_quantile_scores_cte('st_a')} SELECT customer_id, Segment FROM qs)
SELECT coalesce(b.Segment, 'New') AS from_segment, n.Segment AS to_segment, count(*) AS num_customers
FROM now n LEFT JOIN before b USING (customer_id) GROUP BY 1, 2"""

# ---------------------------------------------------------------------------- spend tiers

SPEND_BINS_SQL = f"WITH {STATS_CTE} SELECT {STATS_COLUMNS}, {SPEND_BIN_OF} AS tier FROM st"

SPEND_BIN_SUMMARY_SQL = f"""WITH {STATS_CTE},
b AS (SELECT total_spend, {SPEND_BIN_OF} AS tier FROM st),
g AS (SELECT tier, count(*) AS Count, CAST(sum(total_spend) AS DECIMAL(20,2)) AS Revenue FROM b
      WHERE tier IS NOT NULL GROUP BY tier)
SELECT tier, Count, Revenue,
       round_even(CAST(Revenue AS DOUBLE) / CAST((SELECT sum(Revenue) FROM g) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 AS Rev_Share
FROM g"""

SPEND_TIERS_SQL = f"WITH {STATS_CTE} SELECT customer_id, total_spend, {SPEND_TIER_OF} AS spend_tier FROM st"

SPEND_TIER_SUMMARY_SQL = f"""WITH {STATS_CTE},
t AS (SELECT total_spend, {SPEND_TIER_OF} AS spend_tier FROM st)
SELECT spend_tier, count(*) AS num_customers,
       {ratio_decimal('sum(total_spend)', 'count(*)', 2, 'DECIMAL(20,2)')} AS avg_spend,
       CAST(sum(total_spend) AS DECIMAL(20,2)) AS tier_revenue,
       {pct('sum(total_spend)', '(SELECT sum(total_spend) FROM t)')} AS revenue_share_pct
FROM t GROUP BY 1 ORDER BY 1"""

SPEND_TIER_BY_REGION_SQL = f"""WITH {STATS_CTE}
SELECT sh.region, {SPEND_TIER_OF} AS spend_tier, count(*) AS num_customers,
       CAST(sum(st.total_spend) AS DECIMAL(20,2)) AS tier_revenue
FROM st JOIN shoppers sh ON sh.customer_id = st.customer_id GROUP BY 1, 2"""

# ---------------------------------------------------------------------------- activity over time

CUSTOMER_MONTHLY_SPEND_SQL = f"""WITH {PRICED_CTE}
SELECT customer_id, {MONTH} AS month, count(*) AS num_orders,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(20,2)) AS net_spend
FROM k WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2"""

MONTHS_CTE = PRICED_CTE + f""",
cm AS (SELECT DISTINCT customer_id, {MONTH} AS month FROM k
       WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
fm AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY 1),
cmf AS (SELECT cm.*, fm.first_month,
               (CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT))
               - (CAST(substr(first_month, 1, 4) AS INT) * 12 + CAST(substr(first_month, 6, 2) AS INT)) AS months_since
        FROM cm JOIN fm USING (customer_id))"""

COHORT_RETENTION_SQL = f"""WITH {MONTHS_CTE},
sizes AS (SELECT first_month, count(*) AS cohort_size FROM fm GROUP BY 1)
SELECT cmf.first_month AS cohort, CAST(months_since AS INTEGER) AS months_since, sizes.cohort_size,
       count(*) AS active_customers, {pct('count(*)', 'sizes.cohort_size')} AS retention_pct
FROM cmf JOIN sizes USING (first_month) GROUP BY 1, 2, 3"""

MONTHLY_NEW_VS_RETURNING_SQL = f"""WITH {MONTHS_CTE}
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month <> first_month) AS returning_customers
FROM cmf GROUP BY 1"""

INTER_PURCHASE_GAPS_SQL = f"""WITH {PRICED_CTE},
r AS (SELECT customer_id, transaction_date,
             datediff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date), transaction_date) AS gap
      FROM k WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT customer_id, count(*) AS num_orders,
       CAST(datediff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM r GROUP BY 1 HAVING count(*) >= 2"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT customer_id, count(*) AS n_all, count(*) FILTER (WHERE returned = 0) AS n_kept,
             count(*) FILTER (WHERE returned = 1) AS n_ret FROM cur WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT sh.customer_id, sh.region, sh.loyalty_tier, sh.signup_date,
       CASE WHEN coalesce(c.n_all, 0) > 0 THEN 'returns_only' ELSE 'never_bought' END AS status,
       coalesce(c.n_ret, 0) AS num_returned
FROM shoppers sh LEFT JOIN c ON c.customer_id = sh.customer_id
WHERE coalesce(c.n_kept, 0) = 0"""

# ---------------------------------------------------------------------------- data quality

PURCHASE_VALUE_CHECKS_SQL = f"""WITH {CURRENT_CTE}
SELECT transaction_id, 'missing_value' AS rule FROM cur
 WHERE transaction_date IS NULL OR category IS NULL OR quantity IS NULL OR unit_price IS NULL
    OR discount IS NULL OR channel IS NULL OR returned IS NULL
UNION ALL SELECT transaction_id, 'quantity_not_positive' FROM cur WHERE quantity <= 0
UNION ALL SELECT transaction_id, 'price_not_positive' FROM cur WHERE unit_price <= 0
UNION ALL SELECT transaction_id, 'discount_out_of_range' FROM cur WHERE discount < 0 OR discount > 1
UNION ALL SELECT transaction_id, 'unknown_category' FROM cur
 WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_prices)
UNION ALL SELECT transaction_id, 'unknown_channel' FROM cur
 WHERE channel IS NOT NULL AND channel NOT IN ('Web', 'Mobile App', 'In-Store')
UNION ALL SELECT transaction_id, 'returned_not_flag' FROM cur WHERE returned IS NOT NULL AND returned NOT IN (0, 1)"""

PRICE_OUTLIERS_SQL = f"""WITH {CURRENT_CTE}
SELECT c.transaction_id, c.category, c.unit_price, cp.min_price, cp.max_price,
       CASE WHEN c.unit_price < cp.min_price THEN 'below' ELSE 'above' END AS side
FROM cur c JOIN category_prices cp ON c.category = cp.category AND c.transaction_date >= cp.valid_from
WHERE c.unit_price < cp.min_price OR c.unit_price > cp.max_price"""

SHOPPER_VALUE_CHECKS_SQL = """SELECT customer_id, 'missing_value' AS rule FROM shoppers
 WHERE age IS NULL OR gender IS NULL OR region IS NULL OR signup_date IS NULL OR loyalty_tier IS NULL
UNION ALL SELECT customer_id, 'age_out_of_range' FROM shoppers WHERE age < 18 OR age > 100
UNION ALL SELECT customer_id, 'unknown_gender' FROM shoppers WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F', 'Other')
UNION ALL SELECT customer_id, 'unknown_region' FROM shoppers
 WHERE region IS NOT NULL AND region NOT IN ('North', 'South', 'East', 'West', 'Central')
UNION ALL SELECT customer_id, 'unknown_loyalty_tier' FROM shoppers
 WHERE loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')"""

TEXT_VARIANT_REPORT_SQL = f"""WITH {CURRENT_CTE},
known AS (SELECT 'category' AS column_name, category AS canonical FROM category_prices
          UNION ALL SELECT 'channel', unnest(['Web', 'Mobile App', 'In-Store'])
          UNION ALL SELECT 'region', unnest(['North', 'South', 'East', 'West', 'Central'])),
vals AS (SELECT 'category' AS column_name, category AS value, count(*) AS num_rows FROM cur WHERE category IS NOT NULL GROUP BY 2
         UNION ALL SELECT 'channel', channel, count(*) FROM cur WHERE channel IS NOT NULL GROUP BY 2
         UNION ALL SELECT 'region', region, count(*) FROM shoppers WHERE region IS NOT NULL GROUP BY 2)
SELECT v.column_name, v.value, k.canonical, v.num_rows
FROM vals v JOIN known k ON k.column_name = v.column_name AND lower(trim(v.value)) = lower(k.canonical)
WHERE NOT EXISTS (SELECT 1 FROM known k2 WHERE k2.column_name = v.column_name AND k2.canonical = v.value)"""

DUPLICATE_PURCHASE_RECORDS_SQL = """SELECT transaction_id, count(*) AS num_rows, count(DISTINCT loaded_at) AS num_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       coalesce(count(DISTINCT returned) > 1, false) AS returned_changed
FROM purchases GROUP BY transaction_id HAVING count(*) > 1"""

ARRIVAL_LAG_BY_MONTH_SQL = f"""WITH l AS (
  SELECT transaction_date,
         datediff('day', transaction_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag_days
  FROM purchases WHERE transaction_date IS NOT NULL)
SELECT {MONTH} AS month, count(*) AS num_rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       {ratio_double('count(*) FILTER (WHERE lag_days > 7)', 'count(*)', 2, 100)} AS late_pct
FROM l GROUP BY 1"""

# ---------------------------------------------------------------------------- customer master

CUSTOMER_MASTER_SQL = f"""WITH {QUANTILE_SCORES_CTE},
feat AS (SELECT st.*, round_even(avg_order * freq_yr * 3.0 * 100.0, 0) / 100.0 AS clv, {SPEND_BIN_OF} AS tier FROM st)
SELECT sh.customer_id, sh.age, sh.gender, sh.region, sh.signup_date, sh.loyalty_tier,
       f.total_spend, f.num_orders, f.avg_order, f.first_order, f.last_order, f.tenure_days, f.recency_days,
       f.freq_yr, f.clv, f.tier, qs.RFM_Score, qs.Segment
FROM shoppers sh LEFT JOIN feat f ON f.customer_id = sh.customer_id
LEFT JOIN qs ON qs.customer_id = sh.customer_id"""

REPORT_SQL = {
    "load_shoppers": LOAD_SHOPPERS_SQL,
    "load_purchases": LOAD_PURCHASES_SQL,
    "price_purchases": PRICED_PURCHASES_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "key_violations": KEY_VIOLATIONS_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "monthly_revenue_series": MONTHLY_REVENUE_SERIES_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "category_net_revenue": CATEGORY_NET_REVENUE_SQL,
    "channel_mix": CHANNEL_MIX_SQL,
    "channel_revenue_share": CHANNEL_REVENUE_SHARE_SQL,
    "region_category_revenue": REGION_CATEGORY_REVENUE_SQL,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
    "monthly_channel_revenue": MONTHLY_CHANNEL_REVENUE_SQL,
    "monthly_revenue_by_region": MONTHLY_REVENUE_BY_REGION_SQL,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH_SQL,
    "monthly_average_order_value": MONTHLY_AVERAGE_ORDER_VALUE_SQL,
    "top_category_per_region": TOP_CATEGORY_PER_REGION_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "return_rate_by_month": RETURN_RATE_BY_MONTH_SQL,
    "customer_frequency": CUSTOMER_FREQUENCY_SQL,
    "frequency_segments": FREQUENCY_SEGMENTS_SQL,
    "repeat_rate": REPEAT_RATE_SQL,
    "snapshot_date": SNAPSHOT_DATE_SQL,
    "customer_stats": CUSTOMER_STATS_SQL,
    "customer_clv": CUSTOMER_CLV_SQL,
    "clv_report": CLV_REPORT_SQL,
    "top_customers_by_clv": TOP_CUSTOMERS_BY_CLV_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "churn_risk": CHURN_RISK_SQL,
    "churn_risk_by_region": CHURN_RISK_BY_REGION_SQL,
    "clv_by_loyalty_tier": CLV_BY_LOYALTY_TIER_SQL,
    "loyalty_tier_revenue": LOYALTY_TIER_REVENUE_SQL,
    "signup_to_first_purchase": SIGNUP_TO_FIRST_PURCHASE_SQL,
    "revenue_concentration": REVENUE_CONCENTRATION_SQL,
    "rfm_quantile_scores": RFM_QUANTILE_SCORES_SQL,
    "rfm_quantile_summary": RFM_QUANTILE_SUMMARY_SQL,
    "rfm_ntile_scores": RFM_NTILE_SCORES_SQL,
    "rfm_ntile_summary": RFM_NTILE_SUMMARY_SQL,
    "rfm_quartile_edges": RFM_QUARTILE_EDGES_SQL,
    "rfm_cell_counts": RFM_CELL_COUNTS_SQL,
    "rfm_scores_as_of": RFM_SCORES_AS_OF_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "segment_by_region": SEGMENT_BY_REGION_SQL,
    "segment_by_loyalty_tier": SEGMENT_BY_LOYALTY_TIER_SQL,
    "segment_tier_crosstab": SEGMENT_TIER_CROSSTAB_SQL,
    "spend_bins": SPEND_BINS_SQL,
    "spend_bin_summary": SPEND_BIN_SUMMARY_SQL,
    "spend_tiers": SPEND_TIERS_SQL,
    "spend_tier_summary": SPEND_TIER_SUMMARY_SQL,
    "spend_tier_by_region": SPEND_TIER_BY_REGION_SQL,
    "customer_monthly_spend": CUSTOMER_MONTHLY_SPEND_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "monthly_new_vs_returning": MONTHLY_NEW_VS_RETURNING_SQL,
    "inter_purchase_gaps": INTER_PURCHASE_GAPS_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "purchase_value_checks": PURCHASE_VALUE_CHECKS_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "shopper_value_checks": SHOPPER_VALUE_CHECKS_SQL,
    "text_variant_report": TEXT_VARIANT_REPORT_SQL,
    "duplicate_purchase_records": DUPLICATE_PURCHASE_RECORDS_SQL,
    "arrival_lag_by_month": ARRIVAL_LAG_BY_MONTH_SQL,
    "customer_master": CUSTOMER_MASTER_SQL,
}

# Spelling variants: of the known values that match, an exact one first, then the first in text order.
CLEAN_CTE = CURRENT_CTE + """,
known AS (SELECT 'category' AS kind, category AS v FROM category_prices
          UNION ALL SELECT 'channel', unnest(['Web', 'Mobile App', 'In-Store'])),
fix AS (SELECT s.kind, s.v AS stored, CASE WHEN bool_or(k.v = s.v) THEN s.v ELSE min(k.v) END AS clean
        FROM (SELECT DISTINCT 'category' AS kind, category AS v FROM cur UNION SELECT DISTINCT 'channel', channel FROM cur) s
        JOIN known k ON k.kind = s.kind AND lower(trim(k.v, ' ')) = lower(trim(s.v, ' ')) GROUP BY s.kind, s.v),
clean AS (SELECT c.transaction_id,
                 CASE WHEN c.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
                           AND trim(c.customer_id, ' ') IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
                      THEN trim(c.customer_id, ' ') ELSE c.customer_id END AS customer_id,
                 c.transaction_date, coalesce(f.clean, c.category) AS category, c.quantity, c.unit_price, c.discount,
                 coalesce(g.clean, c.channel) AS channel, c.returned, c.loaded_at
          FROM cur c LEFT JOIN fix f ON f.kind = 'category' AND f.stored = c.category
                     LEFT JOIN fix g ON g.kind = 'channel' AND g.stored = c.channel)"""

REPORT_SQL["clean_purchases"] = f"WITH {CLEAN_CTE} SELECT * FROM clean"

REPORT_SQL["category_affinity"] = f"""WITH {CLEAN_CTE},
b AS (SELECT DISTINCT customer_id, category FROM clean WHERE returned = 0 AND customer_id IS NOT NULL AND category IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM b GROUP BY category),
pairs AS (SELECT x.category, y.category AS other_category, count(*) AS customers_both
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category <> y.category GROUP BY 1, 2)
SELECT p.category, other_category, customers_both, customers_both / n1.n AS confidence,
       customers_both * (SELECT count(DISTINCT customer_id) FROM b) / (n1.n * n2.n) AS lift
FROM pairs p JOIN n n1 ON n1.category = p.category JOIN n n2 ON n2.category = other_category"""

REPORT_SQL["unpriced_purchases"] = f"""WITH {CURRENT_CTE},
a AS (SELECT *, CAST(unit_price * quantity * (1 - discount) AS DECIMAL(30,4)) AS exact_amount FROM cur)
SELECT transaction_id, customer_id, transaction_date, quantity, unit_price, discount, returned, exact_amount,
       CASE WHEN returned IS NULL OR returned NOT IN (0, 1) THEN 'unknown_return_flag'
            WHEN exact_amount IS NULL THEN 'missing_factor' ELSE 'amount_too_large' END AS reason
FROM a WHERE returned IS NULL OR returned <> 1 AND (returned <> 0 OR exact_amount IS NULL OR abs(round(exact_amount, 2)) >= 100000000)"""

# Per month, the state of its transactions at month end and now.
REPORT_SQL["revenue_restatement"] = """WITH d AS (
  SELECT DISTINCT *, TRY_CAST(round(unit_price * quantity * (1 - discount), 2) AS DECIMAL(10,2)) AS net FROM purchases),
m AS (SELECT DISTINCT date_trunc('month', transaction_date) AS m FROM d WHERE transaction_date IS NOT NULL),
v AS (SELECT m, d.*, loaded_at < m + INTERVAL 1 MONTH AS known FROM m, d),
then_ AS (SELECT m, sum(net) AS s FROM (
            SELECT * FROM v WHERE known QUALIFY row_number() OVER (PARTITION BY m, transaction_id ORDER BY loaded_at DESC) = 1)
          WHERE returned = 0 AND date_trunc('month', transaction_date) = m GROUP BY m),
now_ AS (SELECT m, sum(net) AS s, sum(net) FILTER (WHERE first_load >= m + INTERVAL 1 MONTH) AS late FROM (
           SELECT *, date_trunc('month', transaction_date) AS m, min(loaded_at) OVER (PARTITION BY transaction_id) AS first_load
           FROM d QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
         WHERE returned = 0 GROUP BY m)
SELECT strftime(m.m, '%Y-%m') AS month, CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS month_end_revenue,
       CAST(coalesce(late, 0) AS DECIMAL(20,2)) AS late_sales,
       CAST(coalesce(n.s, 0) - coalesce(t.s, 0) - coalesce(late, 0) AS DECIMAL(20,2)) AS corrections,
       CAST(coalesce(n.s, 0) AS DECIMAL(20,2)) AS current_revenue
FROM m LEFT JOIN then_ t ON t.m = m.m LEFT JOIN now_ n ON n.m = m.m"""

# Every customer at every month end, scored among all customers known by then.
REPORT_SQL["segment_history"] = f"""WITH {PRICED_CTE},
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH))::DATE) AS e
      FROM cur),
s AS (SELECT e, customer_id, datediff('day', max(transaction_date), (SELECT max(transaction_date) FROM cur WHERE transaction_date <= e)) AS r,
             count(*) AS f, coalesce(sum(net_amount), 0) AS v
      FROM m JOIN k ON transaction_date <= e WHERE customer_id IS NOT NULL GROUP BY e, customer_id),
q AS (SELECT *, count(*) OVER (PARTITION BY e) AS n, row_number() OVER (PARTITION BY e ORDER BY f, customer_id) AS fr,
             row_number() OVER (PARTITION BY e ORDER BY r) AS rr, row_number() OVER (PARTITION BY e ORDER BY v) AS vr FROM s),
c AS (SELECT e, max(r) FILTER (rr = (n-1)//4+1) AS r1, max(r) FILTER (rr = 2*(n-1)//4+1) AS r2, max(r) FILTER (rr = 3*(n-1)//4+1) AS r3,
             max(v) FILTER (vr = (n-1)//4+1) AS v1, max(v) FILTER (vr = 2*(n-1)//4+1) AS v2, max(v) FILTER (vr = 3*(n-1)//4+1) AS v3
      FROM q GROUP BY e),
z AS (SELECT q.e, customer_id, 4 - (r > r1)::INT - (r > r2)::INT - (r > r3)::INT + 1 + (v > v1)::INT + (v > v2)::INT + (v > v3)::INT
             + CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (fr - 1) + n - 2) // (n - 1)) END AS score FROM q JOIN c ON q.e = c.e),
g AS (SELECT *, {SEGMENT_OF.format(s='score')} AS "Segment" FROM z),
runs AS (SELECT *, year(e) * 12 + month(e) - row_number() OVER (PARTITION BY customer_id, "Segment" ORDER BY e) AS run FROM g)
SELECT customer_id, "Segment", strftime(min(e), '%Y-%m') AS from_month, strftime(max(e), '%Y-%m') AS to_month,
       CAST(count(*) AS INTEGER) AS num_months FROM runs GROUP BY customer_id, "Segment", run"""

REPORT_SQL["repurchase_curve"] = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT customer_id, transaction_date AS d FROM cur
      WHERE returned = 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT customer_id, min(d) AS a FROM d GROUP BY customer_id),
t AS (SELECT f.customer_id, a, min(d) AS b FROM f LEFT JOIN d ON d.customer_id = f.customer_id AND d > a GROUP BY 1, 2),
w AS (SELECT datediff('day', a, coalesce(b, (SELECT max(transaction_date) FROM cur))) AS days, b IS NOT NULL AS again FROM t),
x AS (SELECT days, count(*) AS bought_again FROM w WHERE again GROUP BY days),
y AS (SELECT x.days, (SELECT count(*) FROM w WHERE w.days >= x.days) AS at_risk, bought_again FROM x)
SELECT CAST(days AS INTEGER) AS days, at_risk, bought_again,
       1 - product(1 - bought_again / at_risk) OVER (ORDER BY days) AS repeat_share FROM y"""

# Each month beside the one before it, customer by customer.
REPORT_SQL["revenue_change_drivers"] = f"""WITH {PRICED_CTE},
s AS (SELECT customer_id, date_trunc('month', transaction_date)::DATE AS m, coalesce(sum(net_amount), 0) AS v
      FROM k WHERE transaction_date IS NOT NULL GROUP BY ALL),
m AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM s),
first AS (SELECT customer_id, min(m) AS f FROM s GROUP BY customer_id),
pairs AS (SELECT m.m, c.customer_id, c.f, now_.v AS now_v, before.v AS before_v
          FROM m JOIN first c ON c.f <= m.m
          LEFT JOIN s now_ ON now_.customer_id IS NOT DISTINCT FROM c.customer_id AND now_.m = m.m
          LEFT JOIN s before ON before.customer_id IS NOT DISTINCT FROM c.customer_id AND before.m = m.m - INTERVAL 1 MONTH),
x AS (SELECT *, coalesce(now_v, 0) - coalesce(before_v, 0) AS d, customer_id IS NOT NULL AS known FROM pairs)
SELECT strftime(m.m, '%Y-%m') AS month, {', '.join(f"CAST(coalesce(sum(d) FILTER ({rule}), 0) AS DECIMAL(20,2)) AS {name}" for name, rule in {
    'revenue_change': 'true', 'new_customers': 'known AND f = m.m', 'won_back': 'known AND f < m.m AND before_v IS NULL',
    'lost': 'known AND now_v IS NULL', 'spent_more': 'known AND now_v IS NOT NULL AND before_v IS NOT NULL AND d > 0',
    'spent_less': 'known AND now_v IS NOT NULL AND before_v IS NOT NULL AND d < 0', 'guests': 'NOT known'}.items())}
FROM m LEFT JOIN x ON x.m = m.m GROUP BY m.m"""

REPORT_SQL["acquisition_channels"] = f"""WITH {CLEAN_CTE},
b AS (SELECT *, CAST(coalesce(TRY_CAST(round(unit_price * quantity * (1 - discount), 2) AS DECIMAL(10,2)), 0) AS DECIMAL(20,2)) AS net
      FROM clean WHERE returned = 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT customer_id, channel FROM b QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) = 1),
c AS (SELECT f.customer_id, f.channel, count(*) AS n, sum(net) AS r FROM f JOIN b ON b.customer_id = f.customer_id GROUP BY 1, 2)
SELECT channel, count(*) AS customers, {pct('count(*) FILTER (n > 1)', 'count(*)')} AS repeat_pct,
       CAST(sum(r) AS DECIMAL(20,2)) AS revenue, median(CAST(r AS DOUBLE)) AS median_revenue FROM c GROUP BY channel"""

# Every month end reads the records loaded by then on their own.
REPORT_SQL["churn_training_set"] = f"""WITH {CURRENT_CTE},
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH))::DATE) AS e
      FROM purchases),
v AS (SELECT e, p.*, TRY_CAST(round(unit_price * quantity * (1 - discount), 2) AS DECIMAL(10,2)) AS net
      FROM m JOIN purchases p ON loaded_at < e + INTERVAL 1 DAY WHERE e + 90 <= (SELECT max(transaction_date) FROM cur)
      QUALIFY row_number() OVER (PARTITION BY e, transaction_id ORDER BY loaded_at DESC) = 1),
g AS (SELECT customer_id, e, max(transaction_date) FILTER (returned = 0) AS last_, count(*) FILTER (returned = 0) AS num_orders,
             coalesce(sum(net) FILTER (returned = 0), 0) AS s, count(*) FILTER (returned = 1) AS num_returned
      FROM v WHERE transaction_date <= e AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, e AS month_end, CAST(datediff('day', last_, e) AS INTEGER) AS recency_days, num_orders,
       CAST(s AS DECIMAL(20,2)) AS total_spend, num_returned,
       NOT EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = g.customer_id AND c.returned = 0
                   AND c.transaction_date > e AND c.transaction_date <= e + 90) AS churned
FROM g WHERE num_orders > 0"""


def _profile_sql(table: str, column: str) -> str:
    text = {"loaded_at": "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"}.get(column, "CAST({} AS VARCHAR)")
    c = f'"{column}"'
    counts = f"(SELECT {c} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows, count(*) - count({c}) AS num_nulls, "
            f"count(DISTINCT {c}) AS num_distinct, {text.format(f'min({c})')} AS min_value, {text.format(f'max({c})')} AS max_value, "
            f"(SELECT {text.format('v')} FROM {counts}) AS top_value, coalesce((SELECT n FROM {counts}), 0) AS top_rows FROM {table}")


REPORT_SQL["column_profile"] = " UNION ALL ".join(_profile_sql(table, column) for table, columns in {
    "shoppers": ["customer_id", "age", "gender", "region", "signup_date", "loyalty_tier"],
    "purchases": ["transaction_id", "customer_id", "transaction_date", "category", "quantity", "unit_price", "discount",
                  "channel", "returned", "loaded_at"]}.items() for column in columns)
