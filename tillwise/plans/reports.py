"""Named reports over a folder of shop tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds ``shoppers``,
``purchases``, ``purchase_feed`` and ``category_prices`` as Parquet, and returns a lazy
DataFrame. Reports start from *current* purchases (latest delivery per
transaction_id) unless they audit the raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import (affinity, cleaning, clusters, cohorts, frequency, known, lifetime, profile, quality,
                                restatement, revenue, rfm, tiers)
from tillwise.operators.current import current_purchases, price_purchases
from tillwise.operators.ranking import write_and_read
from tillwise.sources.tables import (read_category_prices, read_purchases, read_shoppers)

# ---------------------------------------------------------------- shared bases


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_purchases(read_purchases(spark, data_dir))


def priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_purchases(current(spark, data_dir))


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.customer_stats(priced(spark, data_dir))


def stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features written once below the checkpoint folder, for reports that read
    them twice (directly and through the RFM ranks): one pass over purchases, not two."""
    return write_and_read(stats(spark, data_dir), "customer-stats")


def ranked_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rank_rfm(rfm.rfm_base(stats(spark, data_dir)))


def quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_quantile_scores(rfm.rfm_base(stats(spark, data_dir)))


# ---------------------------------------------------------------- loading

def load_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shoppers(spark, data_dir)


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, data_dir)


def price_purchases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced(spark, data_dir)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_counts(read_shoppers(spark, data_dir), read_purchases(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(read_purchases(spark, data_dir), read_shoppers(spark, data_dir))


# ---------------------------------------------------------------- revenue

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(priced(spark, data_dir))


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_series(priced(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_performance(priced(spark, data_dir))


def category_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_net_revenue(priced(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.channel_mix(priced(spark, data_dir))


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.channel_revenue_share(priced(spark, data_dir))


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.region_category_revenue(priced(spark, data_dir), read_shoppers(spark, data_dir))


def region_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = [r[0] for r in read_category_prices(spark, data_dir).select("category").distinct().collect()]
    return revenue.region_category_matrix(priced(spark, data_dir), read_shoppers(spark, data_dir), categories)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_category_revenue(priced(spark, data_dir))


def monthly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_channel_revenue(priced(spark, data_dir))


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_by_region(priced(spark, data_dir), read_shoppers(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue_growth(revenue.monthly_revenue(priced(spark, data_dir)))


def monthly_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_average_order_value(priced(spark, data_dir))


def top_category_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_category_per_region(region_category_revenue(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.return_rate(current(spark, data_dir), F.col("category"), "category")


def return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    c = current(spark, data_dir).where(F.col("transaction_date").isNotNull())
    return revenue.return_rate(c, F.date_format("transaction_date", "yyyy-MM"), "month")


# ---------------------------------------------------------------- repeat purchases

def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.customer_frequency(current(spark, data_dir))


def frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.frequency_segments(customer_frequency(spark, data_dir))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.repeat_rate(customer_frequency(spark, data_dir))


# ---------------------------------------------------------------- lifetime value and churn

def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.snapshot_date(current(spark, data_dir))


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats(spark, data_dir)


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.customer_clv(stats(spark, data_dir))


def clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.clv_report(priced(spark, data_dir), read_shoppers(spark, data_dir))


def top_customers_by_clv(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return lifetime.top_customers_by_clv(customer_clv(spark, data_dir), n)


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return lifetime.top_customers_by_spend(stats(spark, data_dir), n)


def churn_risk(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return lifetime.churn_risk(stats(spark, data_dir), read_shoppers(spark, data_dir), days)


def churn_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.churn_risk_by_region(churn_risk(spark, data_dir))


def clv_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.clv_by_loyalty_tier(clv_report(spark, data_dir))


def loyalty_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.loyalty_tier_revenue(stats(spark, data_dir), read_shoppers(spark, data_dir))


def signup_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.signup_to_first_purchase(stats(spark, data_dir), read_shoppers(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.revenue_concentration(lifetime.rank_by_spend(stats(spark, data_dir)))


# ---------------------------------------------------------------- RFM

def rfm_quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_scores(spark, data_dir)


def rfm_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_quantile_summary(quantile_scores(spark, data_dir))


def rfm_ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_ntile_scores(ranked_rfm(spark, data_dir))


def rfm_ntile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_ntile_summary(rfm_ntile_scores(spark, data_dir))


def rfm_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_quartile_edges(ranked_rfm(spark, data_dir))


def rfm_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_cell_counts(quantile_scores(spark, data_dir))


def rfm_scores_as_of(spark: SparkSession, data_dir: str, as_of: str = rfm.AS_OF_DEFAULT) -> DataFrame:
    p = priced(spark, data_dir).where(F.col("transaction_date") <= F.lit(as_of).cast("date"))
    return rfm.rfm_quantile_scores(rfm.rfm_base(lifetime.customer_stats(p)))


def segment_migration(spark: SparkSession, data_dir: str, as_of: str = rfm.AS_OF_DEFAULT) -> DataFrame:
    return rfm.segment_migration(rfm_scores_as_of(spark, data_dir, as_of), quantile_scores(spark, data_dir))


def segment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_by_region(quantile_scores(spark, data_dir), read_shoppers(spark, data_dir))


def segment_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_by_loyalty_tier(quantile_scores(spark, data_dir), read_shoppers(spark, data_dir))


def segment_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_stats(spark, data_dir)
    scores = rfm.rfm_quantile_scores(rfm.rfm_base(s))
    return rfm.segment_tier_crosstab(scores, tiers.spend_bins(s))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_history(priced(spark, data_dir))


# ---------------------------------------------------------------- spend tiers

def spend_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.spend_bins(stats(spark, data_dir))


def spend_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.spend_bin_summary(spend_bins(spark, data_dir))


def spend_tiers(spark: SparkSession, data_dir: str, close_gaps: bool = False) -> DataFrame:
    return tiers.spend_tiers(stats(spark, data_dir), close_gaps)


def spend_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.spend_tier_summary(spend_tiers(spark, data_dir))


def spend_tier_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.spend_tier_by_region(spend_tiers(spark, data_dir), read_shoppers(spark, data_dir))


# ---------------------------------------------------------------- activity over time

def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_monthly_spend(priced(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts.customer_months(priced(spark, data_dir)))


def monthly_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.monthly_new_vs_returning(cohorts.customer_months(priced(spark, data_dir), guests=True))


def inter_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.inter_purchase_gaps(priced(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customers_without_orders(current(spark, data_dir), read_shoppers(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.repurchase_curve(current(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.revenue_change_drivers(priced(spark, data_dir))


def acquisition_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.acquisition_channels(price_purchases(clean_purchases(spark, data_dir)))


# ---------------------------------------------------------------- data quality

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile({"shoppers": read_shoppers(spark, data_dir), "purchases": read_purchases(spark, data_dir)})


def _quarantined(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    from tillwise.plans.jobs import job_dir
    path = f"{job_dir(rows.sparkSession, name, data_dir)}/quarantine"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def purchase_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged purchases, stored as a quarantine table and read back."""
    return _quarantined(quality.purchase_value_checks(current(spark, data_dir), read_category_prices(spark, data_dir)),
                        data_dir, "purchase_value_checks")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_outliers(current(spark, data_dir), read_category_prices(spark, data_dir))


def shopper_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shopper_value_checks(read_shoppers(spark, data_dir))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.text_variant_report(current(spark, data_dir), read_shoppers(spark, data_dir),
                                       read_category_prices(spark, data_dir))


def duplicate_purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_purchase_records(read_purchases(spark, data_dir))


def arrival_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_lag_by_month(read_purchases(spark, data_dir))


def unpriced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.unpriced_purchases(current(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.revenue_restatement(read_purchases(spark, data_dir))


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_purchases(read_purchases(spark, data_dir), read_shoppers(spark, data_dir), read_category_prices(spark, data_dir))


# ---------------------------------------------------------------- cross-selling and segments found in the data

def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.category_affinity(clean_purchases(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.customer_clusters(quantile_scores(spark, data_dir))


# ---------------------------------------------------------------- customer master

def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.operators.master import customer_master as build
    s = stored_stats(spark, data_dir)
    scores = rfm.rfm_quantile_scores(rfm.rfm_base(s))
    return build(read_shoppers(spark, data_dir), s, scores)


# ---------------------------------------------------------------- raw export feed

def _parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.sources.feed import parse_feed_lines
    from tillwise.sources.tables import read_purchase_feed
    return parse_feed_lines(read_purchase_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.sources import feed
    return _quarantined(feed.feed_quarantine(_parsed_feed(spark, data_dir)), data_dir, "feed_quarantine")


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.sources import feed
    return feed.feed_file_summary(_parsed_feed(spark, data_dir))


def feed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.sources import feed
    return feed.feed_purchases(_parsed_feed(spark, data_dir))


# ---------------------------------------------------------------- approximate dashboards

def approx_monthly_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.operators import approx
    return approx.approx_monthly_unique_buyers(priced(spark, data_dir))


def approx_rfm_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.operators import approx
    return approx.approx_rfm_quartile_edges(rfm.rfm_base(stats(spark, data_dir)))


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.operators import approx
    return approx.approx_spend_percentiles(stats(spark, data_dir))


# ---------------------------------------------------------------- predictions

def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.operators import models
    return models.churn_prediction(priced(spark, data_dir))


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return known.churn_training_set(read_purchases(spark, data_dir))


def spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return known.spend_prediction(read_shoppers(spark, data_dir), read_purchases(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.operators import models
    return models.revenue_forecast(revenue.monthly_revenue_series(priced(spark, data_dir)))


def revenue_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of the last six months, made from the months before them, against their revenue."""
    from tillwise.operators import models
    return models.forecast_error(revenue.monthly_revenue_series(priced(spark, data_dir)))
