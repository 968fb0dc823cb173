"""End-to-end jobs: they read the tables, run the analyses and write their results.

Every job writes below an output folder it is given and replaces earlier output there
(never appends). The ``(spark, data_dir)`` wrappers pick that folder below the
session's output root, one per job and input folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import cleaning, dashboard, frequency, lifetime, revenue, rfm, tiers
from tillwise.operators.current import current_purchases, price_purchases
from tillwise.operators.master import customer_master
from tillwise.operators.ranking import write_and_read
from tillwise.plans import archive, upsert
from tillwise.plans.archive import PURCHASE_COLUMNS
from tillwise.plans.storage import remove_own
from tillwise.session import output_root, scratch_path
from tillwise.sources import feed
from tillwise.sources.csv_io import export_csv, read_csv
from tillwise.sources.tables import read_category_prices, read_purchase_feed, read_purchases, read_shoppers


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of ``job`` for the tables in ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{job}/{tag}"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- the full customer analysis

CHART_TABLES = ("monthly_revenue_series", "category_net_revenue", "channel_mix", "frequency_segments",
                "top_customers_by_clv", "rfm_quantile_summary", "spend_bin_summary", "region_category_matrix")


def run_analysis(spark: SparkSession, shoppers: DataFrame, purchases: DataFrame,
                 category_prices: DataFrame, out_dir: str) -> DataFrame:
    """Customer master, RFM scores and the eight chart tables, each written under ``out_dir``.

    Current priced purchases and customer features are written once below the shared
    checkpoint folder for the rest of the job; the master and the RFM scores are also
    exported as CSV. Returns the stored customer master.
    """
    scratch = scratch_path(spark, "analysis")
    try:
        _write(price_purchases(current_purchases(purchases)), f"{scratch}/priced")
        current = spark.read.parquet(f"{scratch}/priced")
        _write(lifetime.customer_stats(current), f"{scratch}/stats")
        stats = spark.read.parquet(f"{scratch}/stats")
        # The scores feed the master, their CSV export and the segment chart: stored once.
        _write(rfm.rfm_quantile_scores(rfm.rfm_base(stats)), f"{out_dir}/rfm_scores")
        scores = spark.read.parquet(f"{out_dir}/rfm_scores")
        master = customer_master(shoppers, stats, scores)
        categories = [r[0] for r in category_prices.select("category").distinct().collect()]
        charts = {
            "monthly_revenue_series": revenue.monthly_revenue_series(current),
            "category_net_revenue": revenue.category_net_revenue(current),
            "channel_mix": revenue.channel_mix(current),
            "frequency_segments": frequency.frequency_segments(frequency.customer_frequency(current)),
            "top_customers_by_clv": lifetime.top_customers_by_clv(lifetime.customer_clv(stats), 20),
            "rfm_quantile_summary": rfm.rfm_quantile_summary(scores),
            "spend_bin_summary": tiers.spend_bin_summary(tiers.spend_bins(stats)),
            "region_category_matrix": revenue.region_category_matrix(current, shoppers, categories),
        }
        _write(master, f"{out_dir}/customer_master")
        stored_master = spark.read.parquet(f"{out_dir}/customer_master")
        export_csv(stored_master, f"{out_dir}/csv/customer_master")
        export_csv(scores, f"{out_dir}/csv/rfm_scores")
        for name, df in charts.items():
            _write(df, f"{out_dir}/charts/{name}")
    finally:
        remove_own(spark, scratch)
    return stored_master


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_analysis(spark, read_shoppers(spark, data_dir), read_purchases(spark, data_dir),
                        read_category_prices(spark, data_dir), job_dir(spark, "analysis_job", data_dir))


# ---------------------------------------------------------------- CSV exports

def export_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer master as header CSV and return what reads back."""
    from tillwise.operators.master import MASTER_COLUMNS
    from tillwise.plans.reports import customer_master as build
    master = build(spark, data_dir)
    path = f"{job_dir(spark, 'export_customer_master', data_dir)}/customer_master"
    export_csv(master, path)
    return read_csv(spark, path, master.select(*MASTER_COLUMNS).schema)


def export_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.plans.reports import rfm_quantile_scores
    scores = rfm_quantile_scores(spark, data_dir)
    path = f"{job_dir(spark, 'export_rfm_scores', data_dir)}/rfm_scores"
    export_csv(scores, path)
    return read_csv(spark, path, scores.schema)


def export_priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.plans.reports import priced
    p = priced(spark, data_dir)
    path = f"{job_dir(spark, 'export_priced_purchases', data_dir)}/priced_purchases"
    export_csv(p, path)
    return read_csv(spark, path, p.schema)


# ---------------------------------------------------------------- raw feed ingestion

def ingest_feed(spark: SparkSession, feed_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse feed lines; write typed purchases, the quarantine and per-file counts.

    Returns the typed purchases as stored.
    """
    scratch = scratch_path(spark, "feed")
    try:
        _write(feed.parse_feed_lines(feed_lines), scratch)
        parsed = spark.read.parquet(scratch)
        _write(feed.feed_purchases(parsed), f"{out_dir}/purchases")
        _write(feed.feed_quarantine(parsed), f"{out_dir}/quarantine")
        _write(feed.feed_file_summary(parsed), f"{out_dir}/file_summary")
    finally:
        remove_own(spark, scratch)
    return spark.read.parquet(f"{out_dir}/purchases")


def ingest_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed(spark, read_purchase_feed(spark, data_dir), job_dir(spark, "ingest_purchase_feed", data_dir))


# ---------------------------------------------------------------- current purchases and refresh

def merge_purchase_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Take one batch of delivered purchase records into the archive of current purchases."""
    archive.merge_deliveries(spark, table_path, batch)
    return archive.read_archive(spark, table_path).select(*PURCHASE_COLUMNS)


def merge_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered purchase record into the stored current-purchases table."""
    table = f"{job_dir(spark, 'merge_purchases', data_dir)}/purchase_archive"
    return merge_purchase_batch(spark, table, read_purchases(spark, data_dir))


def purchase_archive_job(spark: SparkSession, data_dir: str, late_from: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """Archive the purchases loaded before ``late_from``, then the later ones, and report per
    month what the later ones changed. Every run fills an archive of its own."""
    path = f"{job_dir(spark, 'purchase_archive_job', data_dir)}/{uuid.uuid4().hex}"
    purchases, late = read_purchases(spark, data_dir), F.col("loaded_at") >= F.lit(late_from).cast("timestamp")
    archive.merge_deliveries(spark, path, purchases.where(~late))
    return archive.merge_deliveries(spark, path, purchases.where(late))


def store_master(spark: SparkSession, shoppers: DataFrame, priced: DataFrame, path: str) -> DataFrame:
    """Build the customer master from priced current purchases and put it in the place of the one at ``path``."""
    stats = write_and_read(lifetime.customer_stats(priced), "master-stats")
    scores = rfm.rfm_quantile_scores(rfm.rfm_base(stats))
    _write(customer_master(shoppers, stats, scores), path)
    return spark.read.parquet(path)


def refresh_master(spark: SparkSession, shoppers: DataFrame, batch: DataFrame, store_dir: str) -> DataFrame:
    """Load one purchase batch and rebuild the stored customer master from all data so far.

    The archive takes in the batch month by month; the master is computed again from all of
    it, since the snapshot date and the RFM quartiles can move every customer.
    """
    current = merge_purchase_batch(spark, f"{store_dir}/purchase_archive", batch)
    return store_master(spark, shoppers, price_purchases(current), f"{store_dir}/customer_master")


def refresh_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases in yearly batches of ``loaded_at`` and refresh the master after each."""
    store = job_dir(spark, "refresh_customer_master", data_dir)
    purchases = read_purchases(spark, data_dir)
    shoppers = read_shoppers(spark, data_dir)
    years = sorted(r[0] for r in purchases.select(F.year("loaded_at")).distinct().collect())
    # Without purchases there still is a master, of shoppers who never bought.
    for year in years or [None]:
        master = refresh_master(spark, shoppers, purchases.where(F.year("loaded_at") == F.lit(year)), store)
    return master


def refresh_from_feed(spark: SparkSession, shoppers: DataFrame, purchases: DataFrame, feed_lines: DataFrame,
                      store_dir: str) -> DataFrame:
    """Take delivered records and export files into the stored purchases and rebuild the master.

    A sale from an export file replaces a delivered record of the same transaction, and of two
    the one from the highest (file_name, line_number) counts. That order is fixed, so files may
    come in any order, over several runs or twice. Rejected lines are kept in ``quarantine``.
    """
    scratch = scratch_path(spark, "feed")
    try:
        _write(feed.parse_feed_lines(feed_lines), scratch)
        parsed = spark.read.parquet(scratch)
        sales = parsed.where(F.col("status") == feed.VALID).select(*feed.FEED_COLUMNS, "file_name", "line_number")
        rows = purchases.select(*PURCHASE_COLUMNS).unionByName(sales, allowMissingColumns=True)
        # A delivered record has no file and comes after all that have one.
        newest = [F.col(c).desc_nulls_last() for c in ("file_name", "line_number", "loaded_at")]
        current = upsert.merge_latest(spark, f"{store_dir}/current_purchases", rows, "transaction_id", newest)
        bad = feed.feed_quarantine(parsed).withColumn("line_key", F.concat_ws("#", "file_name", "line_number"))
        upsert.merge_latest(spark, f"{store_dir}/quarantine", bad, "line_key", [F.col("line").desc()])
    finally:
        remove_own(spark, scratch)
    return store_master(spark, shoppers, price_purchases(current.select(*PURCHASE_COLUMNS)), f"{store_dir}/customer_master")


def feed_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_from_feed(spark, read_shoppers(spark, data_dir), read_purchases(spark, data_dir),
                             read_purchase_feed(spark, data_dir), job_dir(spark, "feed_refresh_job", data_dir))


# ---------------------------------------------------------------- dashboard tables

def build_dashboard(spark: SparkSession, shoppers: DataFrame, purchases: DataFrame, category_prices: DataFrame,
                    out_dir: str) -> DataFrame:
    """Write ``daily_sales``, ``calendar`` and ``customers`` under ``out_dir`` and return the sales.

    Sales are summed over clean purchases; the customer table is the customer master, which
    takes customer ids as they are stored.
    """
    scratch = scratch_path(spark, "dashboard")
    try:
        # Priced first, so that only what the tables read is shuffled and stored.
        priced = price_purchases(cleaning.repair_purchases(purchases, shoppers, category_prices))
        # A stored id is kept where it differs.
        stored_id = F.when(F.col(cleaning.STORED_ID) != F.col("customer_id"), F.col(cleaning.STORED_ID)).alias(cleaning.STORED_ID)
        _write(current_purchases(priced.select("transaction_id", "loaded_at", *dashboard.SALE_COLUMNS, stored_id))
               .drop("transaction_id", "loaded_at"), scratch)
        current = spark.read.parquet(scratch)
        _write(dashboard.daily_sales(current, shoppers), f"{out_dir}/daily_sales")
        sales = spark.read.parquet(f"{out_dir}/daily_sales")
        _write(dashboard.calendar(sales), f"{out_dir}/calendar")
        as_stored = current.withColumn("customer_id", F.coalesce(cleaning.STORED_ID, "customer_id"))
        store_master(spark, shoppers, as_stored, f"{out_dir}/customers")
    finally:
        remove_own(spark, scratch)
    return sales


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dashboard(spark, read_shoppers(spark, data_dir), read_purchases(spark, data_dir),
                           read_category_prices(spark, data_dir), job_dir(spark, "dashboard_job", data_dir))


# ---------------------------------------------------------------- win-back mailing

#: One customer in so many gets no mail, to measure what the mailing changes.
CONTROL_SHARE = 10


def plan_winback(spark: SparkSession, shoppers: DataFrame, purchases: DataFrame, category_prices: DataFrame,
                 out_dir: str) -> DataFrame:
    """Write ``mailing_list`` and ``control_group`` under ``out_dir`` and return both together.

    Listed are known customers at risk of leaving, each with the category they bought most
    often. A hash of the id picks the control group, so a customer stays in their group.
    """
    scratch = scratch_path(spark, "winback")
    try:
        _write(price_purchases(current_purchases(cleaning.repair_purchases(purchases, shoppers, category_prices)))
               .select("customer_id", cleaning.STORED_ID, "transaction_date", "category", "returned", "net_amount"),
               f"{scratch}/purchases")
        sales = spark.read.parquet(f"{scratch}/purchases")
        as_stored = sales.withColumn("customer_id", F.col(cleaning.STORED_ID))
        at_risk = lifetime.churn_risk(lifetime.customer_stats(as_stored), shoppers)
        bought = (sales.where("returned = 0 and category is not null and customer_id is not null").groupBy("customer_id", "category")
                  .agg((-F.count(F.lit(1))).alias("fewest"), (-F.coalesce(F.sum("net_amount"), F.lit(0))).alias("least")))
        favourite = bought.groupBy("customer_id").agg(F.min(F.struct("fewest", "least", "category"))["category"].alias("offer_category"))
        held_back = F.pmod(F.xxhash64(F.lit("win-back"), "customer_id"), F.lit(CONTROL_SHARE)) == 0
        _write(at_risk.join(favourite, "customer_id", "left")
               .select("customer_id", "days_since", "total_spend", "loyalty_tier", "region", "offer_category",
                       F.when(held_back, "control").otherwise("mail").alias("campaign_group")), f"{scratch}/campaign")
        campaign = spark.read.parquet(f"{scratch}/campaign")
        for group, name in (("mail", "mailing_list"), ("control", "control_group")):
            _write(campaign.where(F.col("campaign_group") == group), f"{out_dir}/{name}")
    finally:
        remove_own(spark, scratch)
    return spark.read.parquet(f"{out_dir}/mailing_list", f"{out_dir}/control_group")


def winback_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_winback(spark, read_shoppers(spark, data_dir), read_purchases(spark, data_dir),
                        read_category_prices(spark, data_dir), job_dir(spark, "winback_campaign_job", data_dir))


# ---------------------------------------------------------------- SQL reports

def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillwise.plans.sql_reports import run_sql_reports
    return run_sql_reports(spark, read_shoppers(spark, data_dir), read_purchases(spark, data_dir),
                           job_dir(spark, "sql_report_job", data_dir))
