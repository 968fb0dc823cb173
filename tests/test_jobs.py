"""End-to-end jobs return what the batch reports compute: the analysis job's master and
charts, the master refreshed batch by batch, the merged current purchases, the ingested
feed and the CSV exports read back."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root
from tillwise.plans import jobs, reports


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_analysis_job_writes_the_master_and_charts(spark, data_dir):
    master = jobs.analysis_job(spark, data_dir)
    assert_same_rows(_rows(master), _rows(reports.customer_master(spark, data_dir)))
    out = jobs.job_dir(spark, "analysis_job", data_dir)
    for name in ("monthly_revenue_series", "category_net_revenue", "channel_mix", "frequency_segments",
                 "rfm_quantile_summary", "spend_bin_summary"):
        stored = spark.read.parquet(f"{out}/charts/{name}")
        assert_same_rows(_rows(stored), _rows(getattr(reports, name)(spark, data_dir)))
    assert_same_rows(_rows(spark.read.parquet(f"{out}/rfm_scores")), _rows(reports.rfm_quantile_scores(spark, data_dir)))


def test_refresh_in_batches_equals_the_full_master(spark, data_dir):
    assert_same_rows(_rows(jobs.refresh_customer_master(spark, data_dir)),
                     _rows(reports.customer_master(spark, data_dir)))


def test_merge_equals_current_purchases(spark, data_dir):
    assert_same_rows(_rows(jobs.merge_purchases(spark, data_dir)), _rows(reports.current(spark, data_dir)))


def test_ingest_equals_feed_parsing(spark, data_dir):
    assert_same_rows(_rows(jobs.ingest_purchase_feed(spark, data_dir)), _rows(reports.feed_purchases(spark, data_dir)))


def test_exports_read_back_unchanged(spark, data_dir):
    assert_same_rows(_rows(jobs.export_customer_master(spark, data_dir)),
                     _rows(reports.customer_master(spark, data_dir)))
    assert_same_rows(_rows(jobs.export_rfm_scores(spark, data_dir)), _rows(reports.rfm_quantile_scores(spark, data_dir)))
    assert_same_rows(_rows(jobs.export_priced_purchases(spark, data_dir)), _rows(reports.priced(spark, data_dir)))


def test_sql_report_job_saves_what_the_reports_compute(spark, data_dir):
    from tillwise.plans.sql_reports import SQL_REPORTS
    summary = {r.report: r for r in jobs.sql_report_job(spark, data_dir).collect()}
    assert set(summary) == set(SQL_REPORTS)
    for name, row in summary.items():
        saved = spark.read.parquet(row.path)
        want = getattr(reports, name)(spark, data_dir)
        assert saved.columns == want.columns, name
        assert row.num_rows == saved.count()
        assert_same_rows(_rows(saved), _rows(want))
