"""Every report and segmentation job against its DuckDB reference SQL.

Runs on the smallest scale and on the odd-rows copy (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from shopscope.plans import files, incremental, reports, reports_sql, segmentation, segmentation_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

REPORT_CHECKS = [
    (reports.load_clean_transactions, reports_sql.CLEAN_LINES_SQL),
    (reports.cleaning_rejects, reports_sql.CLEANING_REJECTS_SQL),
    (reports.rejected_line_counts, reports_sql.REJECTED_LINE_COUNTS_SQL),
    (reports.list_countries, reports_sql.LIST_COUNTRIES_SQL),
    (reports.filter_bounds, reports_sql.FILTER_BOUNDS_SQL),
    (reports.filter_country, reports_sql.GERMANY_LINES_SQL),
    (reports.filter_date_range, reports_sql.NOVEMBER_2022_LINES_SQL),
    (reports.search_products, reports_sql.LANTERN_OR_CREME_LINES_SQL),
    (reports.filter_min_invoice_total, reports_sql.INVOICES_OVER_1000_LINES_SQL),
    (reports.apply_filters, reports_sql.DEFAULT_FILTERED_LINES_SQL),
    (reports.invoice_totals, reports_sql.INVOICE_TOTALS_SQL),
    (reports.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    (reports.preview, reports_sql.PREVIEW_SQL),
    (reports.select_numeric, reports_sql.SELECT_NUMERIC_SQL),
    (reports.describe_numeric, reports_sql.DESCRIBE_NUMERIC_SQL),
    (reports.describe_by_country, reports_sql.DESCRIBE_BY_COUNTRY_SQL),
    (reports.correlation_matrix, reports_sql.CORRELATION_MATRIX_SQL),
    (reports.sales_kpis, reports_sql.SALES_KPIS_SQL),
    (reports.country_kpis, reports_sql.COUNTRY_KPIS_SQL),
    (reports.monthly_revenue, reports_sql.MONTHLY_REVENUE_SQL),
    (reports.monthly_kpis, reports_sql.MONTHLY_KPIS_SQL),
    (reports.monthly_revenue_by_country, reports_sql.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    (reports.top_countries, reports_sql.TOP_COUNTRIES_SQL),
    (reports.top_products, reports_sql.TOP_PRODUCTS_SQL),
    (reports.top_products_by_country, reports_sql.TOP_PRODUCTS_BY_COUNTRY_SQL),
    (reports.product_monthly_revenue, reports_sql.PRODUCT_MONTHLY_REVENUE_SQL),
    (reports.weekday_revenue, reports_sql.WEEKDAY_REVENUE_SQL),
    (reports.hourly_revenue, reports_sql.HOURLY_REVENUE_SQL),
    (reports.weekday_hour_revenue, reports_sql.WEEKDAY_HOUR_REVENUE_SQL),
    (reports.revenue_reconciliation, reports_sql.REVENUE_RECONCILIATION_SQL),
    (reports.products_bought_together, reports_sql.BOUGHT_TOGETHER_SQL),
    (reports.customer_retention, reports_sql.CUSTOMER_RETENTION_SQL),
    (reports.cancelled_purchases, reports_sql.CANCELLED_PURCHASES_SQL),
    (reports.monthly_net_revenue, reports_sql.MONTHLY_NET_REVENUE_SQL),
]

SEGMENT_CHECKS = [
    (segmentation.rfm_table, segmentation_sql.RFM_TABLE_SQL),
    (segmentation.valid_rfm, segmentation_sql.VALID_RFM_SQL),
    (segmentation.rfm_features, segmentation_sql.RFM_FEATURES_SQL),
    (segmentation.standardized_rfm, segmentation_sql.STANDARDIZED_RFM_SQL),
    (segmentation.kmeans_exact, segmentation_sql.KMEANS_EXACT_SQL),
    (segmentation.kmeans_cost_by_k, segmentation_sql.KMEANS_COST_BY_K_SQL),
    (segmentation.rank_clusters, segmentation_sql.RANK_CLUSTERS_SQL),
    (segmentation.label_segments, segmentation_sql.LABEL_SEGMENTS_SQL),
    (segmentation.segment_summary, segmentation_sql.SEGMENT_SUMMARY_SQL),
    (segmentation.segment_revenue_by_month, segmentation_sql.SEGMENT_REVENUE_BY_MONTH_SQL),
    (segmentation.segment_country_mix, segmentation_sql.SEGMENT_COUNTRY_MIX_SQL),
    (segmentation.apply_saved_segments, segmentation_sql.SAVED_SEGMENTS_SQL),
    (incremental.segment_changes, segmentation_sql.SEGMENT_CHANGES_SQL),
    (files.export_segments_csv, segmentation_sql.TRICKY_SEGMENTS_CSV_SQL),
]

ORDERED = {"list_countries", "preview", "monthly_revenue", "weekday_revenue", "hourly_revenue"}


def _check(spark, folder, job, sql):
    expected = duck_rows(duck(folder), sql)
    actual = spark_rows(job(spark, folder))
    tol = 0.011 if job.__name__ == "describe_numeric" else 1e-9
    assert_same_rows(actual, expected, abs_tol=tol, ordered=job.__name__ in ORDERED)


@pytest.mark.parametrize("job,sql", REPORT_CHECKS + SEGMENT_CHECKS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, small_dir, job, sql):
    _check(spark, small_dir, job, sql)


@pytest.mark.parametrize(
    "job,sql",
    [c for c in REPORT_CHECKS if c[0].__name__ in {"load_clean_transactions", "cleaning_rejects", "sales_kpis", "top_products", "weekday_hour_revenue", "describe_numeric", "correlation_matrix", "filter_min_invoice_total", "products_bought_together", "customer_retention"}]
    + [c for c in SEGMENT_CHECKS if c[0].__name__ in {"rfm_table", "kmeans_exact", "segment_summary", "apply_saved_segments", "segment_changes"}],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_odd_rows_match_reference_sql(spark, odd_dir, job, sql):
    _check(spark, odd_dir, job, sql)
