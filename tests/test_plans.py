"""Physical plan properties the jobs must keep as data grows."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopscope.operators import filters
from shopscope.plans import incremental, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [
    reports.sales_kpis,
    reports.monthly_revenue,
    reports.top_countries,
    reports.top_products,
    reports.top_products_by_country,
    reports.weekday_revenue,
    reports.weekday_hour_revenue,
    reports.hourly_revenue,
    reports.invoice_totals,
    reports.describe_numeric,
    reports.correlation_matrix,
    reports.filter_min_invoice_total,
    reports.preview,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_stay_in_the_jvm_without_cartesian_joins(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_country_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(reports.filter_country(spark, small_dir))
    assert "EqualTo(Country,Germany)" in plan


def test_kpis_read_only_the_columns_they_need(spark, small_dir):
    plan = plan_of(reports.sales_kpis(spark, small_dir))
    read = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert read and all("StockCode" not in r and "SourceFile" not in r and "Country" not in r for r in read)


def test_top_k_is_bounded(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(reports.top_products(spark, small_dir))
    assert "WindowGroupLimit" in plan_of(reports.top_products_by_country(spark, small_dir))


def test_zero_minimum_needs_no_invoice_aggregation(spark, small_dir):
    clean = reports.clean_lines(spark, small_dir)
    cheap = plan_of(filters.filter_min_invoice_total(clean, 0, nonnegative_lines=True))
    assert "Exchange" not in cheap
    full = plan_of(filters.filter_min_invoice_total(clean, 100, nonnegative_lines=True))
    assert "LeftSemi" in full


def test_weekday_table_is_a_broadcast_of_seven_rows(spark, small_dir):
    assert "BroadcastHashJoin" in plan_of(reports.weekday_revenue(spark, small_dir))


def test_dates_prune_the_months_of_a_stored_table(spark, small_dir, scratch_dir):
    incremental.write_clean_by_month(spark, small_dir, scratch_dir)
    stored = incremental.read_clean_by_month(spark, scratch_dir)
    some = filters.filter_date_range(stored, "2022-03-15", "2022-04-02")
    assert "PartitionFilters: [isnotnull(invoice_month" in plan_of(some)
    plain = stored.where("invoice_ts >= '2022-03-15' AND invoice_ts < '2022-04-03'")
    assert sorted(map(str, some.collect())) == sorted(map(str, plain.collect()))
    assert some.count() > 0


def test_cleaning_parses_times_after_the_cheaper_checks(spark, small_dir):
    plan = reports.clean_lines(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    condition = plan[plan.index("Filter") :]
    assert condition.index("isnan(CustomerID") < condition.index("try_cast(InvoiceDate")
