"""Figures from the monthly summary against those from the lines."""

from __future__ import annotations

import datetime as dt

import pytest

from shopscope.operators import period_summary
from shopscope.plans import reports


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return reports.filtered_lines(spark, odd_dir)


def check(row, part) -> None:
    assert row["revenue"] == part.line_total.sum()
    for column, estimate in (("invoice_no", "orders_approx"), ("customer_id", "customers_approx")):
        exact = part[column].nunique()
        assert abs(row[estimate] - exact) <= (2 if exact < 40 else 0.05 * exact)
    values = part.line_total.astype(float)
    for share, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        wanted, slack = share * (len(values) - 1), max(1, 0.01 * len(values))
        assert (values == row[name]).any()
        assert (values < row[name]).sum() - slack <= wanted <= (values <= row[name]).sum() - 1 + slack


def test_every_span_of_months(spark, odd_dir, lines):
    exact = lines.select("country", "invoice_month", "invoice_no", "customer_id", "line_total").toPandas()
    months = sorted(exact.invoice_month.unique())
    found = reports.kpis_for_any_period(spark, odd_dir).collect()
    spans = {(r["first_month"], r["last_month"]) for r in found}
    assert spans == {(a, b) for a in months for b in months if a <= b}
    for row in found[::23] + [r for r in found if r["country"] is None][::11]:
        part = exact[exact.invoice_month.between(row["first_month"], row["last_month"])]
        check(row, part if row["country"] is None else part[part.country == row["country"]])


def test_one_span_reads_only_the_summary(spark, scratch_dir, lines):
    period_summary.summarize_months(lines).write.parquet(f"{scratch_dir}/months")
    summary = spark.read.parquet(f"{scratch_dir}/months")
    first, last = dt.date(2022, 3, 1), dt.date(2022, 5, 1)
    rows = period_summary.period_kpis(summary, first, last).collect()
    exact = lines.where(lines.invoice_month.between(first, last)).toPandas()
    assert {r["country"] for r in rows} == {*exact.country.dropna().unique(), None}
    check(next(r for r in rows if r["country"] is None), exact)
