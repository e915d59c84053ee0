"""Cleaning, filters and reports on the hand-built lines, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.operators import cleaning, filters, rfm, sales
from shopscope.operators.filters import Filters
from tests import tiny


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_transactions(tiny.raw(spark)).cache()


@pytest.fixture(scope="module")
def filtered(clean):
    return filters.apply_filters(clean)


def _total(df):
    return df.agg(F.sum("line_total")).first()[0]


def test_cleaning_keeps_ten_lines(clean):
    assert clean.count() == 10
    assert _total(clean) == Decimal("545.25")
    felt = clean.filter(F.col("description") == "FELT PAD").first()
    assert felt["customer_id"] == 5 and felt["line_total"] == Decimal("1.0000")
    assert clean.filter(F.col("invoice_no").isNull()).count() == 1


def test_rejects_name_the_first_rule(spark):
    rejects = {r["invoice_no"]: r["reason"] for r in cleaning.cleaning_rejects(tiny.raw(spark)).collect()}
    assert rejects == {
        "C1008": "not_positive", "1009": "not_positive", "1010": "not_positive",
        "1011": "not_positive", "1012": "no_customer", "1013": "bad_date",
    }


def test_missing_columns_are_all_named(spark):
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.clean_transactions(tiny.raw(spark).drop("Country", "UnitPrice"))
    assert "UnitPrice" in str(err.value) and "Country" in str(err.value)


def test_calendar_fields(clean):
    row = clean.filter(F.col("invoice_no") == "1003").first()
    assert row["invoice_month"] == dt.date(2011, 1, 1)
    assert (row["year"], row["month"], row["hour"], row["day_name"]) == (2011, 1, 23, "Monday")


def test_filters(clean, filtered):
    assert filtered.count() == 9
    january = filters.filter_date_range(clean, dt.date(2011, 1, 1), dt.date(2011, 1, 31))
    assert january.count() == 4 and _total(january) == Decimal("212.25")
    assert filters.filter_date_range(clean, dt.date(2011, 2, 1), dt.date(2011, 1, 1)).count() == 0
    over = filters.apply_filters(clean, Filters(minimum=100))
    assert over.count() == 4 and _total(over) == Decimal("505")
    mug = filters.apply_filters(clean, Filters(search="mug", minimum=100)).collect()
    assert [r["invoice_no"] for r in mug] == ["1002"]
    cafe = filters.search_products(clean, "  café ").collect()
    assert [r["description"] for r in cafe] == ["CAFÉ SIGN"]
    assert filters.search_products(clean, "   ").count() == 10
    assert filters.filter_country(clean, "france").count() == 0
    assert filters.filter_country(clean, "All").count() == 10


def test_invalid_search_is_an_error(clean):
    with pytest.raises(Exception):
        filters.search_products(clean, "(unclosed").count()


def test_bounds_and_countries(clean):
    b = filters.filter_bounds(clean).first()
    assert (b["min_date"], b["max_date"], b["max_line_total"]) == (dt.date(2011, 1, 3), dt.date(2011, 3, 10), 300)
    assert [r[0] for r in filters.list_countries(clean).collect()] == ["France", "Germany", "United Kingdom"]


def test_kpis(filtered):
    k = sales.sales_kpis(filtered).first()
    assert (k["revenue"], k["orders"], k["customers"]) == (Decimal("533.25"), 7, 6)
    assert k["avg_order_value"] == pytest.approx(76.178571, abs=1e-6)


def test_empty_input_gives_zero_kpis(clean):
    k = sales.sales_kpis(filters.apply_filters(clean, Filters(country="Nowhere"))).first()
    assert (k["revenue"], k["orders"], k["customers"], k["avg_order_value"]) == (Decimal("0"), 0, 0, 0.0)


def test_breakdowns(filtered):
    months = [(r[0].month, r[1]) for r in sales.monthly_revenue(filtered).collect()]
    assert months == [(1, Decimal("212.25")), (2, Decimal("310")), (3, Decimal("11"))]
    countries = [tuple(r) for r in sales.top_countries(filtered).collect()]
    assert countries == [("United Kingdom", Decimal("415")), ("France", Decimal("107.25")), ("Germany", Decimal("11"))]
    days = [(r["day_name"], r["revenue"]) for r in sales.weekday_revenue(filtered).collect()]
    assert days == [
        ("Monday", Decimal("112.25")), ("Tuesday", Decimal("400")), ("Wednesday", Decimal("1")),
        ("Thursday", Decimal("10")), ("Friday", None), ("Saturday", None), ("Sunday", Decimal("10")),
    ]
    products = [tuple(r) for r in sales.top_products(filtered).collect()]
    assert products == [("BLUE LAMP", Decimal("380")), ("RED MUG", Decimal("135")), ("CAFÉ SIGN", Decimal("7.25")), ("FELT PAD", Decimal("1"))]
    hours = {r[0]: r[1] for r in sales.hourly_revenue(filtered).collect()}
    assert hours == {0: Decimal("300"), 1: Decimal("10"), 9: Decimal("105"), 12: Decimal("10"), 14: Decimal("100"), 23: Decimal("8.25")}


def test_heatmap_fills_zero_only_on_days_with_sales(filtered):
    rows = {r["day_name"]: r for r in sales.weekday_hour_revenue(filtered).collect()}
    assert rows["Monday"]["h09"] == Decimal("105") and rows["Monday"]["h00"] == Decimal("0")
    assert rows["Friday"]["h09"] is None
    cells = sum(v for r in rows.values() for k, v in r.asDict().items() if k.startswith("h") and v is not None)
    assert cells == Decimal("533.25")


def test_top_k_ties_break_by_name(spark):
    lines = spark.createDataFrame(
        [("B", Decimal("5.0000")), ("A", Decimal("5.0000")), ("C", Decimal("9.0000"))],
        "description string, line_total decimal(29,4)",
    )
    assert [r[0] for r in sales.top_products(lines, 2).collect()] == ["C", "A"]


def test_rfm_on_clean_lines(clean):
    got = {r[0]: tuple(r[1:]) for r in rfm.rfm_table(clean).collect()}
    assert got == {
        1: (37, 2, Decimal("405")), 2: (64, 1, Decimal("100")), 3: (37, 1, Decimal("7.25")),
        4: (31, 1, Decimal("22")), 5: (0, 1, Decimal("1")), 6: (0, 1, Decimal("10")),
    }


def test_too_few_customers_is_refused(clean):
    rows = rfm.rfm_table(clean)
    with pytest.raises(rfm.TooFewCustomersError):
        rfm.valid_rfm(rows, k=8)
    with pytest.raises(rfm.TooFewCustomersError):
        rfm.valid_rfm(rows.limit(4))
    assert rfm.valid_rfm(rows, k=4).count() == 6


def test_empty_filter_result_guard_is_opt_in(clean):
    empty = filters.apply_filters(clean, Filters(country="Nowhere"))
    assert empty.count() == 0
    with pytest.raises(ValueError):
        filters.require_rows(empty)
    assert filters.require_rows(clean) is clean


def test_rfm_of_no_lines_is_empty(clean):
    assert rfm.rfm_table(clean.limit(0)).count() == 0
