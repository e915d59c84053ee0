"""The dashboard's four filters and the values that parameterise them.

Filters run in a fixed order: country, date range, product search, then minimum invoice
total. The invoice total is taken over the lines that survived the first three, so a
search can push an invoice under the minimum. The first three are row predicates that
Catalyst fuses with the scan; only the invoice minimum needs invoice-level totals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import ntz_literal
from shopscope.functions.search import case_insensitive_match, normalize_search
from shopscope.schema import MONEY

ALL_COUNTRIES = "All"


@dataclass(frozen=True)
class Filters:
    """One filter setting. ``None`` (or ``"All"`` for the country) means no restriction."""

    country: str | None = None
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    search: str | None = None
    minimum: float = 0.0


def filter_country(tx: DataFrame, country: str | None = None) -> DataFrame:
    """Keep the lines of one country (exact, case-sensitive); None or 'All' keeps all."""
    if country is None or country == ALL_COUNTRIES:
        return tx
    return tx.filter(F.col("country") == F.lit(country))


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_date_range(tx: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep lines with start 00:00 <= invoice_ts < end + 1 day; None means unbounded.

    The same bounds go to ``invoice_month`` where the lines have it, so a table stored by month
    is read for the months in question only.
    """
    start, end = _as_date(start_date), _as_date(end_date)
    ts, by_month = F.col("invoice_ts"), "invoice_month" in tx.columns
    if start is not None:
        tx = tx.filter(ts >= ntz_literal(start))
        if by_month:
            tx = tx.filter(F.col("invoice_month") >= F.lit(start.replace(day=1)))
    if end is not None:
        tx = tx.filter(ts < ntz_literal(end + dt.timedelta(days=1)))
        if by_month:
            tx = tx.filter(F.col("invoice_month") <= F.lit(end))
    return tx


def search_products(tx: DataFrame, search: str | None = "") -> DataFrame:
    """Keep lines whose description matches the trimmed search pattern, ignoring case.

    Blank text keeps every line, null descriptions included; otherwise null descriptions
    never match. An invalid pattern raises when the job runs.
    """
    pattern = normalize_search(search)
    if pattern is None:
        return tx
    return tx.filter(case_insensitive_match(F.col("description"), pattern))


def invoice_totals(tx: DataFrame) -> DataFrame:
    """One row per invoice: line count, exact total, first time, distinct customers."""
    return (
        tx.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("line_total").cast(MONEY).alias("total"),
            F.min("invoice_ts").alias("first_ts"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def filter_min_invoice_total(
    tx: DataFrame, minimum: float = 0.0, nonnegative_lines: bool = False
) -> DataFrame:
    """Keep every line of the invoices whose total over ``tx`` reaches ``minimum``.

    Lines without an invoice number are always dropped. Totals are computed by a partial
    aggregation per invoice and joined back with a left-semi join, so only one small row
    per invoice crosses the network before the join; adaptive execution broadcasts the
    qualifying invoices when they are small and splits skewed invoices when they are not.
    When every line total is known to be non-negative (true of clean lines) a minimum of
    zero or less keeps every invoice, and the aggregation is skipped altogether.
    """
    tx = tx.filter(F.col("invoice_no").isNotNull())
    if nonnegative_lines and minimum <= 0:
        return tx
    qualifying = (
        tx.groupBy("invoice_no")
        .agg(F.sum("line_total").alias("_total"))
        .filter(F.col("_total") >= F.lit(minimum).cast("decimal(38,4)"))
        .select("invoice_no")
    )
    return tx.join(qualifying, "invoice_no", "left_semi").select(*tx.columns)


def apply_filters(tx: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Country, date range, search, then the invoice minimum, over clean lines."""
    f = filters or Filters()
    out = filter_country(tx, f.country)
    out = filter_date_range(out, f.start_date, f.end_date)
    out = search_products(out, f.search)
    return filter_min_invoice_total(out, f.minimum, nonnegative_lines=True)


def require_rows(tx: DataFrame) -> DataFrame:
    """Opt-in guard: fail when a filter setting leaves no lines."""
    if tx.isEmpty():
        raise ValueError("no lines match the current filters; relax them")
    return tx


def list_countries(tx: DataFrame) -> DataFrame:
    """Distinct non-null countries, compared exactly, in code-point order."""
    return (
        tx.select("country")
        .filter(F.col("country").isNotNull())
        .distinct()
        .orderBy(F.col("country").cast("binary"))
    )


def filter_bounds(tx: DataFrame) -> DataFrame:
    """First and last invoice date and the largest line total rounded down."""
    return tx.agg(
        F.to_date(F.min("invoice_ts")).alias("min_date"),
        F.to_date(F.max("invoice_ts")).alias("max_date"),
        F.floor(F.max("line_total")).cast("bigint").alias("max_line_total"),
    )
