"""Dashboard jobs over a data folder: load, clean, filter and report.

Each function reads the raw invoice lines of ``data_dir``, cleans them (a projection and
filter fused into the scan), applies a filter setting and produces one report. Defaults
are the dashboard's: every country, the whole date span, no search, no minimum.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.dates import US_LAYOUT
from shopscope.operators import baskets, cancellations, cleaning, date_layouts, filters, period_summary, product_index
from shopscope.operators import profiling, sales
from shopscope.operators.filters import Filters
from shopscope.session import checkpointed, new_work_dir
from shopscope.sources.tables import read_transactions, table_path, write_table

log = logging.getLogger(__name__)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice lines of a data folder (first of the usual locations that exists)."""
    base = data_dir.rstrip("/")
    return read_transactions(
        spark, [table_path(base, "invoice_lines"), f"{base}/invoice_lines"]
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of a data folder, computed on the fly from the raw lines."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def filtered_lines(
    spark: SparkSession, data_dir: str, setting: Filters | None = None
) -> DataFrame:
    return filters.apply_filters(clean_lines(spark, data_dir), setting)


def load_clean_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the raw lines and write them as the clean-lines table; return the table."""
    path = target or f"{new_work_dir(spark, 'clean_lines')}/lines"
    return write_table(clean_lines(spark, data_dir), path)


def cleaning_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every dropped raw line with its reason to a quarantine table; return it."""
    path = target or f"{new_work_dir(spark, 'quarantine')}/rejects"
    return write_table(cleaning.cleaning_rejects(raw_lines(spark, data_dir)), path)


def rejected_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: raw lines, kept lines and lines dropped by each cleaning rule."""
    return cleaning.rejected_line_counts(raw_lines(spark, data_dir))


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries of the clean lines, the domain of the country filter."""
    return filters.list_countries(clean_lines(spark, data_dir))


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last invoice date and the largest line total, the filter defaults."""
    return filters.filter_bounds(clean_lines(spark, data_dir))


def filter_country(spark: SparkSession, data_dir: str, country: str = "Germany") -> DataFrame:
    """Clean lines of one country (exact match)."""
    return filters.filter_country(clean_lines(spark, data_dir), country)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2022, 11, 1),
    end_date: dt.date = dt.date(2022, 11, 30),
) -> DataFrame:
    """Clean lines invoiced between two dates, both whole days included."""
    return filters.filter_date_range(clean_lines(spark, data_dir), start_date, end_date)


def search_products(
    spark: SparkSession, data_dir: str, search: str = " lantern|crème "
) -> DataFrame:
    """Clean lines whose description matches a case-insensitive pattern."""
    return filters.search_products(clean_lines(spark, data_dir), search)


def search_product_index(
    spark: SparkSession, data_dir: str, search: str = "lantern|crème", target: str | None = None
) -> DataFrame:
    """Clean lines stored by product, searched by an index of the descriptions.

    The index is written to ``target``; more searches of it go to
    :func:`shopscope.operators.product_index.search_product_index`.
    """
    folder = target or new_work_dir(spark, "product_index")
    product_index.save_product_index(clean_lines(spark, data_dir), folder)
    return product_index.search_product_index(spark, folder, search)


def filter_min_invoice_total(
    spark: SparkSession, data_dir: str, minimum: float = 1000.0
) -> DataFrame:
    """Every line of the invoices whose total reaches a minimum."""
    return filters.filter_min_invoice_total(
        clean_lines(spark, data_dir), minimum, nonnegative_lines=True
    )


def apply_filters(
    spark: SparkSession, data_dir: str, setting: Filters | None = None
) -> DataFrame:
    """Country, date range, search and invoice minimum, in that order."""
    return filtered_lines(spark, data_dir, setting)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice: lines, exact total, first time, distinct customers."""
    return filters.invoice_totals(clean_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines received more than a day after their invoice time."""
    from shopscope.operators.incremental import late_arrivals as late

    return late(clean_lines(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue, orders, customers and average order value of the filtered lines."""
    return sales.sales_kpis(filtered_lines(spark, data_dir, setting))


def approx_sales_kpis(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Headline figures with approximate distinct counts, for very large inputs."""
    return sales.approx_sales_kpis(filtered_lines(spark, data_dir, setting))


def country_kpis(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """The headline figures for every country at once."""
    return sales.country_kpis(filtered_lines(spark, data_dir, setting))


def approx_country_customers(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Per country: exact revenue, approximate distinct customers and orders."""
    return sales.approx_country_customers(filtered_lines(spark, data_dir, setting))


def monthly_revenue(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue per calendar month, the revenue-over-time series."""
    return sales.monthly_revenue(filtered_lines(spark, data_dir, setting))


def monthly_kpis(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue, orders, active customers and average order value per month."""
    return sales.monthly_kpis(filtered_lines(spark, data_dir, setting))


def monthly_revenue_by_country(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue per country and month."""
    return sales.monthly_revenue_by_country(filtered_lines(spark, data_dir, setting))


def top_countries(spark: SparkSession, data_dir: str, n: int = 10, setting: Filters | None = None) -> DataFrame:
    """The countries with the most revenue."""
    return sales.top_countries(filtered_lines(spark, data_dir, setting), n)


def top_products(spark: SparkSession, data_dir: str, n: int = 10, setting: Filters | None = None) -> DataFrame:
    """The products (by description) with the most revenue."""
    return sales.top_products(filtered_lines(spark, data_dir, setting), n)


def top_products_by_country(spark: SparkSession, data_dir: str, n: int = 10, setting: Filters | None = None) -> DataFrame:
    """Each country's own top products."""
    return sales.top_products_by_country(filtered_lines(spark, data_dir, setting), n)


def product_monthly_revenue(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue, units and lines per product and month."""
    return sales.product_monthly_revenue(filtered_lines(spark, data_dir, setting))


def products_bought_together(
    spark: SparkSession, data_dir: str, n: int = 10, setting: Filters | None = None
) -> DataFrame:
    """For each product the others most often on the same invoice, for cross-selling."""
    return baskets.products_bought_together(filtered_lines(spark, data_dir, setting), n)


def customer_retention(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """How many customers of each first-purchase month buy again later, and what they spend."""
    return sales.customer_retention(filtered_lines(spark, data_dir, setting))


def weekday_revenue(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue per weekday, Monday first, null for days without sales."""
    return sales.weekday_revenue(filtered_lines(spark, data_dir, setting))


def hourly_revenue(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Revenue per hour of the day."""
    return sales.hourly_revenue(filtered_lines(spark, data_dir, setting))


def weekday_hour_revenue(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """The weekday by hour revenue heatmap table."""
    return sales.weekday_hour_revenue(filtered_lines(spark, data_dir, setting))


def revenue_reconciliation(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Every breakdown summed and compared with the headline revenue; fails on a gap.

    The filtered lines feed seven reports, so they are kept in memory (spilling to disk)
    while the seven-row result is computed and committed; the check then reads that.
    """
    lines = filtered_lines(spark, data_dir, setting).persist()
    try:
        report = checkpointed(sales.revenue_reconciliation(lines))
    finally:
        lines.unpersist()
    return sales.assert_reconciled(report)


def preview(spark: SparkSession, data_dir: str, n: int = 50, setting: Filters | None = None) -> DataFrame:
    """The first filtered lines in a stable order."""
    return profiling.preview(filtered_lines(spark, data_dir, setting), n)


def select_numeric(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """The numeric columns of the filtered lines."""
    return profiling.select_numeric(filtered_lines(spark, data_dir, setting))


def describe_numeric(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Summary statistics of each numeric column, rounded to cents."""
    return profiling.describe_numeric(filtered_lines(spark, data_dir, setting))


def approx_describe_numeric(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Summary statistics with approximate quartiles, unrounded."""
    return profiling.describe_numeric(filtered_lines(spark, data_dir, setting), approx=True)


def describe_by_country(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Per-country statistics of quantity, unit price and line total."""
    return profiling.describe_by_country(filtered_lines(spark, data_dir, setting))


def correlation_matrix(spark: SparkSession, data_dir: str, setting: Filters | None = None) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns."""
    return profiling.correlation_matrix(filtered_lines(spark, data_dir, setting))


def kpis_for_any_period(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Headline figures and quartiles of every span of months, from a saved monthly summary."""
    path = target or f"{new_work_dir(spark, 'month_summary')}/months"
    summary = write_table(period_summary.summarize_months(filtered_lines(spark, data_dir)), path)
    return period_summary.every_period_kpis(summary)


def load_by_date_layout(raw: DataFrame, day_first: bool | None = None, target: str | None = None) -> DataFrame:
    """Clean lines of deliveries whose files write dates with slashes day first or month first.

    Each file's layout is told from all its dates, unless ``day_first`` sets it for all. Below
    ``target``, ``layouts`` reports what was found, and ``ambiguous`` holds the lines whose dates
    fit both layouts equally.
    """
    work = target or new_work_dir(raw.sparkSession, "date_layouts")
    layouts = write_table(date_layouts.detect_layouts(cleaning.require_columns(raw)), f"{work}/layouts")
    if day_first is not None:
        layouts = layouts.withColumn("layout", F.lit(date_layouts.DAY_FIRST if day_first else date_layouts.MONTH_FIRST))
    unclear = layouts.where(F.col("layout") == date_layouts.AMBIGUOUS)
    if examples := [r["source_file"] for r in unclear.limit(5).collect()]:
        log.warning("the layout of dates is unclear in files such as %s", ", ".join(map(str, examples)))
    held = raw.join(unclear.select(F.col("source_file").alias("SourceFile")), "SourceFile", "left_semi")
    write_table(held.where(F.col("InvoiceDate").rlike(US_LAYOUT)), f"{work}/ambiguous")
    return write_table(cleaning.clean_transactions(date_layouts.read_by_layout(raw, layouts)), f"{work}/clean_lines")


def cancelled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled line with the purchase it most likely takes back."""
    raw = raw_lines(spark, data_dir)
    return cancellations.cancelled_purchases(cancellations.cancelled_lines(raw), cleaning.clean_transactions(raw))


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue less repeated deliveries and cancellations."""
    raw = raw_lines(spark, data_dir)
    return cancellations.monthly_net_revenue(cleaning.clean_transactions(raw), cancellations.cancelled_lines(raw))
