"""The dashboard's whole run for one filter setting, as one job.

Cleans the raw lines once into a table and computes every report from it, the revenue by time
and country from sums taken in one pass. Each report is written as its own table, and the
segmentation of all clean lines is exported. The
reports and the segmentation are independent Spark jobs over the same clean table and run
concurrently, so small reports do not wait on each other. An empty filter result still writes every
report (empty or all-null) and is logged, not raised.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import filters, profiling, sales, segments
from shopscope.operators.filters import Filters
from shopscope.operators.rfm import TooFewCustomersError
from shopscope.plans import segmentation
from shopscope.plans.reports import clean_lines
from shopscope.session import new_work_dir
from shopscope.sources.csv_export import export_segments
from shopscope.sources.tables import write_table

log = logging.getLogger(__name__)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    setting: Filters | None = None,
    n_products: int = 10,
    k: int = 4,
    log_monetary: bool = True,
    use_filtered: bool = False,
    target: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Run every report for one setting; return the headline figures of this run."""
    work = target or new_work_dir(spark, "dashboard")
    clean = write_table(clean_lines(spark, data_dir), f"{work}/clean_lines")
    filtered = filters.apply_filters(clean, setting)
    empty = filtered.isEmpty()
    if empty:
        log.warning("no lines match the filter setting %s; reports will be empty", setting)
    sums = write_table(sales.revenue_by_time_and_country(filtered), f"{work}/revenue_sums")
    reports = {
        "sales_kpis": sales.sales_kpis(filtered),
        "monthly_revenue": sales.monthly_revenue(sums),
        "top_countries": sales.top_countries(sums),
        "weekday_revenue": sales.weekday_revenue(sums),
        "top_products": sales.top_products(filtered, n_products),
        "hourly_revenue": sales.hourly_revenue(sums),
        "weekday_hour_revenue": sales.weekday_hour_revenue(sums),
        "preview": profiling.preview(filtered),
        "describe_numeric": profiling.describe_numeric(filtered),
        "correlation_matrix": profiling.correlation_matrix(filtered),
    }

    def write(item):
        name, df = item
        return name, write_table(df, f"{work}/reports/{name}")

    def segment():
        seg_lines = filtered if use_filtered and not empty else clean
        try:
            found = segmentation.segment_customers_of(seg_lines, k, log_monetary)
        except TooFewCustomersError as refused:
            log.warning("the dashboard has no segments: %s", refused)
            return
        segs = write_table(found, f"{work}/segments")
        write_table(segments.segment_summary(segs), f"{work}/reports/segment_summary")
        export_segments(segs, f"{work}/customer_segments.csv")

    with ThreadPoolExecutor(max_workers=max(1, parallelism or len(reports) + 1)) as pool:
        segmented = pool.submit(segment)
        written = dict(pool.map(write, reports.items()))
        segmented.result()
    return written["sales_kpis"]
