"""File-based jobs: segment CSV exports and uploaded workbook ingestion."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import cleaning, sales, segments
from shopscope.operators.filters import apply_filters
from shopscope.plans import segmentation
from shopscope.plans.reports import clean_lines
from shopscope.session import new_work_dir
from shopscope.sources.csv_export import export_segments, read_segments_csv
from shopscope.sources.tables import read_table, read_transactions, table_path, write_table
from shopscope.sources.workbooks import decode_workbooks, workbook_raw_lines

log = logging.getLogger(__name__)


def export_segments_csv(
    spark: SparkSession, data_dir: str, k: int = 7, label_set: str = "tricky"
) -> DataFrame:
    """Segments with a custom label set, written as CSV and read back."""
    labels = segmentation.label_set(spark, data_dir, label_set)
    clustered = segmentation._exact_clustered(spark, data_dir, k)
    segs = segments.label_segments(clustered, labels)
    path = export_segments(segs, f"{new_work_dir(spark, 'segments_csv')}/segments.csv")
    return read_segments_csv(spark, path)


def customer_segmentation_export(
    spark: SparkSession, data_dir: str, k: int = 4, log_monetary: bool = True
) -> DataFrame:
    """The dashboard's segmentation end to end, ending in a CSV of all customers.

    Writes the segment summary table and the CSV under a fresh work folder and returns
    the CSV read back.
    """
    work = new_work_dir(spark, "segmentation_export")
    segs = write_table(
        segmentation.segment_customers_of(clean_lines(spark, data_dir), k, log_monetary),
        f"{work}/segments",
    )
    write_table(segments.segment_summary(segs), f"{work}/segment_summary")
    path = export_segments(segs, f"{work}/customer_segments.csv")
    return read_segments_csv(spark, path)


def decoded_workbooks(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Decode the uploaded workbooks once into a table; returns (files, decoded)."""
    files = read_table(spark, data_dir, "workbook_files")
    decoded = write_table(decode_workbooks(files), f"{work}/decoded")
    return files, decoded


def quarantine_unreadable(decoded: DataFrame, path: str) -> DataFrame:
    """Write the unreadable uploads with their reason; return that table."""
    bad = decoded.filter((F.col("kind") == "file") & F.col("error").isNotNull())
    return write_table(bad.select("path", F.col("error").alias("reason")), path)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode uploaded workbooks, skip unreadable files, clean the lines, write them."""
    work = new_work_dir(spark, "ingest_workbooks")
    files, decoded = decoded_workbooks(spark, data_dir, work)
    unreadable = quarantine_unreadable(decoded, f"{work}/unreadable")
    if skipped := unreadable.count():
        examples = [r["path"] for r in unreadable.limit(5).collect()]
        log.warning("skipped %d unreadable workbooks, such as %s", skipped, ", ".join(examples))
    lacking = decoded.filter(
        (F.col("kind") == "file") & F.col("error").isNull() & (F.col("missing") != "")
    ).select("path", "missing").limit(20).collect()
    if lacking:
        detail = "; ".join(f"{r['path']} lacks {r['missing']}" for r in lacking)
        raise cleaning.MissingColumnsError([detail])
    clean = cleaning.clean_transactions(workbook_raw_lines(decoded, files))
    return write_table(clean, f"{work}/clean_lines")


def usable_workbooks(uploads: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """``(files, raw lines)`` of a listing of workbooks, decoded once below ``work``.

    ``files`` names the fault of each file that is unreadable or lacks columns. Such files give no
    lines; they are listed with the reason in the table ``quarantine``.
    """
    decoded = write_table(decode_workbooks(uploads), f"{work}/decoded")
    status = F.when(F.col("error").isNotNull(), "unreadable").when(F.col("missing") != "", "missing columns")
    files = decoded.filter("kind = 'file'").select("path", status.alias("fault"), "missing", "error")
    faulty = files.filter("fault IS NOT NULL")
    write_table(faulty.select("path", "fault", F.coalesce("error", "missing").alias("reason")), f"{work}/quarantine")
    return files, workbook_raw_lines(decoded.join(faulty, "path", "left_anti"), uploads)


def load_sources(spark: SparkSession, locations: Sequence[str], work: str | None = None) -> DataFrame:
    """Clean lines of all ``locations`` as one table, whatever format each has.

    A location is a Parquet table or a ``.csv`` file of raw lines, an ``.xlsx`` workbook (or a
    pattern such as ``uploads/*.xlsx``), or a Parquet table that lists workbooks with their path,
    modification time and content. Workbooks that cannot be loaded are set aside with the reason.
    """
    work = work or new_work_dir(spark, "load_sources")
    cleaned = []
    for number, location in enumerate(locations):
        if location.lower().endswith(".xlsx"):
            lines = spark.read.format("binaryFile").load(location)
        else:
            lines = read_transactions(spark, [location])
        if {"path", "content", "modificationTime"} <= set(lines.columns):
            files, lines = usable_workbooks(lines, f"{work}/workbooks-{number}")
            if faulty := files.filter("fault IS NOT NULL").count():
                log.warning("%s: set aside %d workbooks, see %s/workbooks-%d/quarantine", location, faulty, work, number)
        cleaned.append(cleaning.clean_transactions(lines))
    return write_table(reduce(DataFrame.union, cleaned), f"{work}/clean_lines")


def load_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines and all uploaded workbooks in one table of clean lines."""
    tables = ("invoice_lines", "workbook_files", "workbook_uploads")
    return load_sources(spark, [table_path(data_dir, name) for name in tables])


def dashboard_per_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of each uploaded workbook, or why it could not be loaded.

    Also writes the clean lines and the revenue reports of the loaded workbooks, and the files
    set aside with the reason. A workbook without valid lines has figures of 0.
    """
    work = new_work_dir(spark, "workbook_dashboards")
    files, lines = usable_workbooks(read_table(spark, data_dir, "workbook_uploads"), work)
    lines = apply_filters(write_table(cleaning.clean_transactions(lines), f"{work}/clean_lines"))
    write_table(sales.revenue_breakdowns(lines, "source_file"), f"{work}/reports")
    figures = files.join(sales.kpis_by(lines, "source_file").withColumnRenamed("source_file", "path"), "path", "left")
    loaded = F.col("fault").isNull()
    return figures.select(
        "path",
        F.coalesce("fault", F.lit("loaded")).alias("status"),
        F.when(F.col("fault") == "missing columns", F.col("missing")).alias("missing"),
        *[
            F.when(loaded, F.coalesce(c, F.lit(0))).cast(kind).alias(c)
            for c, kind in (
                ("revenue", "decimal(38,4)"),
                ("orders", "bigint"),
                ("customers", "bigint"),
                ("avg_order_value", "double"),
            )
        ],
    )


def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: readable, first sheet, data rows, clean lines and missing headers."""
    work = new_work_dir(spark, "workbook_manifest")
    files, decoded = decoded_workbooks(spark, data_dir, work)
    quarantine_unreadable(decoded, f"{work}/unreadable")
    clean = cleaning.clean_transactions(workbook_raw_lines(decoded, files))
    kept = clean.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("_clean"))
    per_file = decoded.groupBy("path").agg(
        F.max(F.when(F.col("kind") == "file", F.col("error").isNull())).alias("readable"),
        F.max(F.when(F.col("kind") == "file", F.col("sheet"))).alias("sheet"),
        F.count_if(F.col("kind") == "line").alias("_rows"),
        F.max(F.when(F.col("kind") == "file", F.col("missing"))).alias("missing"),
    )
    joined = per_file.join(kept, "path", "left")
    readable = F.col("readable")
    return joined.select(
        "path",
        "readable",
        F.when(readable, F.col("sheet")).alias("sheet"),
        F.when(readable, F.col("_rows")).cast("bigint").alias("data_rows"),
        F.when(readable, F.coalesce(F.col("_clean"), F.lit(0))).cast("bigint").alias("clean_lines"),
        F.when(readable, F.col("missing")).alias("missing"),
    )

