"""Incremental and merge jobs: batch-by-batch loads, upserts, partitioned rewrites."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import incremental, rfm, segments
from shopscope.plans import segmentation
from shopscope.plans.reports import clean_lines, raw_lines
from shopscope.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, MONEY
from shopscope.session import checkpointed, new_work_dir
from shopscope.sources.commit_log import CommitLog

log = logging.getLogger(__name__)

SEGMENTS_SCHEMA = (
    "customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,4), "
    "cluster int, segment string"
)


def incremental_clean_by_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches_per_commit: int = 5000,
    max_steps: int | None = None,
) -> DataFrame:
    """Append each delivery file's clean lines once; rerunning resumes where it stopped."""
    log = CommitLog(spark, target or new_work_dir(spark, "clean_by_batch"))
    incremental.append_clean_batches(raw_lines(spark, data_dir), log, batches_per_commit, max_steps)
    return incremental.read_committed(log, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def upsert_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches_per_commit: int = 5000,
    max_steps: int | None = None,
) -> DataFrame:
    """Merge delivery files into per-customer purchase totals, each file exactly once."""
    log = CommitLog(spark, target or new_work_dir(spark, "customer_totals"))
    incremental.merge_customer_totals(raw_lines(spark, data_dir), log, batches_per_commit, max_steps)
    return incremental.read_merged(log, incremental.CUSTOMER_TOTALS_SCHEMA)


def upsert_customer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Merge one segmentation run over all clean lines into a customer segment table."""
    log = CommitLog(spark, target or new_work_dir(spark, "customer_segments"))
    run = checkpointed(segmentation.segment_customers_of(clean_lines(spark, data_dir)))
    incremental.merge_by_key(log, run, "customer_id", run_id or f"run-{uuid.uuid4().hex}", SEGMENTS_SCHEMA)
    return incremental.read_merged(log, SEGMENTS_SCHEMA)


def segment_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Customers whose segment changed with the latest month: old and new segment.

    Merges two reproducible runs into a customer segment table, the first without the latest
    month, the second with it. Runs go by their latest month, so a table that is kept merges every
    month once. A run with too few customers merges nothing.
    """
    table = CommitLog(spark, target or new_work_dir(spark, "segment_changes"))
    lines = clean_lines(spark, data_dir)
    runs = []
    for part in (segmentation.lines_before_latest_month(lines), lines):
        run_id = f"until {part.agg(F.max('invoice_month')).first()[0]}"
        try:
            run = checkpointed(segments.label_segments(segmentation.exactly_clustered(rfm.rfm_table(part))))
        except rfm.TooFewCustomersError as refused:
            log.warning("segmentation run %s merges nothing: %s", run_id, refused)
            return spark.createDataFrame([], "customer_id bigint, old_segment string, new_segment string")
        incremental.merge_by_key(table, run, "customer_id", run_id, SEGMENTS_SCHEMA)
        runs.append(run)
    old, new = runs
    new = new.select("customer_id", F.col("segment").alias("new_segment"))
    changed = old.join(new, "customer_id").where("segment != new_segment")
    return changed.select("customer_id", F.col("segment").alias("old_segment"), "new_segment")


def write_clean_by_month(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rewrite the clean lines as a table partitioned by invoice month; return a manifest.

    Lines are range-partitioned on (month, a hash of the line) into ``partitions`` tasks
    (default: the session's shuffle partitions). Each task then covers a slice of one or
    two months, a busy month is spread over proportionally more tasks, and the table
    gets about one file per task rather than one per task and month.

    Every rewrite is a new version under ``target``, made current by the table's commit
    log (see ``read_clean_by_month``); earlier versions are replaced for readers without
    anything being deleted.
    """
    log = CommitLog(spark, target or new_work_dir(spark, "clean_by_month"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = clean_lines(spark, data_dir)
    spread = F.pmod(F.xxhash64(*CLEAN_COLUMNS), F.lit(1 << 20))
    step = log.last_step() + 1
    folder = log.new_folder(step)
    (
        clean.repartitionByRange(n, F.col("invoice_month"), spread)
        .write.partitionBy("invoice_month")
        .parquet(folder)
    )
    log.commit(step, [], folder)
    back = read_clean_by_month(spark, log.root)
    return back.groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast(MONEY).alias("revenue")
    )


def read_clean_by_month(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table written by ``write_clean_by_month``."""
    return incremental.read_latest_version(CommitLog(spark, target), CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
