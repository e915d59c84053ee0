"""Incremental loading: delivery files as batches, merged into tables exactly once.

Raw lines arrive grouped by delivery file (``SourceFile``). Batches are taken in order
of their first arrival (ties by file name). Several batches may share one commit, but a
batch is never split over commits and never committed twice: the commit log records
every batch a step consumed, and a rerun (after a stop or by mistake) only picks up
batches that are not in the log.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.session import checkpointed
from shopscope.operators.cleaning import clean_transactions
from shopscope.schema import MONEY
from shopscope.sources.commit_log import CommitLog


def late_arrivals(tx: DataFrame, hours: int = 24) -> DataFrame:
    """Clean lines received more than ``hours`` after their invoice time."""
    delay = F.timestamp_diff("MINUTE", F.col("invoice_ts"), F.col("received_at"))
    late = F.col("received_at") > F.col("invoice_ts") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return tx.filter(late).select(
        "invoice_no",
        "stock_code",
        "invoice_ts",
        "received_at",
        "source_file",
        delay.cast("bigint").alias("delay_minutes"),
    )


def batch_order(raw: DataFrame) -> DataFrame:
    """(SourceFile, first_seen): one row per delivery file."""
    return raw.groupBy("SourceFile").agg(F.min("ReceivedAt").alias("first_seen"))


def pending_batches(order: DataFrame, log: CommitLog, limit: int) -> DataFrame:
    """The next ``limit`` uncommitted delivery files of ``order``, in arrival order."""
    done = log.committed_batches().withColumnRenamed("batch", "SourceFile")
    pending = order.join(done, "SourceFile", "left_anti")
    return pending.orderBy("first_seen", "SourceFile").limit(limit).select("SourceFile")


def run_batches(
    raw: DataFrame,
    log: CommitLog,
    step_fn: Callable[[DataFrame, int], tuple[str, dict]],
    batches_per_commit: int = 5000,
    max_steps: int | None = None,
) -> int:
    """Feed uncommitted batches to ``step_fn`` in order, committing after each step.

    ``step_fn(raw_of_batches, step)`` writes its output and returns ``(folder, meta)`` to
    record. ``max_steps`` stops early, as an interrupted run would; calling again resumes at
    the first uncommitted batch. The arrival order of the delivery files (one small row per
    file) is computed once per run. A step reads the raw lines once, and of a table stored by
    delivery file only the part with its own. Returns steps run.
    """
    order = checkpointed(batch_order(raw))
    steps = 0
    while max_steps is None or steps < max_steps:
        batches = checkpointed(pending_batches(order, log, batches_per_commit))
        found = batches.agg(F.count(F.lit(1)).alias("batches"), F.min("SourceFile").alias("first"), F.max("SourceFile").alias("last")).first()
        if not found["batches"]:
            break
        step = log.last_step() + 1
        # Names mostly follow the order of arrival, so these bounds let the scan skip other steps' lines.
        lines = raw.where(F.col("SourceFile").between(F.lit(found["first"]), F.lit(found["last"])))
        folder, meta = step_fn(lines.join(batches, "SourceFile", "left_semi"), step)
        log.commit_batches(step, batches.withColumnRenamed("SourceFile", "batch"), folder, meta)
        steps += 1
    return steps


def append_clean_batches(
    raw: DataFrame, log: CommitLog, batches_per_commit: int = 5000, max_steps: int | None = None
) -> int:
    """Append each delivery file's clean lines to the table at ``log.root`` once."""

    def step_fn(part: DataFrame, step: int):
        folder = log.new_folder(step)
        clean_transactions(part).write.parquet(folder)
        return folder, {}

    return run_batches(raw, log, step_fn, batches_per_commit, max_steps)


def read_committed(log: CommitLog, schema) -> DataFrame:
    """The table made of every committed data folder."""
    folders = log.folders()
    spark = log.spark
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


#: Parts of a merged table by a hash of its key; a merge writes only those it changes.
BUCKETS = 16


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def changed_buckets(rows: DataFrame, keys: list[str], buckets: int) -> set[int]:
    if buckets == 1:
        return set() if rows.isEmpty() else {0}
    return {r[0] for r in rows.select(bucket_of(keys, buckets)).distinct().collect()}


def read_merged(log: CommitLog, schema: str, only: set[int] | None = None) -> DataFrame:
    """A merged table, or ``only`` some of its buckets, each as its latest merge left it."""
    versions = log.latest()[2].get("versions", {})
    folders = [f"{folder}/bucket={b}" for b, folder in versions.items() if only is None or int(b) in only]
    if not folders:
        return log.spark.createDataFrame([], schema)
    return log.spark.read.schema(schema).parquet(*folders)


def write_merged(log: CommitLog, rows: DataFrame, keys: list[str], buckets: int, step: int, changed: set[int]) -> dict:
    """Write the ``changed`` buckets to a new folder; returns where every bucket now lies."""
    folder = log.new_folder(step)
    placed = rows.withColumn("bucket", bucket_of(keys, buckets))
    if buckets > 1:
        placed = placed.repartition("bucket")
    placed.write.partitionBy("bucket").parquet(folder)
    return log.latest()[2].get("versions", {}) | {str(b): folder for b in changed}


CUSTOMER_TOTALS_SCHEMA = (
    "customer_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, frequency bigint, "
    "monetary decimal(38,4), lines bigint"
)
INVOICE_PAIRS_SCHEMA = "customer_id bigint, invoice_no string"


def merge_customer_totals(
    raw: DataFrame, log: CommitLog, batches_per_commit: int = 5000, max_steps: int | None = None
) -> int:
    """Merge each delivery file into per-customer totals, exactly once per file.

    Customers lie in buckets, and a step reads and writes only the buckets of the customers it
    brings. Distinct invoices are exact across batches: the (customer, invoice) pairs already
    counted are kept in an append-only side table, and a step counts only pairs it has not seen.
    """
    spark = raw.sparkSession

    def known_pairs(changed: set[int]) -> DataFrame:
        metas = log.entries().where("meta IS NOT NULL").select("meta").collect()
        folders = sorted(json.loads(r["meta"])["pairs"] for r in metas)
        if not folders:
            return spark.createDataFrame([], INVOICE_PAIRS_SCHEMA)
        reader = spark.read.schema(f"{INVOICE_PAIRS_SCHEMA}, step string, bucket int")
        pairs = reader.option("basePath", f"{log.root.rstrip('/')}/pairs").parquet(*folders)
        return pairs.where(F.col("bucket").isin(*changed)).select("customer_id", "invoice_no")

    def step_fn(part: DataFrame, step: int):
        # The lines are read and cleaned once; all the rest works on one row per invoice.
        invoices = checkpointed(
            clean_transactions(part).groupBy("customer_id", "invoice_no").agg(
                F.min("invoice_ts").alias("_first"),
                F.max("invoice_ts").alias("_last"),
                F.sum("line_total").cast(MONEY).alias("_spend"),
                F.count(F.lit(1)).alias("_lines"),
            )
        )
        batch = checkpointed(
            invoices.groupBy("customer_id").agg(
                F.min("_first").alias("_first"),
                F.max("_last").alias("_last"),
                F.sum("_spend").cast(MONEY).alias("_spend"),
                F.sum("_lines").alias("_lines"),
            )
        )
        changed = changed_buckets(batch, ["customer_id"], BUCKETS)
        pairs_dir = log.new_folder(step, "pairs")
        new_pairs = (
            invoices.filter(F.col("invoice_no").isNotNull())
            .select("customer_id", "invoice_no")
            .join(known_pairs(changed), ["customer_id", "invoice_no"], "left_anti")
        )
        placed = new_pairs.withColumn("bucket", bucket_of(["customer_id"], BUCKETS))
        placed.repartition("bucket", F.pmod(F.xxhash64("invoice_no"), F.lit(8))).write.partitionBy("bucket").parquet(pairs_dir)
        fresh = (
            spark.read.schema(f"{INVOICE_PAIRS_SCHEMA}, bucket int").parquet(pairs_dir)
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_new_invoices"))
        )
        old = read_merged(log, CUSTOMER_TOTALS_SCHEMA, changed)
        merged = old.join(batch.join(fresh, "customer_id", "left"), "customer_id", "full_outer").select(
            "customer_id",
            F.least("first_ts", "_first").alias("first_ts"),
            F.greatest("last_ts", "_last").alias("last_ts"),
            (F.coalesce("frequency", F.lit(0)) + F.coalesce("_new_invoices", F.lit(0))).cast("bigint").alias("frequency"),
            (F.coalesce("monetary", F.lit(0)) + F.coalesce("_spend", F.lit(0))).cast(MONEY).alias("monetary"),
            (F.coalesce("lines", F.lit(0)) + F.coalesce("_lines", F.lit(0))).cast("bigint").alias("lines"),
        )
        versions = write_merged(log, merged, ["customer_id"], BUCKETS, step, changed)
        return pairs_dir, {"versions": versions, "pairs": pairs_dir}

    return run_batches(raw, log, step_fn, batches_per_commit, max_steps)


def read_latest_version(log: CommitLog, schema) -> DataFrame:
    """The latest committed version of a copy-on-write table."""
    _, folder, _ = log.latest()
    if folder is None:
        return log.spark.createDataFrame([], schema)
    return log.spark.read.schema(schema).parquet(folder)


def merge_by_key(
    log: CommitLog,
    run: DataFrame,
    key: str | list[str],
    run_id: str,
    schema: str,
    buckets: int = BUCKETS,
    in_order: bool = False,
) -> bool:
    """Upsert ``run`` into the merged table by ``key``; a committed run id is a no-op.

    Rows whose key is in the run are replaced (keys compared null-safely), new keys are
    inserted, other rows are left as they were, and buckets without any of the run's keys are
    neither read nor written. A table keeps the ``buckets`` of its first merge. Where runs come
    ``in_order``, as a stream's do, only the latest can come again. Returns whether anything was
    committed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if log.is_committed(run_id, in_order):
        return False
    buckets = log.latest()[2].get("buckets", buckets)
    changed = changed_buckets(run, keys, buckets)
    old = read_merged(log, schema, changed)
    incoming = run.select(*old.columns)
    replaced = incoming.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [old[k].eqNullSafe(replaced[f"_k_{k}"]) for k in keys]
    merged = old.join(replaced, cond, "left_anti").unionByName(incoming)
    step = log.last_step() + 1
    versions = write_merged(log, merged, keys, buckets, step, changed)
    log.commit(step, [run_id], next(iter(versions.values()), ""), {"versions": versions, "buckets": buckets})
    return True
