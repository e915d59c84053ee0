"""The best-selling products of a stream in bounded memory, with exact revenue.

Neither a state store nor a merged table holds every product. Each micro-batch appends its revenue
per product and merges it into a summary of at most ``capacity`` products. When more come together,
the revenue of the first one too many is taken off all of them, and those left with nothing go. So a
product that is not in the summary has earned at most the sum of these cuts.

The list is made from the appended sums of the summary's products alone. It is certain if its last
product earned more than the cuts; where products sell too evenly for that, all sums are read.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.operators import sales
from shopscope.operators.incremental import read_committed
from shopscope.schema import MONEY
from shopscope.session import checkpointed
from shopscope.sources.commit_log import CommitLog
from shopscope.streaming import jobs

log = logging.getLogger(__name__)


def merge_leaders(leaders: DataFrame, sums: DataFrame, capacity: int) -> tuple[DataFrame, Decimal | None]:
    """Merge two tables of ``description, revenue`` into at most ``capacity`` rows.

    Also returns what was cut off each, or None where all products fit.
    """
    together = sales.product_revenue(leaders.unionByName(sums).withColumnRenamed("revenue", "line_total"))
    top = checkpointed(together.orderBy(F.col("revenue").desc(), "description").limit(capacity + 1))
    rows, least = top.agg(F.count(F.lit(1)), F.min("revenue")).first()
    if rows <= capacity:
        return top, None
    left = (F.col("revenue") - F.lit(least)).cast(MONEY)
    return top.select("description", left.alias("revenue")).where("revenue > 0"), least


class LeaderMerge:
    """A ``foreachBatch`` sink: appends a batch's sums and updates the summary in one commit."""

    def __init__(self, table: str, capacity: int):
        self.table, self.capacity = table, capacity

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, run = batch.sparkSession, f"epoch-{epoch_id}"
        commits = CommitLog(spark, self.table)
        if commits.is_committed(run, in_order=True):
            return
        last, _, meta = commits.latest()
        folder, summary = commits.new_folder(last + 1), commits.new_folder(last + 1, "leaders")
        sales.product_revenue(batch).write.parquet(folder)
        sums = spark.read.schema(jobs.PRODUCT_SCHEMA).parquet(folder)
        leaders, cut = merge_leaders(read_leaders(spark, meta), sums, self.capacity)
        leaders.write.parquet(summary)
        cuts = meta.get("cuts") if cut is None else str(Decimal(meta.get("cuts") or 0) + cut)
        commits.commit(last + 1, [run], folder, {"leaders": summary, "cuts": cuts})


def read_leaders(spark: SparkSession, meta: dict) -> DataFrame:
    """The summary that a commit names; empty before the first."""
    if "leaders" not in meta:
        return spark.createDataFrame([], jobs.PRODUCT_SCHEMA)
    return spark.read.schema(jobs.PRODUCT_SCHEMA).parquet(meta["leaders"])


def start_leading_products(
    raw: DataFrame, table: str, checkpoint: str, once: bool = True, capacity: int = 1000
) -> StreamingQuery:
    """Keep the summary and the appended sums current as invoice lines arrive."""
    # A sink gets every column of its stream, so the others are left out before it.
    sold = jobs.default_filtered(raw).select("description", "line_total")
    return jobs.start_query(sold.writeStream.foreachBatch(LeaderMerge(table, capacity)), checkpoint, once)


def leading_products_now(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most revenue so far, as ``top_products`` lists them."""
    commits = CommitLog(spark, table)
    meta = commits.latest()[2]
    sums = read_committed(commits, jobs.PRODUCT_SCHEMA).withColumnRenamed("revenue", "line_total")
    leaders = read_leaders(spark, meta).select("description")
    top = checkpointed(sales.top_products(sums.join(F.broadcast(leaders), "description", "left_semi"), n))
    cuts = meta.get("cuts")
    rows, least = top.agg(F.count(F.lit(1)), F.min("revenue")).first()
    if cuts is None or (rows == n and least > Decimal(cuts)):
        return top.orderBy(F.col("revenue").desc(), "description")
    log.info("products sell too evenly for a summary with cuts of %s; reading all sums", cuts)
    return sales.top_products(sums, n)
