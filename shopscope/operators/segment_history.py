"""Segments of every month, each from the lines up to its end.

Customers' running totals come from one pass over the lines: each month in which a customer buys
changes the totals, and they hold until the next one. All months are then clustered side by
side, so the number of passes does not grow with the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.dates import ntz_literal, whole_days_between
from shopscope.operators import kmeans, rfm, segments
from shopscope.schema import MONEY
from shopscope.session import checkpointed


def monthly_activity(tx: DataFrame) -> DataFrame:
    """Per customer and month with lines: last invoice time, invoices new in that month, spend."""
    invoices = tx.groupBy("customer_id", "invoice_no", "invoice_month").agg(
        F.max("invoice_ts").alias("last_ts"), F.sum("line_total").alias("spend")
    )
    first_month = F.min("invoice_month").over(Window.partitionBy("customer_id", "invoice_no"))
    new = F.col("invoice_no").isNotNull() & (F.col("invoice_month") == first_month)
    return invoices.withColumn("new", new).groupBy("customer_id", "invoice_month").agg(
        F.max("last_ts").alias("last_ts"),
        F.count_if("new").alias("new_invoices"),
        F.sum("spend").cast(MONEY).alias("spend"),
    )


def rfm_by_month(activity: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """The RFM table at the end of every month, and the months; ``month_no`` is a place among these.

    ``activity`` is that of :func:`monthly_activity`.
    """
    rows = activity.groupBy("invoice_month").agg(F.max("last_ts").alias("latest")).orderBy("invoice_month").collect()
    months = [row["invoice_month"] for row in rows]
    if not months:
        return activity.selectExpr("0 AS month_no", "customer_id", "0L AS recency", "0L AS frequency", "spend AS monetary"), []
    ends = F.array(
        *[
            F.struct(F.lit(i).alias("month_no"), F.lit(row["invoice_month"]).alias("month"), ntz_literal(row["latest"]).alias("latest"))
            for i, row in enumerate(rows)
        ]
    )
    in_order = Window.partitionBy("customer_id").orderBy("invoice_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = activity.select(
        "customer_id",
        "invoice_month",
        "last_ts",
        F.sum("new_invoices").over(so_far).alias("frequency"),
        F.sum("spend").over(so_far).cast(MONEY).alias("monetary"),
        F.lead("invoice_month").over(in_order).alias("until"),
    )
    since, until = F.col("invoice_month"), F.col("until")
    holds = F.filter(ends, lambda end: (end["month"] >= since) & (until.isNull() | (end["month"] < until)))
    at_end = totals.withColumn("end", F.explode(holds))
    recency = whole_days_between(F.col("last_ts"), F.col("end.latest")).alias("recency")
    return at_end.select("end.month_no", "customer_id", recency, "frequency", "monetary"), months


def segments_by_month(rows: DataFrame, month_nos: list[int], k: int = 4) -> DataFrame:
    """Reproducible segments of the customers of an RFM table per ``month_no``, for those given."""
    use = rows.where(F.col("month_no").isin(month_nos))
    z = rfm.standardize(rfm.rfm_features(use).drop("monetary"), by=["month_no"])
    points = checkpointed(kmeans.rounded_points(z).withColumn("model", F.col("month_no")))
    assigned, _ = kmeans.lloyd_exact(points, dict.fromkeys(month_nos, k))
    clustered = use.join(assigned.select("month_no", "customer_id", "cluster"), ["month_no", "customer_id"])
    return segments.label_segments(clustered, by=["month_no"])


def segment_moves(history: DataFrame) -> DataFrame:
    """Customers per month and pair of segments, from ``(invoice_month, customer_id, segment)``.

    ``from_segment`` is that of the segmented month before, null for customers who were not in it.
    """
    months = [row[0] for row in history.select("invoice_month").distinct().orderBy("invoice_month").collect()]
    if not months:
        empty = "invoice_month date, from_segment string, to_segment string, customers bigint"
        return history.sparkSession.createDataFrame([], empty)
    place = F.array_position(F.array(*[F.lit(month) for month in months]), F.col("invoice_month"))
    in_order = Window.partitionBy("customer_id").orderBy("place")
    before = F.when(F.lag("place").over(in_order) == F.col("place") - 1, F.lag("segment").over(in_order))
    moves = history.withColumn("place", place).withColumn("from_segment", before)
    return moves.groupBy("invoice_month", "from_segment", F.col("segment").alias("to_segment")).agg(
        F.count("*").alias("customers")
    )
