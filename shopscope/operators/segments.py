"""Naming clusters as customer segments, and segment-level reports.

Clusters are ranked by their customers' mean raw spend (not the features); rank 1 gets
the first label. Recency plays no part, so a label like "New" says nothing about how
recent a customer is; it is a name for a spend rank. Rank tables have one row per
(model, cluster), so joining them back is a broadcast of a bounded table.

Reports that combine segments with invoice lines pre-aggregate the lines per customer
first, so a customer who owns a large share of all lines contributes one partial row per
task, not all of its lines, to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.numbers import mean_double, mean_half_even
from shopscope.schema import MONEY

# Default segment labels, best spend rank first (emoji, one space, name).
DEFAULT_LABELS = [
    "🏆 Champions",
    "🟢 Loyal",
    "🟡 Potential",
    "🟠 At Risk",
    "🔵 New",
    "⚫ Hibernating",
    "🧊 Lost",
    "💤 Others",
]


def rank_clusters(clustered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean raw recency, frequency and spend per cluster, ranked by mean spend.

    Ties in mean spend go to the cluster holding the smallest customer id. The window
    is partitioned by model, so it sorts k rows per model.
    """
    means = clustered.groupBy(*by, "cluster").agg(
        mean_double(F.col("recency")).alias("_r"),
        mean_double(F.col("frequency")).alias("_f"),
        mean_double(F.col("monetary")).alias("_m"),
        F.avg("monetary").alias("_m_exact"),
        F.min("customer_id").alias("_first"),
    )
    w = Window.partitionBy(*by).orderBy(F.col("_m_exact").desc(), F.col("_first").asc())
    return means.select(
        *by,
        "cluster",
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("_r").cast("double").alias("recency"),
        F.col("_f").cast("double").alias("frequency"),
        F.col("_m").cast("double").alias("monetary"),
    )


def segment_label(rank: Column, cluster: Column, labels: Sequence[str] = DEFAULT_LABELS) -> Column:
    """The label of a rank, or ``Segment <cluster>`` past the end of the list."""
    named = F.try_element_at(F.array(*[F.lit(x) for x in labels]), rank)
    return F.coalesce(named, F.concat(F.lit("Segment "), cluster.cast("string")))


def label_segments(
    clustered: DataFrame,
    labels: Sequence[str] = DEFAULT_LABELS,
    by: Sequence[str] = (),
    renumber: bool = False,
) -> DataFrame:
    """Add ``segment`` to each customer from its cluster's spend rank.

    ``clustered`` carries customer_id, recency, frequency, monetary and cluster. With
    ``renumber`` the cluster becomes ``rank - 1``, so cluster 0 is the best spenders.
    """
    ranks = rank_clusters(clustered, by).select(*by, "cluster", "rank")
    joined = clustered.join(F.broadcast(ranks), [*by, "cluster"])
    cluster = (F.col("rank") - 1).cast("int") if renumber else F.col("cluster")
    return joined.select(
        *by,
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        cluster.alias("cluster"),
        segment_label(F.col("rank"), cluster, labels).alias("segment"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Mean raw recency, frequency and spend per segment, rounded half-even to cents."""
    return (
        segments.groupBy("cluster", "segment")
        .agg(
            mean_half_even(F.col("recency"), 0).alias("recency"),
            mean_half_even(F.col("frequency"), 0).alias("frequency"),
            mean_half_even(F.col("monetary"), 4).alias("monetary"),
        )
        .orderBy("cluster")
    )


def segment_revenue_by_month(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly revenue and active customers of each segment."""
    per_customer = tx.groupBy("customer_id", "invoice_month").agg(
        F.sum("line_total").alias("_rev")
    )
    joined = per_customer.join(segments.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("segment", "invoice_month").agg(
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


def segment_country_mix(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers and revenue per (segment, country), null countries left out."""
    per_customer = (
        tx.filter(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.sum("line_total").alias("_rev"))
    )
    joined = per_customer.join(segments.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("segment", "country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_rev").cast(MONEY).alias("revenue"),
    )
