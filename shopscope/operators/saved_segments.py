"""Customer segments that keep their meaning: fit once, save, score later customers.

A fitted segmentation is a small table with one row per cluster that has customers: its
number, centroid and segment name, and the mean and deviation by which each feature was
scaled. Scoring needs nothing but this table and the customers' current figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.operators import kmeans, rfm, segments
from shopscope.session import checkpointed

MODEL_SCHEMA = (
    "cluster int, segment string, centroid array<double>, means array<double>, deviations array<double>, "
    "log_monetary boolean"
)


def fit_segments(
    lines: DataFrame, k: int = 4, labels: Sequence[str] = segments.DEFAULT_LABELS, log_monetary: bool = True
) -> DataFrame:
    """Segment the customers of ``lines`` reproducibly; returns the fitted segmentation."""
    customers = rfm.valid_rfm(rfm.rfm_table(lines), k)
    features = rfm.rfm_features(customers, log_monetary)
    scales = rfm.feature_scales(features)
    points = checkpointed(kmeans.rounded_points(rfm.scaled(features, scales)).withColumn("model", F.lit(0)))
    assigned, centroids = kmeans.lloyd_exact(points, {0: k})
    named = segments.label_segments(customers.join(assigned.select("customer_id", "cluster"), "customer_id"), labels)
    means, deviations = (list(values) for values in zip(*scales, strict=True))
    rows = [
        (row["cluster"], row["segment"], list(centroids[0][row["cluster"]]), means, deviations, log_monetary)
        for row in named.select("cluster", "segment").distinct().orderBy("cluster").collect()
    ]
    return lines.sparkSession.createDataFrame(rows, MODEL_SCHEMA)


def score_customers(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Give each row of an RFM table the cluster and segment of its nearest saved centroid."""
    saved = model.orderBy("cluster").collect()  # one row per cluster
    features = rfm.rfm_features(customers, saved[0]["log_monetary"])
    scales = list(zip(saved[0]["means"], saved[0]["deviations"], strict=True))
    points = kmeans.rounded_points(rfm.scaled(features, scales)).withColumn("model", F.lit(0))
    nearest = kmeans.assign_nearest(points, {0: [tuple(row["centroid"]) for row in saved]})
    clusters = F.array(*[F.struct(F.lit(row["cluster"]).alias("cluster"), F.lit(row["segment"]).alias("segment")) for row in saved])
    found = nearest.select("customer_id", F.get(clusters, F.col("cluster")).alias("found"))
    return customers.join(found, "customer_id").select(
        "customer_id", "recency", "frequency", "monetary", "found.cluster", "found.segment"
    )
