"""Customer segmentation jobs: RFM, features, k-means, ranks and labels.

The dashboard segments all clean lines by default (``use_filtered=False``). Small
per-customer tables are checkpointed into the shared folder before the iterative steps,
so every k-means round rescans a committed table rather than the raw lines.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import kmeans, next_purchase, rfm, saved_segments, segment_history, segments
from shopscope.operators.filters import Filters, apply_filters
from shopscope.plans.reports import clean_lines
from shopscope.session import checkpointed, new_work_dir
from shopscope.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def segmentation_input(
    spark: SparkSession, data_dir: str, use_filtered: bool = False, setting: Filters | None = None
) -> DataFrame:
    """The lines to segment: all clean lines, or the filtered ones."""
    lines = clean_lines(spark, data_dir)
    return apply_filters(lines, setting) if use_filtered else lines


def standardized_points(rfm_rows: DataFrame, k: int = 4, log_monetary: bool = True) -> DataFrame:
    """valid_rfm → features → z-scores, checkpointed (one row per customer)."""
    valid = rfm.valid_rfm(rfm_rows, k)
    feats = rfm.rfm_features(valid, log_monetary)
    return checkpointed(rfm.standardize(feats))


def exact_clusters(z: DataFrame, k: int = 4, rounds: int = 10) -> DataFrame:
    """Reproducible clusters of standardized points: (customer_id, cluster, dist)."""
    points = checkpointed(kmeans.rounded_points(z).withColumn("model", F.lit(0)))
    assigned, _ = kmeans.lloyd_exact(points, {0: k}, rounds)
    return assigned.select("customer_id", "cluster", "dist")


def _rfm_of(spark, data_dir, use_filtered=False, setting=None) -> DataFrame:
    return rfm.rfm_table(segmentation_input(spark, data_dir, use_filtered, setting))


def rfm_table(spark: SparkSession, data_dir: str, use_filtered: bool = False) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return _rfm_of(spark, data_dir, use_filtered)


def valid_rfm(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Customers fit for clustering; refuses fewer than max(5, k)."""
    return rfm.valid_rfm(_rfm_of(spark, data_dir), k)


def rfm_features(spark: SparkSession, data_dir: str, log_monetary: bool = True) -> DataFrame:
    """The three clustering features, spend optionally log-transformed."""
    return rfm.rfm_features(rfm.valid_rfm(_rfm_of(spark, data_dir)), log_monetary)


def standardized_rfm(spark: SparkSession, data_dir: str, log_monetary: bool = True) -> DataFrame:
    """Population z-scores of the clustering features."""
    z = standardized_points(_rfm_of(spark, data_dir), 4, log_monetary)
    return z.select("customer_id", "z_recency", "z_frequency", "z_monetary")


def kmeans_exact(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Reproducible k-means clusters of the customers."""
    z = standardized_points(_rfm_of(spark, data_dir), k)
    return exact_clusters(z, k).select("customer_id", "cluster")


def kmeans_cost_by_k(
    spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)
) -> DataFrame:
    """Cost of the reproducible clustering for every k, all k fitted in the same scans."""
    z = standardized_points(_rfm_of(spark, data_dir), max(ks))
    models = F.explode(F.array(*[F.lit(k) for k in ks]))
    points = checkpointed(kmeans.rounded_points(z).withColumn("model", models))
    assigned, _ = kmeans.lloyd_exact(points, {k: k for k in ks})
    return kmeans.clustering_cost(assigned).select(
        F.col("model").cast("int").alias("k"), "cost", "clusters"
    ).orderBy("k")


def cluster_customers(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42, n_init: int = 10
) -> DataFrame:
    """k-means on standardized features, best of ``n_init`` MLlib starts."""
    z = standardized_points(_rfm_of(spark, data_dir), k)
    return mllib_clusters(z, k, seed, n_init)


def mllib_clusters(z: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """Best-of-starts MLlib clusters of standardized points."""
    return kmeans.cluster_customers(z, k, seed, n_init, method="mllib")


def _exact_clustered(spark, data_dir, k=4) -> DataFrame:
    return exactly_clustered(_rfm_of(spark, data_dir), k)


def exactly_clustered(rows: DataFrame, k: int = 4) -> DataFrame:
    """The customers of an RFM table fit for clustering, with their reproducible cluster."""
    z = standardized_points(rows, k)
    clusters = exact_clusters(z, k)
    valid = rfm.valid_rfm(rows, k)
    return valid.join(clusters.select("customer_id", "cluster"), "customer_id")


def rank_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Clusters ranked by their customers' mean raw spend."""
    return segments.rank_clusters(_exact_clustered(spark, data_dir, k))


def label_set(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Labels of one named set of ``segment_names``, in rank order."""
    rows = (
        read_table(spark, data_dir, "segment_names")
        .filter(F.col("label_set") == name)
        .select("rank", "label")
        .distinct()
        .orderBy("rank")
        .collect()
    )
    if not rows:
        raise ValueError(f"no labels in set {name!r}")
    return [r["label"] for r in rows]


def label_segments(
    spark: SparkSession, data_dir: str, labels: str | None = None, k: int = 4
) -> DataFrame:
    """Each customer's segment label from its cluster's spend rank."""
    names = segments.DEFAULT_LABELS if labels is None else label_set(spark, data_dir, labels)
    return segments.label_segments(_exact_clustered(spark, data_dir, k), names)


def lines_before_latest_month(lines: DataFrame) -> DataFrame:
    """The lines invoiced before the first day of the latest month; none without lines."""
    latest = lines.agg(F.max("invoice_month")).first()[0]
    return lines.filter(F.col("invoice_ts") < F.lit(latest).cast("timestamp_ntz"))


def apply_saved_segments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Today's customers in the segments of last month's fit, so that names keep their meaning.

    The fitted segmentation is written as a table (under ``target``) and read back to score.
    """
    lines = clean_lines(spark, data_dir)
    fitted = saved_segments.fit_segments(lines_before_latest_month(lines))
    saved = write_table(fitted, target or new_work_dir(spark, "saved_segments"))
    return saved_segments.score_customers(rfm.rfm_table(lines), saved)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recency, frequency and spend per segment, rounded to cents."""
    return segments.segment_summary(label_segments(spark, data_dir))


def segment_customers_of(
    lines: DataFrame,
    k: int = 4,
    log_monetary: bool = True,
    seed: int = 42,
    n_init: int = 10,
    method: str = "mllib",
) -> DataFrame:
    """The dashboard's segmentation of ``lines``: clusters renumbered by spend rank."""
    rows = rfm.rfm_table(lines)
    z = standardized_points(rows, k, log_monetary)
    clusters = kmeans.cluster_customers(z, k, seed, n_init, method)
    clustered = rfm.valid_rfm(rows, k).join(clusters.select("customer_id", "cluster"), "customer_id")
    return segments.label_segments(clustered, renumber=True)


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    use_filtered: bool = False,
    k: int = 4,
    log_monetary: bool = True,
    setting: Filters | None = None,
    method: str = "mllib",
) -> DataFrame:
    """The dashboard segmentation: clusters renumbered by rank, with labels."""
    lines = segmentation_input(spark, data_dir, use_filtered, setting)
    return segment_customers_of(lines, k, log_monetary, method=method)


def segment_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and active customers of each segment."""
    segs = label_segments(spark, data_dir)
    return segments.segment_revenue_by_month(clean_lines(spark, data_dir), segs)


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per segment and country."""
    segs = label_segments(spark, data_dir)
    return segments.segment_country_mix(clean_lines(spark, data_dir), segs)


def segment_moves_by_month(spark: SparkSession, data_dir: str, target: str | None = None, k: int = 4) -> DataFrame:
    """How many customers move from segment to segment, month by month over the whole history.

    Below ``target`` every customer's segment in each month is written as ``customers``, and the
    months with too few customers for a segmentation as ``months_left_out``.
    """
    root = target or new_work_dir(spark, "segment_history")
    activity = checkpointed(segment_history.monthly_activity(clean_lines(spark, data_dir)))
    rows, months = segment_history.rfm_by_month(activity)
    rows = checkpointed(rows.where("recency >= 0 AND monetary > 0"))
    sizes = {row["month_no"]: row["count"] for row in rows.groupBy("month_no").count().collect()}
    few = [(month, sizes.get(i, 0)) for i, month in enumerate(months) if sizes.get(i, 0) < max(5, k)]
    for month, customers in few:
        log.warning("no segments for %s: %d customers are too few", month, customers)
    write_table(spark.createDataFrame(few, "invoice_month date, customers bigint"), f"{root}/months_left_out")
    kept = [i for i in range(len(months)) if sizes.get(i, 0) >= max(5, k)]
    named = spark.createDataFrame(list(enumerate(months)), "month_no int, invoice_month date")
    columns = ("invoice_month", "customer_id", "recency", "frequency", "monetary", "segment")
    if kept:
        found = segment_history.segments_by_month(rows, kept, k).join(F.broadcast(named), "month_no")
    else:
        found = rows.limit(0).join(named, "month_no").withColumn("segment", F.lit("").cast("string"))
    return segment_history.segment_moves(write_table(found.select(*columns), f"{root}/customers"))


def predict_next_purchase(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """For every customer, the chance of a purchase in the three months from ``as_of`` on.

    By default that date lies three months before the latest month, so that the predictions can be
    compared with what happened. Below ``target`` the fitted ``model`` is saved, and its ``quality``
    on the purchases from ``as_of`` on.
    """
    root = target or new_work_dir(spark, "next_purchase")
    lines = clean_lines(spark, data_dir)
    as_of = as_of or lines.agg(F.add_months(F.max("invoice_month"), -3)).first()[0]
    if as_of is None:
        return spark.createDataFrame([], "customer_id bigint, probability double")
    examples = checkpointed(next_purchase.purchase_examples(lines, as_of))
    next_purchase.learn_purchases(examples).save(f"{root}/model")
    model = next_purchase.LogisticRegressionModel.load(f"{root}/model")
    chances = next_purchase.purchase_chances(examples, model)
    quality = write_table(next_purchase.prediction_quality(chances, lines, as_of), f"{root}/quality")
    log.info("predicted purchases: %s", quality.first().asDict())
    return chances.select("customer_id", "probability")
