"""Recency, frequency and monetary value per customer, and the clustering features.

One aggregation per customer gives the latest invoice time, distinct invoices and spend.
The distinct count is planned by Spark as a two-level aggregation keyed first by
(customer, invoice), so a wholesale customer with a large share of all lines is spread
over many tasks instead of landing in one. The recency anchor is a single scalar, the
latest time over the per-customer maxima, fetched once and inlined as a literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import ntz_literal, whole_days_between
from shopscope.schema import MONEY
from shopscope.session import checkpointed

FEATURES = ("f_recency", "f_frequency", "f_monetary")
Z_FEATURES = ("z_recency", "z_frequency", "z_monetary")


class TooFewCustomersError(ValueError):
    """Clustering needs at least max(5, k) customers."""


def customer_activity(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer: last invoice time, distinct invoices, spend (optionally per ``by``)."""
    return tx.groupBy(*by, "customer_id").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_total").cast(MONEY).alias("monetary"),
    )


def rfm_table(tx: DataFrame) -> DataFrame:
    """Recency (whole days to the latest time in ``tx``), frequency and monetary value."""
    activity = checkpointed(customer_activity(tx))
    anchor = activity.agg(F.max("last_ts")).first()[0]
    recency = whole_days_between(F.col("last_ts"), ntz_literal(anchor))
    return activity.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def valid_rfm(rfm: DataFrame, k: int = 4, min_customers: int = 5) -> DataFrame:
    """Keep customers with recency >= 0 and spend > 0; refuse fewer than max(5, k)."""
    kept = rfm.filter((F.col("recency") >= 0) & (F.col("monetary") > 0))
    need = max(min_customers, k)
    have = kept.limit(need).count()
    if have < need:
        raise TooFewCustomersError(
            f"clustering into {k} segments needs at least {need} customers, found {have}"
        )
    return kept


def rfm_features(rfm: DataFrame, log_monetary: bool = True) -> DataFrame:
    """Clustering features; spend is ``ln(1 + monetary)`` when ``log_monetary``."""
    spend = F.col("monetary").cast("double")
    return rfm.select(
        *[c for c in rfm.columns if c not in ("recency", "frequency", "monetary")],
        "monetary",
        F.col("recency").cast("double").alias("f_recency"),
        F.col("frequency").cast("double").alias("f_frequency"),
        (F.log1p(spend) if log_monetary else spend).alias("f_monetary"),
    )


def _z(f, mean, std, constant):
    return F.when(constant, F.lit(0.0)).otherwise((f - mean) / std)


def feature_scales(features: DataFrame) -> list[tuple[float, float]]:
    """Mean and population deviation of each feature; for a constant one its value and 0."""
    stats = [F.struct(F.avg(f), F.stddev_pop(f), F.min(f), F.max(f)) for f in FEATURES]
    rows = features.agg(*stats).first()
    return [(low, 0.0) if low == high else (mean, deviation) for mean, deviation, low, high in rows]


def scaled(features: DataFrame, scales: Sequence[tuple[float, float]]) -> DataFrame:
    """Z-scores of the features by given means and deviations; only centred where that is 0."""
    keep = [c for c in features.columns if c not in FEATURES]
    centred = [F.col(f) - F.lit(mean).cast("double") for f, (mean, _) in zip(FEATURES, scales, strict=True)]
    zs = [c / F.lit(deviation) if deviation else c for c, (_, deviation) in zip(centred, scales, strict=True)]
    return features.select(*keep, *[c.alias(z) for c, z in zip(zs, Z_FEATURES, strict=True)])


def standardize(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Z-scores centred on the mean and scaled by the population deviation.

    A constant feature becomes 0 instead of failing; it is told by its smallest and largest
    value, as the deviation summed up over partitions may come out slightly above 0. Without ``by`` the
    statistics are fetched as scalars; with ``by`` (one model per group) they are
    computed per group and joined back on the group key, one small row per group.
    """
    if not by:
        return scaled(features, feature_scales(features))
    stats = []
    for f in FEATURES:
        stats += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
        stats.append((F.min(f) == F.max(f)).alias(f"same_{f}"))
    keep = [c for c in features.columns if c not in FEATURES]
    per_group = features.groupBy(*by).agg(*stats)
    joined = features.join(F.broadcast(per_group), list(by))
    zs = [
        _z(F.col(f), F.col(f"m_{f}"), F.col(f"s_{f}"), F.col(f"same_{f}")).alias(z)
        for f, z in zip(FEATURES, Z_FEATURES, strict=True)
    ]
    return joined.select(*keep, *zs)
