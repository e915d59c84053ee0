"""Clustering laws: planted groups, nearest means, cost bound, ranks and labels."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.operators import kmeans, rfm, segments
from shopscope.plans import segmentation


def _planted(spark):
    # Four made-up customer groups around fixed (recency, frequency, monetary) centres.
    rnd = random.Random(7)
    centres = [(5, 40, 50000), (40, 15, 5000), (150, 5, 500), (330, 1, 50)]
    rows = []
    for g, (r, f, m) in enumerate(centres):
        for i in range(25):
            rows.append((g * 100 + i, r + rnd.randint(-2, 2), max(1, f + rnd.randint(-1, 1)), Decimal(m) * Decimal(1 + rnd.uniform(-0.05, 0.05)).quantize(Decimal("0.0001"))))
    return spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,4)")


def _points(z):
    return z.select("customer_id", F.col("z_recency").alias("p0"), F.col("z_frequency").alias("p1"), F.col("z_monetary").alias("p2"))


def _check_nearest_mean(rows):
    by = {}
    for r in rows:
        by.setdefault(r["cluster"], []).append((r["p0"], r["p1"], r["p2"]))
    means = {c: tuple(sum(v[i] for v in vs) / len(vs) for i in range(3)) for c, vs in by.items()}
    for r in rows:
        p = (r["p0"], r["p1"], r["p2"])
        own = sum((a - b) ** 2 for a, b in zip(p, means[r["cluster"]]))
        best = min(sum((a - b) ** 2 for a, b in zip(p, m)) for m in means.values())
        assert own <= best + 1e-9


def test_mllib_recovers_planted_groups_and_names_them(spark):
    table = _planted(spark)
    z = rfm.standardize(rfm.rfm_features(table)).checkpoint()
    assigned = kmeans.best_of_starts(_points(z), k=4, n_init=3)
    rows = assigned.collect()
    _check_nearest_mean(rows)
    groups = {}
    for r in rows:
        groups.setdefault(r["customer_id"] // 100, set()).add(r["cluster"])
    assert all(len(c) == 1 for c in groups.values())
    assert len({next(iter(c)) for c in groups.values()}) == 4
    clustered = table.join(assigned.select("customer_id", "cluster"), "customer_id")
    named = {r["customer_id"] // 100: r["segment"] for r in segments.label_segments(clustered, renumber=True).collect()}
    assert [named[g] for g in range(4)] == ["🏆 Champions", "🟢 Loyal", "🟡 Potential", "🟠 At Risk"]


def _cost(rows):
    by = {}
    for r in rows:
        by.setdefault(r["cluster"], []).append((r["p0"], r["p1"], r["p2"]))
    means = {c: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for c, vs in by.items()}
    return sum(sum((a - b) ** 2 for a, b in zip(v, means[c])) for c, vs in by.items() for v in vs)


def test_starts_on_a_sample_cost_about_the_same(spark):
    # 20,000 made-up points: three broad groups and a remote one of 40 points.
    rnd = random.Random(5)
    centres = [(0, 0, 0)] * 12000 + [(4, 0, 1)] * 6000 + [(0, 5, 2)] * 1960 + [(30, 30, 30)] * 40
    rows = [(i, *(c + rnd.gauss(0, 1) for c in centre)) for i, centre in enumerate(centres)]
    points = spark.createDataFrame(rows, "customer_id bigint, p0 double, p1 double, p2 double").checkpoint()
    sample = kmeans.weighted_sample(points, 1000).collect()
    assert 800 < len(sample) < 1200
    assert sum(r["weight"] for r in sample) == pytest.approx(20000, rel=0.1)
    assert any(r["customer_id"] >= 19960 for r in sample)
    assert all(r["weight"] == 1 for r in kmeans.weighted_sample(points, 40000).collect())
    part, whole = (kmeans.best_of_starts(points, 4, n_init=3, sample_size=size).collect() for size in (1000, 40000))
    assert len(part) == len(whole) == 20000
    assert _cost(part) <= 1.05 * _cost(whole)


def test_constant_feature_standardizes_to_zero(spark):
    rows = spark.createDataFrame(
        [(i, i * 3, 1, Decimal(10 + i)) for i in range(6)],
        "customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,4)",
    )
    z = rfm.standardize(rfm.rfm_features(rows)).collect()
    assert all(r["z_frequency"] == 0.0 for r in z)
    assert sum(r["z_recency"] for r in z) == pytest.approx(0.0, abs=1e-12)
    assert math.sqrt(sum(r["z_recency"] ** 2 for r in z) / 6) == pytest.approx(1.0)


def test_segment_customers_laws_on_real_lines(spark, small_dir):
    segs = segmentation.segment_customers(spark, small_dir).collect()
    base = {r[0]: tuple(r[1:]) for r in segmentation.rfm_table(spark, small_dir).collect()}
    assert {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in segs} == base
    means = {}
    for r in segs:
        means.setdefault(r["cluster"], []).append(r["monetary"])
    ordered = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert ordered == sorted(ordered, reverse=True)
    names = {}
    for r in segs:
        names.setdefault(r["cluster"], set()).add(r["segment"])
    assert all(len(v) == 1 for v in names.values())


def test_best_of_starts_is_no_worse_than_reproducible(spark, small_dir):
    clusters = segmentation.cluster_customers(spark, small_dir).withColumnsRenamed(
        {"z_recency": "p0", "z_frequency": "p1", "z_monetary": "p2"}
    ).collect()
    _check_nearest_mean(clusters)
    assert len({r["cluster"] for r in clusters}) <= 4

    exact = {r["customer_id"]: r["cluster"] for r in segmentation.kmeans_exact(spark, small_dir).collect()}
    same_points = [dict(r.asDict(), cluster=exact[r["customer_id"]]) for r in clusters]
    assert _cost(clusters) <= 1.05 * _cost(same_points)


def test_exact_method_through_the_dispatcher_matches_reproducible_clusters(spark, small_dir):
    from shopscope.operators import kmeans as km

    z = segmentation.standardized_points(segmentation.rfm_table(spark, small_dir))
    via = {r["customer_id"]: r["cluster"] for r in km.cluster_customers(z, method="exact").collect()}
    direct = {r["customer_id"]: r["cluster"] for r in segmentation.kmeans_exact(spark, small_dir).collect()}
    assert via == direct
    with pytest.raises(ValueError):
        km.cluster_customers(z, method="other")
