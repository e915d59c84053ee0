"""K-means clustering of customers on their standardized RFM features.

Two methods, both running on Spark:

* ``lloyd_exact`` is reproducible Lloyd's algorithm written as DataFrame aggregations.
  Points are rounded to six decimals, the k starting centroids are the points with the
  smallest MD5 of the customer id, every round assigns each point to the nearest
  centroid (ties to the lower number) and replaces each centroid by the mean of its
  points, rounded to six decimals in exact integer arithmetic, so the result does not
  depend on partitioning. Several independent models (one per ``model`` value, each
  with its own k) run side by side: the centroids of all models travel inside the
  projection as a literal map, so a round is a single scan with a map-side partial
  aggregation and no join.
* ``best_of_starts`` fits MLlib's k-means|| with several seeds on a weighted sample of
  bounded size, keeps the fit with the lowest within-cluster cost, then refines the
  assignment of all points with Lloyd steps until every one sits with its nearest mean.

Only centroids (models × k × 3 numbers) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.operators.rfm import Z_FEATURES
from shopscope.session import checkpointed

SCALE = 1_000_000
Centroids = dict[int, list[tuple[float, float, float]]]


def rounded_points(z: DataFrame, features: Sequence[str] = Z_FEATURES) -> DataFrame:
    """Round each feature to six decimals and keep its integer micro-units alongside."""
    out = z
    for i, f in enumerate(features):
        out = out.withColumn(f"p{i}", F.round(F.col(f), 6))
        out = out.withColumn(f"u{i}", F.round(F.col(f"p{i}") * SCALE).cast("bigint"))
    return out


def _double(v: float) -> str:
    # repr gives the shortest text that parses back to the same double.
    return f"CAST({float(v)!r} AS DOUBLE)"


def _centroid_map(centroids: Centroids) -> Column:
    """All models' centroids as one literal map expression: model -> array of points."""
    entries = []
    for model in sorted(centroids):
        points = ", ".join(
            f"named_struct('x', {_double(c[0])}, 'y', {_double(c[1])}, 'z', {_double(c[2])})"
            for c in centroids[model]
        )
        entries.append(f"CAST({int(model)} AS BIGINT), array({points})")
    return F.expr(f"map({', '.join(entries)})")


def _sq(a: Column, b: Column) -> Column:
    return (a - b) * (a - b)


def assign_nearest(points: DataFrame, centroids: Centroids, model_col: str = "model") -> DataFrame:
    """Add ``cluster`` (nearest centroid, ties to the lower number) and ``dist``."""
    cents = F.element_at(_centroid_map(centroids), F.col(model_col).cast("bigint"))
    scored = F.transform(
        cents,
        lambda c, i: F.struct(
            (_sq(F.col("p0"), c["x"]) + _sq(F.col("p1"), c["y"]) + _sq(F.col("p2"), c["z"])).alias(
                "d"
            ),
            i.alias("i"),
        ),
    )
    best = F.array_min(scored)
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.i").cast("int").alias("cluster"),
        F.col("_best.d").alias("dist"),
    ).drop("_best")


def _rounded_mean(total: str, count: str) -> Column:
    # Half away from zero on the exact rational total / count, in integer arithmetic.
    return F.expr(f"cast(signum({total}) as bigint) * ((abs({total}) * 2 + {count}) div ({count} * 2))")


def initial_centroids(
    points: DataFrame, ks: Mapping[int, int], id_col: str = "customer_id", model_col: str = "model"
) -> Centroids:
    """Per model, the points of its k customers with the smallest MD5 of the id text.

    The row limit is a literal (the largest k), so Spark keeps only that many rows per
    model in each partition before the window's shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(model_col).orderBy(F.md5(F.col(id_col).cast("string")))
    firsts = (
        points.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= max(ks.values()))
        .select(model_col, "_n", "p0", "p1", "p2")
        .collect()
    )
    out: Centroids = {m: [] for m in ks}
    for r in sorted(firsts, key=lambda r: (r[model_col], r["_n"])):
        if r[model_col] in out and len(out[r[model_col]]) < ks[r[model_col]]:
            out[r[model_col]].append((r["p0"], r["p1"], r["p2"]))
    return out


def lloyd_round(points: DataFrame, centroids: Centroids, model_col: str = "model") -> Centroids:
    """One round: assign, then replace each centroid by its rounded mean."""
    assigned = assign_nearest(points, centroids, model_col)
    sums = (
        assigned.groupBy(model_col, "cluster")
        .agg(
            F.sum("u0").alias("s0"),
            F.sum("u1").alias("s1"),
            F.sum("u2").alias("s2"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            model_col,
            "cluster",
            *[(_rounded_mean(f"s{i}", "n") / SCALE).alias(f"c{i}") for i in range(3)],
        )
        .collect()
    )
    new = {m: list(cs) for m, cs in centroids.items()}
    for r in sums:
        new[r[model_col]][r["cluster"]] = (r["c0"], r["c1"], r["c2"])
    return new


def lloyd_exact(
    points: DataFrame,
    ks: Mapping[int, int],
    rounds: int = 10,
    id_col: str = "customer_id",
    model_col: str = "model",
) -> tuple[DataFrame, Centroids]:
    """Reproducible k-means for one or more models; returns assignments and centroids.

    ``points`` carries ``model_col``, ``id_col`` and the rounded features ``p0..p2`` with
    their micro-units ``u0..u2`` (see ``rounded_points``). It should be checkpointed or
    cached by the caller, since every round scans it.
    """
    centroids = initial_centroids(points, ks, id_col, model_col)
    for _ in range(rounds):
        centroids = lloyd_round(points, centroids, model_col)
    return assign_nearest(points, centroids, model_col), centroids


def clustering_cost(assigned: DataFrame, model_col: str = "model") -> DataFrame:
    """Within-cluster sum of squared distances and non-empty cluster count per model."""
    return assigned.groupBy(model_col).agg(
        F.sum("dist").alias("cost"), F.count_distinct("cluster").cast("int").alias("clusters")
    )


def _mllib_fit(vectors: DataFrame, k: int, seed: int, max_iter: int):
    from pyspark.ml.clustering import KMeans

    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="features", weightCol="weight", initMode="k-means||"
    ).fit(vectors)
    return model.summary.trainingCost, model


def weighted_sample(points: DataFrame, size: int = 100_000, seed: int = 42) -> DataFrame:
    """About ``size`` points at most, with a ``weight``, whose cost is close to that of all for any centres.

    Half of a point's chance to be drawn is the same for all, and half grows with its squared
    distance from the mean, so that small remote groups are represented; its weight is one over
    that chance. A hash of the customer id draws, so reruns agree. Of ``size / 2`` points or fewer,
    every one is kept with weight 1.
    """
    axes = ("p0", "p1", "p2")
    moments = [f(p).alias(f"{name}_{p}") for p in axes for name, f in (("mean", F.avg), ("var", F.var_pop))]
    row = points.agg(F.count(F.lit(1)).alias("n"), *moments).first()
    n, spread = max(row["n"], 1), sum(row[f"var_{p}"] or 0.0 for p in axes)
    remote = sum((_sq(F.col(p), F.lit(row[f"mean_{p}"] or 0.0)) for p in axes), F.lit(0.0)) / (spread or 1.0)
    draw = F.shiftrightunsigned(F.xxhash64("customer_id", F.lit(seed)), 11) / F.lit(2.0**53)
    chance = F.least(F.lit(1.0), (remote + 1) * (size / 2 / n))
    return points.withColumn("weight", 1 / chance).where(draw < chance)


def refine_to_fixed_point(points: DataFrame, centroids: list, max_steps: int = 1000) -> DataFrame:
    """Plain Lloyd steps until no point changes its cluster.

    At that point every point is assigned to the nearest mean of the final clusters,
    the law a clustering must obey. Returns the points with ``cluster`` and ``dist``, and
    raises if the clusters have not settled after ``max_steps``.
    """
    centers = [tuple(float(v) for v in c) for c in centroids]
    assigned = assign_nearest(points.withColumn("_m", F.lit(0)), {0: centers}, "_m")
    for _ in range(max_steps):
        means = assigned.groupBy("cluster").agg(*[F.avg(f"p{i}").alias(f"c{i}") for i in range(3)])
        for r in means.collect():
            centers[r["cluster"]] = (r["c0"], r["c1"], r["c2"])
        before = assigned.withColumnRenamed("cluster", "_before").drop("dist")
        again = assign_nearest(before, {0: centers}, "_m")
        if again.where("cluster != _before").isEmpty():
            return again.drop("_m", "_before")
        assigned = assign_nearest(points.withColumn("_m", F.lit(0)), {0: list(centers)}, "_m")
    raise RuntimeError(f"clusters still change after {max_steps} steps")


def best_of_starts(
    points: DataFrame,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
    max_iter: int = 300,
    parallelism: int | None = None,
    sample_size: int = 100_000,
) -> DataFrame:
    """MLlib k-means from ``n_init`` seeds, lowest cost kept, refined to a fixed point.

    The starts run on a :func:`weighted_sample`, the refinement on all points.

    ``points`` carries ``customer_id`` and ``p0..p2``. The fits are independent and run
    as concurrent Spark jobs (all at once by default: each is a chain of small,
    latency-bound jobs). Returns the points with ``cluster`` and ``dist``.
    """
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=["p0", "p1", "p2"], outputCol="features")
    sample = weighted_sample(points.select("customer_id", "p0", "p1", "p2"), sample_size, seed)
    vectors = checkpointed(assembler.transform(sample))
    seeds = [seed + i for i in range(n_init)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism or n_init)) as pool:
        fits = list(pool.map(lambda s: _mllib_fit(vectors, k, s, max_iter), seeds))
    best = min(fits, key=lambda f: f[0])[1]
    centers = [tuple(float(v) for v in c) for c in best.clusterCenters()]
    return refine_to_fixed_point(points, centers)


def cluster_customers(
    z: DataFrame,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
    method: str = "mllib",
    rounds: int = 10,
) -> DataFrame:
    """Cluster standardized customers: (customer_id, cluster, z_recency, z_frequency, z_monetary).

    ``method="mllib"`` keeps the best of ``n_init`` MLlib starts, refined until every
    customer sits with its nearest cluster mean; ``method="exact"`` runs the
    reproducible rounds on the points rounded to six decimals.
    """
    if method == "exact":
        points = checkpointed(rounded_points(z).withColumn("model", F.lit(0)))
        assigned, _ = lloyd_exact(points, {0: k}, rounds)
        clusters = assigned.select("customer_id", "cluster")
        return z.join(clusters, "customer_id").select("customer_id", "cluster", *Z_FEATURES)
    if method != "mllib":
        raise ValueError(f"unknown clustering method {method!r}; use 'mllib' or 'exact'")
    points = z.select(
        "customer_id", *[F.col(f).alias(f"p{i}") for i, f in enumerate(Z_FEATURES)]
    )
    assigned = best_of_starts(points, k, seed, n_init)
    return assigned.select(
        "customer_id", "cluster", *[F.col(f"p{i}").alias(f) for i, f in enumerate(Z_FEATURES)]
    )
