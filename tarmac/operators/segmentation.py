"""Airport segmentation: z-scored delay and volume, k-means, clusters numbered by meaning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.profile import PROFILE_KEYS

# Names of the three segments, by cluster number after renumbering.
SEGMENT_NAMES = {0: "Small/Unstable", 1: "Efficient", 2: "Critical Hubs"}


def standardize(profile: DataFrame, columns=("AVG_DELAY", "TOTAL_FLIGHTS"),
                names=("Z_DELAY", "Z_FLIGHTS")) -> DataFrame:
    """Add z-scores of ``columns`` using the mean and the population deviation.

    A constant column scores 0.  The statistics are one aggregate row, read
    back as numbers and applied as literals, so the profile is scanned once
    more and never joined or shuffled.
    """
    stats = profile.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{i}") for i, c in enumerate(columns)],
    ).first()
    z = {}
    for i, (c, name) in enumerate(zip(columns, names)):
        mean, sd = stats[f"mean_{i}"], stats[f"sd_{i}"]
        if sd is None or sd == 0:
            z[name] = F.lit(0.0)
        else:
            z[name] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
    return profile.withColumns(z)


def best_kmeans(points: DataFrame, features=("Z_DELAY", "Z_FLIGHTS"), k: int = 3,
                starts: int = 10, seed: int = 42, max_iter: int = 300, rows_per_partition: int = 200_000):
    """Fit ``starts`` seeded k-means runs and return the one with the least within-cluster cost.

    ``tol=0`` runs each fit until no center moves, so every point ends nearest
    its own cluster's mean.  The points are one row per airport, so they are
    cached in few partitions and the starts run as concurrent Spark jobs; each
    iteration then costs a handful of tasks rather than one per shuffle partition.
    """
    n = points.count()
    parts = max(1, -(-n // rows_per_partition))
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
    assembled = assembled.select("_features").repartition(parts).cache()
    assembled.count()

    def fit(i: int):
        model = KMeans(
            k=k, seed=seed + i, maxIter=max_iter, tol=0.0,
            featuresCol="_features", predictionCol="_cluster",
        ).fit(assembled)
        return model.summary.trainingCost, i, model

    try:
        with ThreadPoolExecutor(max_workers=min(starts, 10)) as pool:
            fitted = list(pool.map(fit, range(starts)))
        return min(fitted, key=lambda t: (t[0], t[1]))[2]
    finally:
        assembled.unpersist()


def renumber_clusters(assigned: DataFrame, raw_cluster: str = "_cluster") -> DataFrame:
    """Number clusters by meaning: highest mean volume is 2, then the lower mean delay is 1.

    Works from three small per-cluster means; the result is a ``CLUSTER`` column.
    """
    means = (
        assigned.groupBy(raw_cluster)
        .agg(F.avg("TOTAL_FLIGHTS").alias("v"), F.avg("AVG_DELAY").alias("d"))
        .collect()
    )
    ordered = sorted(means, key=lambda r: (-(r["v"] if r["v"] is not None else float("-inf")), r[raw_cluster]))
    mapping = {}
    if ordered:
        mapping[ordered[0][raw_cluster]] = 2
        rest = sorted(ordered[1:], key=lambda r: (r["d"] if r["d"] is not None else float("inf"), r[raw_cluster]))
        for number, r in zip((1, 0, *range(3, len(ordered))), rest, strict=False):
            mapping[r[raw_cluster]] = number
    expr = F.lit(None).cast("bigint")
    for raw, number in mapping.items():
        expr = F.when(F.col(raw_cluster) == raw, F.lit(number).cast("bigint")).otherwise(expr)
    return assigned.withColumn("CLUSTER", expr).drop(raw_cluster)


def cluster_airports(profile: DataFrame, k: int = 3, starts: int = 10, seed: int = 42) -> DataFrame:
    """Profile rows with ``Z_DELAY``, ``Z_FLIGHTS`` and a meaning-numbered ``CLUSTER``.

    ``profile`` has one row per airport and is read several times, so pass a stored one.
    """
    scored = standardize(profile)
    n = scored.count()
    if n < k:
        raise ValueError(f"k-means needs at least {k} airports, got {n}")
    model = best_kmeans(scored, k=k, starts=starts, seed=seed)
    assembled = VectorAssembler(inputCols=["Z_DELAY", "Z_FLIGHTS"], outputCol="_features").transform(scored)
    assigned = model.transform(assembled).drop("_features")
    return renumber_clusters(assigned)


def compare_cluster_counts(profile: DataFrame, counts: range = range(2, 9)) -> DataFrame:
    """How well each number of clusters fits the airports: cost, explained share, smallest cluster, silhouette.

    Skips numbers above the count of distinct points.  ``profile`` has one row
    per airport and is read several times, so pass a stored one.
    """
    features = ("Z_DELAY", "Z_FLIGHTS")
    points = standardize(profile).select(*features)
    sums = points.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(*features).alias("distinct"),
                      *[F.var_pop(c).alias(c) for c in features]).first()
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
    silhouette = ClusteringEvaluator(featuresCol="_features", predictionCol="_cluster")
    rows = []
    for k in (k for k in counts if k <= sums["distinct"]):
        model = best_kmeans(points, features, k=k)
        cost = model.summary.trainingCost
        total = sums["n"] * (sums["Z_DELAY"] + sums["Z_FLIGHTS"])
        rows.append((k, sums["n"], cost, 1 - cost / total, min(model.summary.clusterSizes),
                     silhouette.evaluate(model.transform(assembled))))
    return profile.sparkSession.createDataFrame(
        rows, "k int, airports bigint, cost double, explained double, smallest bigint, silhouette double")


def segment_name(cluster: str = "CLUSTER"):
    """The legend's segment name for a cluster number; null for any other number."""
    expr = None
    for number, name in SEGMENT_NAMES.items():
        cond = F.col(cluster) == number
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def cluster_profile(airport_data: DataFrame) -> DataFrame:
    """Members, mean delay and mean volume per cluster."""
    return airport_data.groupBy("CLUSTER").agg(
        F.count(F.lit(1)).cast("bigint").alias("airports"),
        F.avg("AVG_DELAY").alias("mean_avg_delay"),
        F.avg(F.col("TOTAL_FLIGHTS").cast("double")).alias("mean_total_flights"),
    )


AIRPORT_DATA_COLUMNS = PROFILE_KEYS + ("AVG_DELAY", "TOTAL_FLIGHTS", "CLUSTER")
