"""Cluster repositories into segments by stars, forks, open issues and size."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.learning.features import (
    ITERATION_LIMIT,
    feature_array,
    with_feature_vector,
    log_count,
    require_convergence,
)
from trendlens.sources.scratch import materialize_with_metrics

SEGMENTS = 5
MEASURES = ("stars", "forks", "open_issues", "size")

# K-means converges when no centroid moves further than this, in units of log counts.
TOLERANCE = 0.02

# k-means|| can yield too few centroids on degenerate data, so retry with random initialization.
STARTS = ("k-means||", *["random"] * 9)


def repo_segments(repos: DataFrame, k: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Assign each repository a ``segment`` from 1 to ``k`` using k-means on its log counts.

    There are fewer segments only if there are fewer than ``k`` distinct points. Points are
    deduplicated and weighted by count, so the many empty repositories neither slow down training
    nor dominate initialization.
    """
    log_counts = repos.select("id", *[log_count(name).alias(name) for name in MEASURES])
    points, metrics = materialize_with_metrics(
        log_counts.groupBy(*MEASURES).count(),
        distinct=F.count("*"),
        repos=F.sum("count"),
    )
    k = min(k, metrics["distinct"])
    if k < 2:
        segment_size = F.lit(metrics["repos"]).cast("long")
        return repos.select(
            "id", F.lit(1).alias("segment"), segment_size.alias("segment_size")
        )

    features = feature_array(*map(F.col, MEASURES))
    points = with_feature_vector(points.select(features, "count"))
    for attempt, init_mode in enumerate(STARTS):
        model = KMeans(
            k=k,
            weightCol="count",
            initMode=init_mode,
            tol=TOLERANCE,
            maxIter=ITERATION_LIMIT,
            seed=seed + attempt,
        ).fit(points)
        require_convergence(model.summary.numIter)
        cluster_sizes = dict(
            model.transform(points).groupBy("prediction").sum("count").collect()
        )
        if len(cluster_sizes) == k:
            break
    else:
        raise RuntimeError(f"every start of k-means left one of {k} segments empty")
    segment_size = F.get(
        F.lit([cluster_sizes[cluster] for cluster in range(k)]), "prediction"
    ).cast("long")
    return model.transform(
        with_feature_vector(log_counts.select("id", features))
    ).select(
        "id",
        (F.col("prediction") + 1).alias("segment"),
        segment_size.alias("segment_size"),
    )
