"""Cluster hosts with similar average metrics into peer groups for comparison or model sharing."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from fleetlens.functions import moments
from fleetlens.operators.samples import select_features
from fleetlens.operators.scaler import feature_statistics
from fleetlens.registry import FEATURES
from fleetlens.scale.scratch import run_concurrently, stage


def _l2_norm(vector_sql: str) -> Column:
    return expr(f"sqrt(aggregate({vector_sql}, 0D, (total, x) -> total + x * x))")


def host_profiles(documents: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build each host's `profile`: its feature means, standardized across hosts.

    A feature that is missing for a host, or constant across hosts, is set to 0.
    """
    host_means = stage(
        feature_statistics(select_features(documents))
        .join(hosts, "hostname", "left_semi")
        .select("hostname", "feature", "mean")
    )
    feature_stats = host_means.groupBy("feature").agg(
        moments.mean_of("mean").alias("center"),
        moments.scale_of("mean").alias("spread"),
    )
    z_score_exprs = (
        f"sum(if(feature = '{f.path}', (mean - center) / spread, 0D))" for f in FEATURES
    )
    return (
        hosts.join(
            host_means.join(broadcast(feature_stats), "feature"), "hostname", "left"
        )
        .groupBy("hostname")
        .agg(expr(f"array({', '.join(z_score_exprs)}) AS profile"))
    )


def cluster_hosts(
    profiles: DataFrame, max_clusters: int = 8, n_starts: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster hosts with k-means, keeping the lowest-cost model of `n_starts` initializations.

    Each cluster is named after its first hostname in sort order. `distance` is the host's distance
    from its cluster centroid, and `profile_norm` is its distance from the fleet mean.
    """
    points = stage(profiles).withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        assignments = points.withColumn("prediction", lit(0))
    else:
        # The default solver fails when there are fewer distinct profiles than clusters.
        k_means = partial(
            KMeans, k=max_clusters, initSteps=4, maxIter=100, solver="row"
        )
        fit_jobs = (
            partial(k_means(seed=seed + i).fit, points) for i in range(n_starts)
        )
        fitted_models = run_concurrently(points.sparkSession, *fit_jobs)
        assignments = min(
            fitted_models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    cluster_stats = assignments.groupBy("prediction").agg(
        F.min("hostname").alias("cluster_name"),
        count("*").alias("cluster_size"),
        expr(
            f"array({', '.join(f'avg(profile[{i}])' for i in range(len(FEATURES)))}) AS center"
        ),
    )
    return assignments.join(broadcast(cluster_stats), "prediction").select(
        "hostname",
        _l2_norm("profile").alias("profile_norm"),
        "cluster_name",
        "cluster_size",
        _l2_norm("zip_with(profile, center, (x, c) -> x - c)").alias("distance"),
    )
