"""Test that approximate and sampling queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import concat, dayofmonth, explode, lit, sequence

from fleetlens.queries import (
    models,
    models_sql,
    samples,
    samples_sql,
    scores,
    scores_sql,
)
from fleetlens.reports import peers, sketches
from tests import builders
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def assert_rank(
    sorted_values: list[float], estimate: float, q: float, rank_error: float
) -> None:
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    n = len(sorted_values)
    assert lower_rank < upper_rank
    assert (
        lower_rank <= (q + rank_error) * n + 1
        and upper_rank >= (q - rank_error) * n - 1
    )


def test_score_quantiles(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {
        row[:2]: row[2] for row in rows(run_sql(scores_sql.WEEKLY_SCORES, data_dir))
    }
    estimates = rows(scores.approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(exact)
    for week, feature_set, q, n, estimate in estimates:
        assert n == len(exact[week, feature_set])
        assert_rank(exact[week, feature_set], estimate, q, 0.0002)


def test_feature_quantiles(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    reference_rows = run_sql(samples_sql.DAILY_FEATURE_VALUES, data_dir).to_pylist()
    exact = {
        (row["index_day"], row["feature"]): row["ordered"] for row in reference_rows
    }
    estimates = rows(samples.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for day, feature, n, min_value, max_value, *percentiles in estimates:
        sorted_values = exact[day, feature]
        assert (n, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert percentiles == sorted(percentiles)
        for q, estimate in zip([0.5, 0.95, 0.99], percentiles):
            assert_rank(sorted_values, estimate, q, 0.002)


def test_anomalous_host_counts_are_exact_for_small_fleet(spark, data_dir):
    expected = run_sql(scores_sql.EXACT_ANOMALOUS_HOSTS, data_dir)
    assert_same_rows(scores.approx_anomalous_hosts(spark, data_dir), expected)


def test_anomalous_host_counts_for_large_fleet_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    daily_scores = [
        builders.make_score_document("", f"2025-03-0{day}", cpu=-0.2) for day in (1, 2)
    ]
    first_host_id = (dayofmonth("run_day") - 1) * 30_000
    scores_df = builders.make_scores_df(spark, daily_scores).withColumn(
        "n", explode(sequence(first_host_id, first_host_id + 59_999))
    )
    scores_df = scores_df.withColumn("hostname", concat(lit("host"), "n"))

    def estimate_host_counts(df):
        weekly_df = sketches.approx_anomalous_hosts(df, spans=[7]).where(
            "feature_set = 'cpu'"
        )
        return [n for _, n in rows(weekly_df, "day", "approx_hosts")]

    assert estimate_host_counts(scores_df) == pytest.approx([60_000, 90_000], rel=0.05)
    assert estimate_host_counts(
        scores_df.unionAll(scores_df).repartition(7)
    ) == estimate_host_counts(scores_df)


def test_subsample_series(spark, data_dir):
    sampled_pdf = samples.subsample_series(spark, data_dir).toArrow().to_pandas()
    population_pdf = run_sql(samples_sql.ORDERED_COMPLETE_SAMPLES, data_dir).to_pandas()
    joined_pdf = sampled_pdf.merge(population_pdf, validate="1:1")
    group_keys = ["hostname", "metricset", "n_samples"]
    assert len(joined_pdf) == len(sampled_pdf)
    assert (
        joined_pdf.groupby(group_keys).ngroups
        == population_pdf.groupby(group_keys).ngroups
    )
    for (_, _, n), group in joined_pdf.groupby(group_keys):
        assert sorted(group.draw) == list(range(1, min(n, 256) + 1))
        assert n <= 256 or 0.3 <= (group.position <= n / 2).mean() <= 0.7


def best_of_ten_k_means(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            weights = ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(100):
            squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centers = np.stack(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cluster_hosts(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    clustered_pdf = models.cluster_hosts(spark, data_dir).toArrow().to_pandas()
    hosts = clustered_pdf.set_index("hostname").sort_index()
    long_profiles_pdf = run_sql(models_sql.HOST_PROFILES, data_dir).to_pandas()
    profiles = long_profiles_pdf.pivot(
        index="hostname", columns="place", values="z"
    ).fillna(0.0)
    assert list(hosts.index) == list(profiles.index)
    assert hosts.profile_norm.to_numpy() == pytest.approx(
        np.linalg.norm(profiles, axis=1)
    )

    centers = profiles.groupby(hosts.cluster_name).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centers.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(hosts)), centers.index.get_indexer(hosts.cluster_name)
    ]
    assert len(centers) <= 8 and hosts.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 1.5 * best_of_ten_k_means(
        profiles.to_numpy(), 8
    )
    for name, members in hosts.groupby("cluster_name"):
        assert name == min(members.index) and set(members.cluster_size) == {
            len(members)
        }


def test_identical_hosts_form_one_cluster(spark):
    docs_df = builders.documents(
        spark, [d for h in "ba" for d in builders.report(h, "00:01")]
    )
    hosts_df = spark.createDataFrame([("a",), ("b",), ("mute",)], "hostname string")
    clusters_df = peers.cluster_hosts(peers.host_profiles(docs_df, hosts_df))
    assert rows(clusters_df) == [
        (host, 0.0, "a", 3, 0.0) for host in ("a", "b", "mute")
    ]
