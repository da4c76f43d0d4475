"""Tests for the data skew utilities, checked against plain Python reference results."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    timestamp_seconds,
)

from fleetlens.reports.alert_groups import alert_host_groups
from fleetlens.scale import ordering
from fleetlens.scale.components import connected_components
from fleetlens.scale.copies import repeat_rows
from fleetlens.scale.hot_keys import find_hot_keys, stage_counts
from fleetlens.scale.joins import lookup_join, sharded_join
from fleetlens.scale.scratch import (
    run_concurrently,
    scratch_scope,
    get_checkpoint_dir,
    stage,
)
from fleetlens.scale.side_table import SideTable
from fleetlens.session import settings
from tests.builders import make_alert, alerts, at, make_df
from tests.support import rows, small_limits

# AQE would otherwise coalesce small shuffles into one partition, skipping cross-partition logic.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 900 rows, 600 of which have key 0."""
    return spark.range(900).selectExpr(
        "id", "if(id < 600, 0, id % 20 + 1) AS key", "abs(hash(id)) % 50 AS value"
    )


def test_only_hot_keys_are_split_into_balanced_shards(spark, skewed):
    assert find_hot_keys(skewed, ["key"]) is None
    with small_limits(spark, task_rows=100):
        hot_keys = find_hot_keys(skewed, ["key"])
        shard_counts = rows(
            hot_keys.scatter(skewed, "id").groupBy("key", "shard").count()
        )
        assert len(shard_counts) == 6 + 20 and max(n for *_, n in shard_counts) < 130
        assert rows(hot_keys.replicate(skewed.select("key").distinct())) == [
            row[:2] for row in shard_counts
        ]


def test_replicate_emits_one_row_per_shard_for_large_shard_counts(spark, skewed):
    with small_limits(spark, task_rows=2):
        replicated_df = find_hot_keys(skewed, ["key"]).replicate(
            spark.range(2).toDF("key")
        )
        assert rows(replicated_df) == [(0, n) for n in range(300)] + [
            (1, n) for n in range(8)
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_side_table_is_broadcast_only_below_size_threshold(spark, skewed, how):
    lookup_df = spark.range(10).selectExpr("id AS key", "string(id) AS name")
    for threshold, is_broadcast in [(2**20, True), (10, False)]:
        with small_limits(spark, task_rows=100, broadcast_bytes=threshold):
            joined_df = lookup_join(
                skewed, SideTable.measure(lookup_df), ["key"], "id", how
            )
        assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_sharded_join_distributes_hot_key_using_precomputed_counts(spark, skewed):
    assert stage_counts(skewed.groupBy("key").count(), ["key"], "count")[1] is None
    with small_limits(spark, task_rows=20, broadcast_bytes=2**20), settings(
        spark, NO_COALESCE_CONF
    ):
        counts_df, hot_keys = stage_counts(
            skewed.groupBy("key").count(), ["key"], "count"
        )
        joined_df = sharded_join(skewed, counts_df, ["key"], hot_keys, "id")
        assert rows(joined_df) == rows(skewed.join(counts_df, "key"))
        partition_counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(n for _, n in rows(partition_counts_df)) < 300


def test_sharding_hubs_preserves_components_regardless_of_node_order(spark):
    star_edges = [
        (hub, n) for hub in (0, 100, 299) for n in range(300) if n % 3 == hub % 3
    ]
    edges_df = make_df(
        spark,
        [{"a": a, "b": b} for a, b in [*star_edges, (299, 298)]],
        "a long, b long",
    )
    with small_limits(spark, task_rows=20, broadcast_bytes=2**20):
        assert rows(connected_components(edges_df)) == [
            (n, min(n % 3, 1)) for n in range(300)
        ]


def test_running_aggregates_span_range_partitions_of_hot_key(spark, skewed):
    values_by_key = defaultdict(list)
    for _, key, value in rows(skewed):
        values_by_key[key].append(value)
    with small_limits(spark, task_rows=100), settings(spark, NO_COALESCE_CONF):
        hot_keys = find_hot_keys(skewed, ["key"])
        running_sums = rows(
            ordering.running_sum(skewed, ["key"], ["id"], "value", hot_keys),
            "key",
            "id",
            "running",
            "total",
        )
        running_maxima = rows(
            ordering.running_max(skewed, ["key"], ["id"], "value", hot_keys),
            "key",
            "id",
            "running",
        )
        cumulative_counts_df = ordering.running_sum(
            skewed.groupBy("key", "value").count(),
            ["key"],
            ["value"],
            "count",
            hot_keys,
        )
        probabilities = [0.0, 0.005, 0.5, 1.0]
        quantiles = rows(
            cumulative_counts_df.groupBy("key").agg(
                *(ordering.exact_quantile("value", lit(q)) for q in probabilities)
            )
        )
    grouped_values = [values_by_key[key] for key in sorted(values_by_key)]
    assert [row[2:] for row in running_sums] == [
        (n, sum(v)) for v in grouped_values for n in itertools.accumulate(v)
    ]
    assert [row[2] for row in running_maxima] == [
        n for v in grouped_values for n in itertools.accumulate(v, max)
    ]
    assert [list(row[1:]) for row in quantiles] == [
        pytest.approx(np.quantile(v, probabilities)) for v in grouped_values
    ]


def test_rows_are_repeated_in_blocks(spark, layout):
    repeated_df = repeat_rows(spark.range(-1, 9), "id")
    assert rows(repeated_df) == [
        (n, copy_index) for n in range(9) for copy_index in range(n)
    ]


def reference_components(nodes, edges) -> list[list[str]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        map(list, {tuple(sorted(component)) for component in components.values()})
    )


@pytest.mark.parametrize("task_rows", [1000, 120])
def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark, task_rows):
    chain = random.Random(0).sample([f"c{n}" for n in range(200)], 200)
    edges = [*itertools.pairwise(chain), ("self", "self")]
    edges += [("hub", f"s{n}") for n in range(60)] + [
        (f"p{n}", f"q{n}") for n in range(20)
    ]
    with small_limits(spark, task_rows, broadcast_bytes=2**20):
        components_df = connected_components(
            make_df(spark, [{"a": a, "b": b} for a, b in edges], "a string, b string")
        )
    actual = rows(
        components_df.groupBy("root").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert [nodes for (nodes,) in actual] == reference_components(
        set(itertools.chain(*edges)), edges
    )


@pytest.mark.parametrize("storm_hosts", [0, 8, None, 1000])
def test_alert_groups_match_brute_force_for_any_storm_threshold(spark, storm_hosts):
    rng = random.Random(1)
    host_windows = {
        f"h{n:02d}": {w for w in range(5) if rng.random() < 0.4}
        | set(rng.sample(range(5, 400), rng.choice([1, 2, 4, 8, 29, 45, 90])))
        for n in range(60)
    }
    edges = [
        (a, b)
        for a, b in itertools.permutations(host_windows, 2)
        if 10 * len(host_windows[a] & host_windows[b])
        >= max(30, len(host_windows[a]), len(host_windows[b]))
    ]
    expected = [
        (
            host,
            len(host_windows[host]),
            sum(a == host for a, _ in edges),
            group[0],
            len(group),
        )
        for group in reference_components(host_windows, edges)
        for host in group
    ]
    alert_rows = [
        make_alert(host, at("00:00") + timedelta(minutes=5 * window, seconds=second))
        for host in host_windows
        for window in host_windows[host]
        for second in (0, 299)
    ]
    groups_df = alert_host_groups(
        alerts(spark, [*alert_rows, make_alert("timeless", None)]),
        storm_hosts=storm_hosts,
    )
    assert rows(groups_df) == sorted(expected)


@pytest.mark.parametrize("storm_hosts", [1, 2, 3])
def test_hosts_are_linked_at_overlap_threshold_but_not_below_for_any_window_counts(
    spark, storm_hosts
):
    rng = random.Random(2)
    host_windows = []
    expected_links = {}
    for pair in range(300):
        window_counts = [rng.randint(20, 200), rng.randint(20, 200)]
        is_linked = pair % 3 > 0
        n_shared = max(3, math.ceil(max(window_counts) / 10)) - (not is_linked)
        windows = iter(rng.sample(range(1000 * pair, 1000 * pair + 1000), 400))
        shared_windows = list(itertools.islice(windows, n_shared))
        for side, n_windows in zip("ab", window_counts):
            expected_links[f"{side}{pair}"] = int(is_linked)
            exclusive_windows = itertools.islice(windows, n_windows - n_shared)
            host_windows += [
                {"hostname": f"{side}{pair}", "w": w}
                for w in [*shared_windows, *exclusive_windows]
            ]
        host_windows += [
            {"hostname": f"once{w}", "w": w}
            for w in shared_windows
            if rng.random() < pair / 300
        ]
    alerts_df = make_df(spark, host_windows, "hostname string, w bigint")
    alerts_df = alerts_df.withColumn("datetime", timestamp_seconds(col("w") * 300))
    groups_df = alert_host_groups(alerts_df, storm_hosts=storm_hosts).filter(
        "n_windows > 1"
    )
    assert dict(rows(groups_df, "hostname", "n_links")) == expected_links


def test_fleet_wide_alert_storms_are_counted_without_pairwise_join(spark):
    n_hosts = 100_000
    alerts_df = spark.range(n_hosts).selectExpr(
        "string(id) AS hostname", "explode(array(0, 1, 2, 3 + id div 2)) AS w"
    )
    groups_df = alert_host_groups(
        alerts_df.withColumn("datetime", timestamp_seconds(col("w") * 300))
    )
    assert rows(groups_df.drop("hostname").distinct()) == [
        (4, n_hosts - 1, "0", n_hosts)
    ]


def test_partial_alert_storms_in_large_fleet_produce_exact_links(spark):
    has_alert = (
        np.random.default_rng(0).random((5000, 30))
        < np.linspace(0.03, 0.7, 5000)[:, None]
    )
    has_alert[::2, :15] = has_alert[1::2, 15:] = False
    adjacency = has_alert.astype("f4") @ has_alert.astype("f4").T >= 3
    n_links = adjacency.sum(axis=1) - adjacency.diagonal()
    labels = np.arange(5000)
    while (
        (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = next_labels

    host_windows = [
        {"hostname": f"{host:04d}", "w": w}
        for host, w in np.argwhere(has_alert).tolist()
    ]
    alerts_df = make_df(spark, host_windows, "hostname string, w bigint")
    groups_df = alert_host_groups(
        alerts_df.withColumn("datetime", timestamp_seconds(col("w") * 300))
    )
    assert rows(groups_df, "hostname", "n_links", "group_name") == [
        (f"{host:04d}", n_links[host], f"{labels[host]:04d}")
        for host in np.flatnonzero(has_alert.any(axis=1))
    ]


def test_scratch_scope_deletes_only_its_own_staged_files_across_threads(spark):
    def list_input_files(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_files = list_input_files(stage(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: list_input_files(stage(spark.range(3)))
        )
        assert all(
            path.is_relative_to(get_checkpoint_dir(spark)) and path.exists()
            for path in scoped_files
        )
    assert all(path.exists() for path in unscoped_files) and not any(
        path.exists() for path in scoped_files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
