"""Find groups of hosts that repeatedly alert together, which suggests a shared root cause.

A self-join on the time window would be quadratic in the number of hosts. This module computes
exact link counts without one:

* An alert storm is a window in which very many hosts alert. Hosts with the same storms and overlap
  threshold are collapsed into a cohort. Links explained by storms alone are found by block matrix
  multiplication over cohorts, and each tile emits at most one count and one edge per cohort.
* Every other link requires a shared non-storm window. Candidates are joined on a two-window
  signature that unrelated hosts rarely share and that yields no false negatives; see
  `_prefix_signatures`.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    unix_seconds,
)

from fleetlens.functions.graphs import connected_component_labels
from fleetlens.scale.components import connected_components
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.scratch import run_concurrently, stage
from fleetlens.scale.side_table import SideTable

_BLOCK_COHORTS = _STORMS_AT_ONCE = 1024


def alert_host_groups(
    alerts: DataFrame,
    window_seconds: int = 300,
    min_windows: int = 3,
    min_overlap_ratio: Fraction = Fraction(1, 10),
    storm_hosts: int | None = None,
) -> DataFrame:
    """Return each alerting host with its `n_windows`, `n_links` and group (connected component).

    Two hosts are linked if they share at least `min_windows` windows, and these make up at least
    `min_overlap_ratio` of each host's windows. A group is named after its smallest hostname. A
    window with more than `storm_hosts` hosts (default: the square root of the number of distinct
    host-window pairs) counts as a storm. This threshold affects performance but not the result.
    """
    if min_windows < 2:
        raise ValueError("a link must rest on at least two windows")
    ratio_threshold_sql = f"(n_windows * {min_overlap_ratio.numerator} - 1) div {min_overlap_ratio.denominator} + 1"
    min_overlap = expr(f"int(greatest({min_windows}, {ratio_threshold_sql}))")
    hosts = stage(
        _window_sets(alerts, window_seconds, storm_hosts).withColumn(
            "need", min_overlap
        )
    )

    (storm_link_counts, storm_edges), non_storm_edges = run_concurrently(
        alerts.sparkSession,
        lambda: _find_storm_links(hosts),
        lambda: _find_non_storm_links(hosts),
    )
    link_counts = (
        non_storm_edges.selectExpr("explode(array(a, b)) AS hostname", "1L AS n_links")
        .unionByName(storm_link_counts)
        .groupBy("hostname")
        .agg(F.sum("n_links").alias("n_links"))
    )
    roots = connected_components(storm_edges.unionByName(non_storm_edges)).toDF(
        "hostname", "root"
    )
    members = stage(
        hosts.join(link_counts, "hostname", "left")
        .join(roots, "hostname", "left")
        .fillna({"n_links": 0})
        .selectExpr(
            "hostname", "n_windows", "n_links", "coalesce(root, hostname) AS root"
        )
    )
    groups = members.groupBy("root").agg(
        F.min("hostname").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(members, SideTable.measure(groups), ["root"], "hostname").drop(
        "root"
    )


def _window_sets(
    alerts: DataFrame, window_seconds: int, storm_hosts: int | None
) -> DataFrame:
    """Return the `windows` each host shares with other hosts, least frequent first, and the subset
    that are `storms`. Both arrays are bounded by the number of windows in the time range.
    """
    window = floor(unix_seconds("datetime") / window_seconds).alias("window")
    host_windows = (
        alerts.filter("datetime IS NOT NULL").select("hostname", window).distinct()
    )
    host_counts = SideTable.measure(
        host_windows.groupBy("window").agg(count("*").alias("crowd"))
    )
    if storm_hosts is None:
        storm_hosts = host_counts.rows.agg(floor(sqrt(F.sum("crowd")))).first()[0] or 0
    shared_windows_sql = (
        "sort_array(collect_list(struct(crowd, window)) FILTER (WHERE crowd > 1))"
    )
    return (
        lookup_join(host_windows, host_counts, ["window"], "hostname")
        .groupBy("hostname")
        .agg(count("*").alias("n_windows"), expr(shared_windows_sql).alias("shared"))
        .selectExpr(
            "hostname",
            "n_windows",
            "shared.window AS windows",
            f"filter(shared, visit -> visit.crowd > {storm_hosts}).window AS storms",
        )
    )


def _prefix_signatures(window_sets: DataFrame) -> DataFrame:
    """Generate window pairs (x, y) to use as join keys. Linked hosts with a non-storm window in
    common always share at least one pair. Non-storm windows sort first in each host's list.

    Prefix filtering drops each host's (need - 1) div 2 most frequent windows, where `need` is its
    minimum overlap. Two linked hosts then still share more than need div 2 windows. With at most
    that many buckets, either two shared non-storm windows fall into the same bucket, or the hosts
    share both a non-storm and a storm window. Bucket counts are powers of two, so the buckets of
    the host with the higher `need` nest within those of the other.
    """
    prefixes = window_sets.selectExpr(
        "hostname",
        "need",
        "size(windows) AS size",
        "size(windows) - size(storms) AS n_leading",
        "slice(windows, 1, greatest(size(windows) - (need - 1) div 2, 0)) AS kept",
        "shiftleft(1, length(bin(need)) - 2) AS n_buckets",
    ).filter("size >= need")
    host_columns = ["hostname", "need", "size"]
    return (
        prefixes.withColumn("trailing", expr("slice(kept, n_leading + 1, size)"))
        .withColumn("window", expr("explode(slice(kept, 1, n_leading))"))
        .groupBy(*host_columns, "trailing", pmod("window", "n_buckets"))
        .agg(sort_array(collect_list("window")).alias("bucket"))
        .selectExpr("*", "posexplode(bucket) AS (place, x)")
        .selectExpr(
            *host_columns,
            "x",
            "explode(concat(slice(bucket, 1, place), trailing)) AS y",
        )
    )


def _find_overlapping_pairs(window_sets: DataFrame) -> DataFrame:
    """Return host pairs (structs a, b) that share a signature and meet both overlap thresholds."""
    signatures = SideTable.measure(_prefix_signatures(window_sets))
    other_signatures = signatures.select(
        "hostname AS other", "need AS other_need", "size AS other_size", "x", "y"
    )
    candidates = (
        lookup_join(
            repartition_across_cores(signatures.rows, "hostname", "x"),
            other_signatures,
            ["x", "y"],
            "hostname",
        )
        .filter(
            "hostname < other AND greatest(need, other_need) <= least(size, other_size)"
        )
        .select("hostname", "other")
        .distinct()
    )
    return (
        candidates.join(
            window_sets.selectExpr("hostname", "struct(*) AS a"), "hostname"
        )
        .join(window_sets.selectExpr("hostname AS other", "struct(*) AS b"), "other")
        .filter(
            "size(array_intersect(a.windows, b.windows)) >= greatest(a.need, b.need)"
        )
    )


def _find_storm_links(hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-host counts of storm-only links, and edges that preserve their connectivity."""
    eligible_hosts = hosts.filter("size(storms) >= need").selectExpr(
        "hostname", "need", "storms AS windows"
    )
    cohort_aggs = [F.min("hostname").alias("cohort"), count("*").alias("n")]
    cohorts = SideTable.measure(
        eligible_hosts.groupBy("windows", "need").agg(*cohort_aggs), size=count("*")
    )
    n_blocks = cohorts.facts["size"] // _BLOCK_COHORTS + 1
    tiled_cohorts = (
        cohorts.rows.withColumn("block", pmod(F.hash("cohort"), lit(n_blocks)))
        .withColumn("other", expr(f"explode(sequence(0, {n_blocks - 1}))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    tiles = repartition_across_cores(tiled_cohorts, "low", "high").groupBy(
        "low", "high"
    )
    cohort_links = stage(
        tiles.applyInArrow(_link_cohorts, "a string, b string, n long")
    )
    link_counts = (
        cohort_links.selectExpr("a AS cohort", "n")
        .unionByName(cohorts.rows.selectExpr("cohort", "n - 1 AS n"))
        .groupBy("cohort")
        .agg(F.sum("n").alias("n_links"))
    )
    cohorts_with_counts = cohorts.narrow(
        lambda df: df.drop("n").join(link_counts, "cohort")
    )
    members = lookup_join(
        eligible_hosts, cohorts_with_counts, ["windows", "need"], "hostname"
    )
    edges = members.selectExpr("cohort AS a", "hostname AS b").unionByName(
        cohort_links.select("a", "b")
    )
    return members.select("hostname", "n_links"), edges


def _link_cohorts(tile: pa.Table) -> pa.Table:
    """Return each linked cohort `a` in a tile, its component root `b` and linked host count `n`."""
    blocks, min_overlap, n_hosts = (
        tile[name].to_numpy() for name in ("block", "need", "n")
    )
    rows, columns = (
        np.flatnonzero(blocks == tile[key][0].as_py()) for key in ("low", "high")
    )
    windows = tile["windows"].combine_chunks()
    cohort_idx = pc.list_parent_indices(windows).to_numpy()
    storm_idx = windows.flatten().dictionary_encode().indices.to_numpy()
    n_shared = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, storm_idx.max() + 1, _STORMS_AT_ONCE):
        in_batch = (start <= storm_idx) & (storm_idx < start + _STORMS_AT_ONCE)
        incidence = np.zeros(
            (len(tile), storm_idx[in_batch].max() - start + 1), np.float32
        )
        incidence[cohort_idx[in_batch], storm_idx[in_batch] - start] = 1
        n_shared += incidence[rows] @ incidence[columns].T

    adjacency = n_shared >= np.maximum.outer(min_overlap[rows], min_overlap[columns])
    a, b = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(rows, columns) else adjacency
    )
    a, b, n_cohorts = rows[a], columns[b], len(tile)
    n_links = (
        np.bincount(a, n_hosts[b], n_cohorts) + np.bincount(b, n_hosts[a], n_cohorts)
    ).astype(int)
    roots = tile["cohort"].take(connected_component_labels(n_cohorts, a, b))
    return pa.table({"a": tile["cohort"], "b": roots, "n": n_links}).filter(n_links > 0)


def _find_non_storm_links(hosts: DataFrame) -> DataFrame:
    """Return the links (a, b) that require a non-storm window to meet the overlap threshold."""
    return stage(
        _find_overlapping_pairs(hosts)
        .filter("size(array_intersect(a.storms, b.storms)) < greatest(a.need, b.need)")
        .selectExpr("a.hostname AS a", "b.hostname AS b")
    )
