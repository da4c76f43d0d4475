"""Find similar past incidents across the fleet with a k-nearest-neighbor join.

The search is exact, following Lu, Shen, Chen and Ooi (VLDB 2012). Incidents are partitioned into
Voronoi cells around sampled pivots, and each cell is split into rings of bounded size by distance
from its pivot. Each incident's own ring is searched first. Other rings are then pruned unless the
triangle inequality allows them to contain a closer match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, row_number, when, xxhash64

from fleetlens.functions.arrow import to_matrix, with_columns
from fleetlens.operators.align import all_samples
from fleetlens.operators.samples import select_features
from fleetlens.operators.scaler import apply_scaler
from fleetlens.operators.scoring import attach_models, score_samples
from fleetlens.operators.series import SERIES_KEYS, extend_schema
from fleetlens.policy import ALERT_THRESHOLD
from fleetlens.registry import ALL
from fleetlens.scale.hot_keys import HotKeys, find_hot_keys
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.ordering import with_positions
from fleetlens.scale.scratch import stage, stage_with_metrics
from fleetlens.scale.side_table import SideTable

_INCIDENT_KEYS = ["hostname", "second"]
_RING_KEYS = ["cell", "ring"]
_MAX_PIVOTS = 4096
_BATCH_ROWS = 512
_DECIMALS = 6
# Distances that round to the same value tie, so pruning must allow for the rounding error.
_DISTANCE_TOLERANCE = 2 * 10.0**-_DECIMALS


def find_incidents(
    documents: DataFrame, models: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each host and `minute` whose ALL `score` is below the threshold, with its `profile`.

    The profile holds all 28 features scaled by the host's ALL model, with 0 for any it lacks.
    """
    series, matched_models = attach_models(select_features(documents), models)
    all_set_models = matched_models.filter(col("feature_set") == ALL)
    all_set_series = series.transform(lambda _: all_samples(series))
    scores = score_samples(
        all_set_series, all_set_models, keep=("sample_id", "ts", "readings", "present")
    )
    scaled = apply_scaler(
        stage(scores.filter(col("score") < threshold)),
        all_set_models.select(*SERIES_KEYS, "feature_names", "means", "scales"),
    )
    z_score_sql = "coalesce(get(scaled, int(array_position(slots, slot)) - 1), 0D)"
    profile_sql = f"transform(readings, (value, slot) -> {z_score_sql}) AS profile"
    return scaled.selectExpr("hostname", "ts AS minute", "score", profile_sql)


def similar_incidents(
    incidents: DataFrame,
    n_matches: int = 3,
    own_gap: timedelta = timedelta(hours=24),
    ring_rows: int = 2048,
) -> DataFrame:
    """Return the nearest earlier incidents for each row of `find_incidents`, ranked by `position`.

    Matches from the same host must be at least `own_gap` earlier, so an ongoing incident does not
    match its own start. Profile distances are compared at six decimals, with ties broken by most
    recent time, then hostname. An incident with no match gets one row with null match columns.
    `ring_rows` does not affect the result.
    """
    keyed_incidents = incidents.selectExpr(
        "hostname", "unix_seconds(minute) AS second", "score", "profile"
    )
    points, metrics = stage_with_metrics(keyed_incidents, n=count("*"))
    n_pivots = min(math.ceil(metrics["n"] / ring_rows), _MAX_PIVOTS)
    pivot_sample = (
        points.orderBy(xxhash64(*_INCIDENT_KEYS)).limit(n_pivots).select("profile")
    )
    pivots = np.array([profile for (profile,) in pivot_sample.collect()])
    members = _assign_rings(points, pivots, ring_rows)

    gap_seconds = own_gap.total_seconds()
    same_ring_matches = stage(_nearest(members, members, None, n_matches, gap_seconds))
    ring_queries = _expand_to_candidate_rings(
        members, same_ring_matches, pivots, n_matches
    )
    candidates = same_ring_matches.union(
        _nearest(
            ring_queries,
            members,
            find_hot_keys(ring_queries, _RING_KEYS),
            n_matches,
            gap_seconds,
        )
    )

    sort_order = "rounded", desc("match_second"), "match_hostname"
    rank_window = Window.partitionBy(_INCIDENT_KEYS).orderBy(*sort_order)
    ranked = candidates.withColumn("position", row_number().over(rank_window))
    return points.join(
        ranked.filter(col("position") <= n_matches), _INCIDENT_KEYS, "left"
    ).selectExpr(
        "hostname",
        "timestamp_seconds(second) AS minute",
        "coalesce(position, 1) AS position",
        "score",
        "match_hostname",
        "timestamp_seconds(match_second) AS match_minute",
        "distance",
    )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances.

    Uses direct differences because a matrix product loses precision for near-identical profiles.
    """
    squared_distances = np.zeros((len(left), len(right)))
    for left_values, right_values in zip(left.T, right.T):
        squared_distances += (left_values[:, None] - right_values) ** 2
    return np.sqrt(squared_distances)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield from map(pa.table, pa.table(batch).to_batches(_BATCH_ROWS))


def _assign_rings(points: DataFrame, pivots: np.ndarray, ring_rows: int) -> DataFrame:
    """Add `cell` (nearest pivot), `radius` (distance to it) and `ring`, and stage the result."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            pivot_distances = _distances(to_matrix(chunk["profile"]), pivots)
            cell_columns = {
                "cell": pivot_distances.argmin(axis=1),
                "radius": pivot_distances.min(axis=1),
            }
            yield from with_columns(chunk, cell_columns).to_batches()

    schema = extend_schema(points, points.columns, "cell bigint, radius double")
    assigned = stage(points.mapInArrow(assign_cells, schema))
    hot_cells = find_hot_keys(assigned, ["cell"])
    ranked = with_positions(
        assigned, ["cell"], ["radius", "second", "hostname"], hot_cells
    )
    return stage(
        ranked.selectExpr(*assigned.columns, f"(position - 1) div {ring_rows} AS ring")
    )


def _expand_to_candidate_rings(
    members: DataFrame, same_ring_matches: DataFrame, pivots: np.ndarray, n_matches: int
) -> DataFrame:
    """Pair each incident with every other ring that could improve on `same_ring_matches`."""
    ring_bounds = SideTable.measure(
        members.groupBy(_RING_KEYS).agg(
            F.min("radius").alias("near_edge"),
            F.max("radius").alias("far_edge"),
            F.min("second").alias("earliest"),
            F.max("second").alias("latest"),
        )
    )
    cell_radii = np.zeros(len(pivots))
    for cell, radius in ring_bounds.rows.groupBy("cell").max("far_edge").collect():
        cell_radii[cell] = radius
    match_bounds = same_ring_matches.groupBy(_INCIDENT_KEYS).agg(
        when(count("*") == n_matches, F.max("rounded")).alias("worst"),
        F.min("match_second").alias("oldest"),
    )
    queries = members.join(match_bounds, _INCIDENT_KEYS, "left").selectExpr(
        *_INCIDENT_KEYS,
        "profile",
        "cell AS own_cell",
        "ring AS own_ring",
        f"coalesce(worst + {_DISTANCE_TOLERANCE} + 1e-9 * (worst + radius), double('inf')) AS reach",
        # A zero-distance match can only be replaced by a more recent zero-distance match.
        "if(worst = 0, oldest, NULL) AS not_before",
    )

    def select_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            pivot_distances = _distances(to_matrix(chunk["profile"]), pivots)
            lower_bounds = np.maximum(
                pivot_distances - cell_radii,
                (pivot_distances - pivot_distances.min(axis=1, keepdims=True)) / 2,
            )
            is_candidate = ~(lower_bounds > chunk["reach"].to_numpy()[:, None])
            candidates = pa.record_batch(
                {
                    "cell": is_candidate.nonzero()[1],
                    "away": pivot_distances[is_candidate],
                }
            )
            offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()])
            cells = pa.ListArray.from_arrays(offsets, candidates.to_struct_array())
            yield from with_columns(chunk, {"cells": cells}).to_batches()

    schema = extend_schema(
        queries, queries.columns, "cells array<struct<cell: bigint, away: double>>"
    )
    queries_with_cells = stage(queries.mapInArrow(select_candidate_cells, schema))
    incident_hash = xxhash64(*_INCIDENT_KEYS).alias("lot")
    query_cell_pairs = queries_with_cells.select(
        *queries.columns, inline("cells"), incident_hash
    )
    return lookup_join(query_cell_pairs, ring_bounds, ["cell"], "lot").filter(
        "NOT (cell = own_cell AND ring = own_ring) "
        "AND nanvl(greatest(away - far_edge, near_edge - away), 0D) <= reach "
        "AND earliest < second AND latest >= coalesce(not_before, latest)"
    )


def _nearest(
    seekers: DataFrame,
    members: DataFrame,
    hot: HotKeys | None,
    n_matches: int,
    own_gap: float,
) -> DataFrame:
    """Find the nearest neighbors of each query row in `seekers` among its target ring's members."""

    def search_ring(queries: pa.Table, ring: pa.Table) -> pa.Table:
        ring = ring.sort_by([("second", "descending"), ("hostname", "ascending")])
        results = [np.empty(0, int), np.empty(0, int), np.empty(0)]
        for start in range(0, len(queries), _BATCH_ROWS):
            chunk = queries.slice(start, _BATCH_ROWS)
            query_indices, match_indices, distances = _find_nearest_neighbors(
                chunk, ring, n_matches, own_gap
            )
            results = list(
                map(
                    np.append,
                    results,
                    (start + query_indices, match_indices, distances),
                )
            )
        query_indices, match_indices, distances = results
        match_columns = {
            f"match_{name}": ring[name].take(match_indices) for name in _INCIDENT_KEYS
        }
        distance_columns = {
            "distance": distances,
            "rounded": distances.round(_DECIMALS),
        }
        return with_columns(
            queries.select(_INCIDENT_KEYS).take(query_indices),
            match_columns | distance_columns,
        )

    group_keys = list(_RING_KEYS)
    if hot:
        seekers, members = hot.scatter(seekers, "lot"), hot.replicate(members)
        group_keys.append("shard")
    # Both sides may be the same DataFrame, so re-alias the columns to avoid an ambiguous cogroup.
    columns = [*group_keys, *_INCIDENT_KEYS, "profile"]
    left, right = (
        repartition_across_cores(
            df.select(columns).toDF(*columns), *group_keys
        ).groupBy(group_keys)
        for df in (seekers, members)
    )
    match_schema = (
        "match_hostname string, match_second bigint, distance double, rounded double"
    )
    return left.cogroup(right).applyInArrow(
        search_ring, extend_schema(members, _INCIDENT_KEYS, match_schema)
    )


def _find_nearest_neighbors(
    queries: pa.Table, ring: pa.Table, n_matches: int, own_gap: float
) -> tuple:
    """Return query indices, match indices and distances. Ties are broken by row order in `ring`."""
    distances = _distances(to_matrix(queries["profile"]), to_matrix(ring["profile"]))
    hostnames = ring["hostname"].unique()
    query_host_ids, ring_host_ids = (
        pc.index_in(table["hostname"], hostnames).to_numpy()
        for table in (queries, ring)
    )
    age_seconds = queries["second"].to_numpy()[:, None] - ring["second"].to_numpy()
    is_eligible = (age_seconds > 0) & (
        (query_host_ids[:, None] != ring_host_ids) | (age_seconds >= own_gap)
    )
    sort_keys = np.where(
        is_eligible, np.fmin(distances.round(_DECIMALS), np.inf), np.nan
    )
    nearest_indices = sort_keys.argsort(axis=1, kind="stable")[:, :n_matches]
    query_indices, ranks = np.take_along_axis(
        is_eligible, nearest_indices, axis=1
    ).nonzero()
    return (
        query_indices,
        nearest_indices[query_indices, ranks],
        distances[query_indices, nearest_indices[query_indices, ranks]],
    )
