"""Tests for incident similarity search against a brute-force reference, using synthetic profiles."""

from __future__ import annotations

import math
from datetime import timedelta
from unittest import mock

import numpy as np

from fleetlens.reports import incidents
from tests.builders import at, make_df
from tests.support import assert_same_rows, rows, small_limits

INCIDENT_SCHEMA = (
    "hostname string, minute timestamp, score double, profile array<double>"
)
MATCH_SCHEMA = (
    "hostname string, minute timestamp, position int, score double, "
    "match_hostname string, match_minute timestamp, distance double"
)


def make_incidents(profiles: np.ndarray) -> list[dict]:
    """Build one incident per profile, with four hosts sharing a timestamp every seven hours."""
    return [
        {
            "hostname": ["b", "a", "é", "B"][n % 4],
            "minute": at("2025-01-01") + timedelta(hours=7 * (n // 4)),
            "score": -0.2,
            "profile": profile.tolist(),
        }
        for n, profile in enumerate(profiles)
    ]


def brute_force_matches(records: list[dict]):
    for incident in records:
        ranked = sorted(
            (
                round(distance, 6),
                age,
                candidate["hostname"],
                candidate["minute"],
                distance,
            )
            for candidate in records
            for age, distance in [
                (
                    incident["minute"] - candidate["minute"],
                    math.dist(incident["profile"], candidate["profile"]),
                )
            ]
            if age
            >= timedelta(
                hours=24 if candidate["hostname"] == incident["hostname"] else 1
            )
        )
        for position, (*_, host, minute, distance) in enumerate(
            ranked[:3] or [[None] * 3], 1
        ):
            match = {
                "match_hostname": host,
                "match_minute": minute,
                "distance": distance,
            }
            yield {**incident, "position": position, **match}


def test_search_matches_brute_force_with_clusters_duplicates_and_near_ties(spark):
    rng = np.random.default_rng(0)
    profiles = 6 * rng.normal(size=(7, 28))[rng.integers(7, size=360)] + rng.normal(
        size=(360, 28)
    )
    profiles[::3] = profiles[0]
    profiles[1:60:3] = profiles[1] + 1e-9 * rng.normal(size=(20, 28))
    records = make_incidents(profiles)
    incidents_df = make_df(spark, records, INCIDENT_SCHEMA)
    expected_df = make_df(spark, brute_force_matches(records), MATCH_SCHEMA)
    assert_same_rows(incidents.similar_incidents(incidents_df), expected_df)
    with small_limits(spark, task_rows=50):
        assert_same_rows(
            incidents.similar_incidents(incidents_df, ring_rows=16), expected_df
        )


def test_search_prunes_most_rings_for_separated_clusters_and_duplicates(spark):
    rng = np.random.default_rng(1)
    profiles = 50 * rng.normal(size=(10, 28))[rng.integers(10, size=6000)]
    profiles += rng.normal(size=profiles.shape)
    profiles[::3] = 0
    with mock.patch.object(
        incidents, "_nearest", wraps=incidents._nearest
    ) as nearest_spy:
        incidents.similar_incidents(
            make_df(spark, make_incidents(profiles), INCIDENT_SCHEMA), ring_rows=100
        )
    probes_df, members_df, *_ = nearest_spy.call_args.args
    assert (
        probes_df.count()
        < 0.15 * 6000 * members_df.select("cell", "ring").distinct().count()
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(incidents.similar_incidents(make_df(spark, [], INCIDENT_SCHEMA))) == []
