"""Tests for per-minute alignment of skewed hosts, whose series are too large for one task."""

from __future__ import annotations

import pytest

from fleetlens.operators.align import align_metricsets, all_samples
from fleetlens.operators.samples import build_complete_series
from tests.builders import documents, report
from tests.support import rows, small_limits


@pytest.mark.parametrize(
    ("time", "is_crowded"), [("00:0{}", False), ("00:00:0{}", True)]
)
def test_alignment_uses_map_in_arrow_only_when_a_minute_is_skewed(
    spark, capsys, time, is_crowded
):
    documents_df = documents(
        spark, [doc for n in range(6) for doc in report("a", time.format(n), n)]
    )
    with small_limits(spark, task_rows=3, broadcast_bytes=2**20):
        series = build_complete_series(documents_df)
        aligned_df = all_samples(series)
    aligned_df.explain()
    assert series.hot and ("MapInArrow" in capsys.readouterr().out) == is_crowded
    assert rows(aligned_df) == rows(align_metricsets(series.samples)) != []
