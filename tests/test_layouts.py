"""Tests for the file layout of new table versions, including data written by external tools."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from fleetlens.cli import main
from fleetlens.sources import table
from fleetlens.sources.alerts import FileAlertStore, purge_alerts
from fleetlens.sources.place import Place
from fleetlens.sources.stores import Stores
from tests.builders import (
    make_alert,
    alerts,
    at,
    models,
    make_score_document,
    make_scores_df,
    make_host_models,
)
from tests.support import read_table_directly, rows

NOW = at("00:03:30")


def list_part_file_dirs(table_path: str) -> list[str]:
    return sorted(path.parent.name for path in Path(table_path).rglob("part-*"))


@pytest.mark.parametrize(
    "fair_bytes, n_files, shuffles", [(1, 3, [False]), (2**24, 1, [False, True])]
)
def test_rewrite_shuffles_only_to_compact_small_files(
    spark, tmp_path, fair_bytes, n_files, shuffles
):
    store = FileAlertStore(spark, f"{tmp_path}/alerts")
    original_append = Place.append
    observed_shuffles = []
    for time in ("2024-01-01", "2025-03-01", NOW, NOW, NOW):
        store.append(alerts(spark, [make_alert("a", time)]))

    def append_spy(spec, df, *args):
        observed_shuffles.append(
            "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        )
        original_append(spec, df, *args)

    with mock.patch.object(Place, "append", append_spy):
        with mock.patch.object(table, "_FAIR_FILE_BYTES", fair_bytes):
            purge_alerts({"main": store}, NOW)
    assert observed_shuffles == shuffles and store.read().count() == 4
    assert 1 <= list_part_file_dirs(store.table.path).count("day=2025-03-12") <= n_files


def test_adopt_migrates_all_rows_from_external_layouts_and_is_idempotent(
    spark, tmp_path
):
    alerts_df = alerts(
        spark,
        [make_alert("a", "2025-03-01")] * 2
        + [make_alert("b c", NOW), make_alert("a", None)],
    )
    alerts_df.write.parquet(f"{tmp_path}/alerts_main", partitionBy="hostname")
    alerts_df.withColumn("week", lit(9)).write.parquet(
        f"{tmp_path}/alerts_mirror", None, "week"
    )
    early_scores_df = make_scores_df(
        spark, [make_score_document("fast", "00:01", "2025-03-01")]
    )
    early_scores_df.write.parquet(f"{tmp_path}/scores")
    models(spark, make_host_models("a")).write.parquet(f"{tmp_path}/models")
    stores = Stores.under(spark, str(tmp_path))
    stores.alerts["mirror"].append(alerts_df)
    stores.scores.write_scores(
        make_scores_df(spark, [make_score_document("a", "00:01")])
    )

    for _ in range(2):
        main(["adopt", "--root", str(tmp_path)])
    assert {Path(store.path).suffix for store in stores.tables().values()} == {
        ".edition-1"
    }
    for name, expected_df in [
        ("main", alerts_df),
        ("mirror", alerts_df.union(alerts_df)),
    ]:
        assert rows(
            read_table_directly(stores.alerts[name].table), *alerts_df.columns
        ) == rows(expected_df)
    assert rows(stores.scores.read(since=at("00:00")), "hostname") == [
        ("a",),
        ("fast",),
    ]
    assert stores.models.read_models().count() == 6
    assert list(tmp_path.glob("models.edition-1/_buckets-*"))


def test_adopt_fails_on_concurrent_append_without_losing_rows(spark, tmp_path):
    alerts_df = alerts(spark, [make_alert("a", NOW)])
    store = FileAlertStore(spark, f"{tmp_path}/alerts")
    alerts_df.write.parquet(store.table.path)
    with pytest.raises(OSError, match="rows were added"):
        store.table.adopt(lambda _: store.append(alerts_df))
    store.table.adopt()
    assert read_table_directly(store.table).count() == 2
