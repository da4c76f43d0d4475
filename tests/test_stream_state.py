"""Tests for checkpointing a stream's keyed state."""

from __future__ import annotations

import pytest

from fleetlens.session import settings
from fleetlens.streaming.runner import (
    Runner,
    await_termination,
    read_state,
    read_stream,
)
from tests.builders import at, make_df
from tests.support import rows


@pytest.fixture(autouse=True)
def default_file_system(spark):
    """Use LocalFileSystem: Spark cannot upload snapshots via the raw one the other tests use."""
    fs_class = "org.apache.hadoop.fs.LocalFileSystem"
    with settings(
        spark, {"fs.file.impl": fs_class, "fs.file.impl.disable.cache": "true"}
    ):
        yield


def test_drain_mode_writes_snapshot_and_shares_checkpoint_with_long_running_mode(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    checkpoint_dir = f"{tmp_path}/c"
    for version, drain in enumerate([True, False, True], start=1):
        make_df(spark, [{"ts": at("00:00")}], "ts timestamp").write.parquet(
            input_dir, "append"
        )
        stream_df = read_stream(spark, input_dir, "ts timestamp").withWatermark(
            "ts", "1 hour"
        )
        runner = Runner(
            checkpoint_dir, drain, cycle_seconds=0, partitions=1, prompt=False
        )
        query = runner.start_holding(
            stream_df.groupBy("ts").count(), lambda batch_df, _: batch_df.collect()
        )
        if not drain:
            query.processAllAvailable()
            query.stop()
        await_termination(query)
        assert (tmp_path / f"c/state/0/0/{version}.zip").exists() == drain
        assert rows(read_state(spark, checkpoint_dir), "count") == [(version,)]
