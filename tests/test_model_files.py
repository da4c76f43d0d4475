"""Tests for the model store's file format."""

from __future__ import annotations

import pyarrow.parquet as pq

from fleetlens.sources.models import ModelStore
from tests.builders import models, make_host_models
from tests.support import assert_same_rows


def test_models_round_trip_with_zstd_compression(spark, tmp_path):
    models_df = models(spark, make_host_models("a"))
    stored_df = ModelStore(spark, f"{tmp_path}/models").write_models(models_df)
    footers = [pq.read_metadata(path) for path in tmp_path.glob("models/*/part-*")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert_same_rows(stored_df.select(models_df.columns), models_df)
