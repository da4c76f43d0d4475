"""Builders for small test datasets. All hosts and values are synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.functions import isolation
from fleetlens.functions.scores import LABEL_COLUMN_BY_SET, SCORE_COLUMN_BY_SET
from fleetlens.registry import FEATURE_SETS, FEATURES_BY_SET, METRICSETS, PATHS_BY_SET
from fleetlens.sources import schemas

_ids = itertools.count()


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 12 March 2025."""
    iso_timestamp = text if "-" in text else f"2025-03-12 {text}"
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def naive_timestamp(text: str) -> datetime:
    """Like `at`, but timezone-naive to match the timestamps returned by `support.rows`."""
    return at(text).replace(tzinfo=None)


def _to_datetime(value: str | datetime | None) -> datetime | None:
    return at(value) if isinstance(value, str) else value


def make_document(
    host: str | None,
    metricset: str | None,
    ts: str | datetime,
    values: float | Sequence[float | None] = 1,
    doc_id: str | None = None,
    received: str | datetime | None = None,
    env: str | None = "PROD",
) -> dict:
    """Build a document. `values` is the metricset's feature values in order, or one value for all."""
    features = FEATURES_BY_SET.get(metricset, ())
    root: dict = {}
    for feature, value in zip(
        features, values if isinstance(values, Sequence) else [values] * len(features)
    ):
        *levels, leaf = feature.path.split(".")
        node = root
        for level in levels:
            node = node.setdefault(level, {})
        python_type = int if feature.sql_type == "bigint" else float
        node[leaf] = None if value is None else python_type(value)
    return {
        "doc_id": doc_id or f"d{next(_ids):07d}",
        "index_day": _to_datetime(ts).date(),
        "ts": _to_datetime(ts),
        "received_at": _to_datetime(received or ts),
        "hostname": host,
        "metricset": metricset,
        "aim_of_use": env,
        "system": root.get("system"),
    }


def report(host: str, ts: str | datetime, value: float = 1, **kwargs) -> list[dict]:
    """Build the documents a host sends at one timestamp: the five metricsets and a heartbeat."""
    return [
        make_document(host, name, ts, value, **kwargs)
        for name in (*METRICSETS, "uptime")
    ]


# A tree fitted on four rows. First-feature values 9, 0 and 5 give path lengths 1, 2 and 3.
TREE = {
    "feature": [0, 0, -1, -1, -1],
    "threshold": [5.0, 1.5, 0.0, 0.0, 0.0],
    "left_child": [1, 2, -1, -1, -1],
    "right_child": [4, 3, -1, -1, -1],
    "n_rows": [4, 3, 1, 2, 1],
}
RAW_SCORE = {9: -0.687744, 0: -0.472991, 5: -0.325297}


def make_model(
    host: str, feature_set: str, trained: str = "2025-03-09", **overrides
) -> dict:
    """Build a model with identity scaling that alerts when its first feature is above 5."""
    feature_names = list(overrides.pop("feature_names", PATHS_BY_SET[feature_set]))
    return {
        "hostname": host,
        "feature_set": feature_set,
        "trained_at": at(trained),
        "feature_names": feature_names,
        "means": [0.0] * len(feature_names),
        "scales": [1.0] * len(feature_names),
        "sample_size": 4,
        "contamination": 0.005,
        "score_offset": -0.5,
        "trees": [TREE],
        **overrides,
    }


def make_host_models(host: str, **overrides) -> list[dict]:
    return [make_model(host, name, **overrides) for name in FEATURE_SETS]


def make_score_document(
    host: str, ts: str, run_day: str | None = None, **scores: float
) -> dict:
    """Build a score document. Unspecified feature sets default to a score of 0.1."""
    row = {"hostname": host, "ts": at(ts), "run_day": at(run_day or ts).date()}
    for name in FEATURE_SETS:
        score = float(scores.get(name, 0.1))
        row |= {
            SCORE_COLUMN_BY_SET[name]: score,
            LABEL_COLUMN_BY_SET[name]: -1 if score < 0 else 1,
        }
    return row


def make_alert(
    host: str, ts: str | datetime | None, feature: str = "cpu", score: float = -0.2
) -> dict:
    return {
        "hostname": host,
        "feature": feature,
        "status": -1,
        "score": score,
        "datetime": _to_datetime(ts),
    }


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.DOCUMENTS)


def models(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.MODELS)


def make_scores_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.SCORE_DOCUMENTS)


def alerts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.ALERTS)


def feed(
    spark: SparkSession,
    payloads: Iterable[str | None],
    first_id: int = 0,
    received: str = "00:04",
) -> DataFrame:
    lines = [
        {"line_id": line_id, "received_at": at(received), "payload": payload}
        for line_id, payload in enumerate(payloads, first_id)
    ]
    return make_df(spark, lines, schemas.FEED)


def fit_forest_with_samples(
    points: np.ndarray, n_trees: int, seed: int = 0, max_samples: int = 256
):
    """Fit an isolation forest and return it with the row indices sampled for each tree."""
    rng = np.random.default_rng(seed)
    sample_indices = isolation.sample_row_indices(
        len(points), n_trees, min(max_samples, len(points)), rng
    )
    return isolation.fit_forest(points, sample_indices, rng), sample_indices
