"""Structural summaries of saved forests, computed map-side to avoid shuffling tree nodes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.functions import isolation
from fleetlens.functions.arrow import with_columns
from fleetlens.operators.scoring import current_models
from fleetlens.operators.series import SERIES_KEYS, extend_schema
from fleetlens.scale.scratch import stage
from fleetlens.session import settings

Columns = Mapping[str, np.ndarray | pa.Array]
Summarizer = Callable[[dict, isolation.Forest], Columns]

# With the default batch size, each task would hold several hundred megabytes of forests in memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_TREE_SCHEMA = (
    "tree int, n_rows int, depth_limit int, leaf_rows int, depth int, n_nodes int, n_leaves int, "
    "root_feature string, root_threshold double"
)
_FEATURE_USAGE_SCHEMA = (
    "feature string, n_splits bigint, n_root_splits bigint, mean_depth double, "
    "lowest_cut double, highest_cut double"
)


def describe_trees(models: DataFrame) -> DataFrame:
    """Return one row per tree in the given models, with its size, depth and root split."""
    return _summarize(models, _compute_tree_stats, _TREE_SCHEMA)


def forest_feature_usage(models: DataFrame) -> DataFrame:
    """Return split counts, mean split depth and threshold range per feature of each latest forest.

    Thresholds are in the feature's original units. A feature with no splits cannot affect scores.
    """
    return _summarize(current_models(models), _count_splits, _FEATURE_USAGE_SCHEMA)


def _summarize(
    models: DataFrame, summarizer: Summarizer, summary_schema: str
) -> DataFrame:
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch).select(SERIES_KEYS)
            for i, model in enumerate(batch.drop_columns("trees").to_pylist()):
                columns = summarizer(
                    model, isolation.from_arrow(batch["trees"][i].values)
                )
                key_indices = np.full(len(next(iter(columns.values()))), i)
                yield from with_columns(keys.take(key_indices), columns).to_batches()

    projected_models = models.select(
        *SERIES_KEYS, "feature_names", "means", "scales", "sample_size", "trees"
    )
    with settings(models.sparkSession, _SMALL_BATCH_CONF):
        return stage(
            projected_models.mapInArrow(
                summarize_batches, extend_schema(models, SERIES_KEYS, summary_schema)
            )
        )


def _compute_tree_stats(model: dict, forest: isolation.Forest) -> Columns:
    roots = forest.starts[:-1]
    is_leaf = forest.feature == isolation.LEAF
    tree_stats = {
        "tree": np.arange(len(roots)),
        "n_rows": forest.n_rows[roots],
        "depth_limit": np.full(len(roots), isolation.depth_limit(model["sample_size"])),
        "leaf_rows": np.add.reduceat(forest.n_rows * is_leaf, roots),
        "depth": np.maximum.reduceat(isolation.node_depths(forest), roots),
        "n_nodes": np.diff(forest.starts),
        "n_leaves": np.add.reduceat(is_leaf, roots, dtype=int),
    }
    root_feature_indices = pa.array(forest.feature[roots], mask=is_leaf[roots])
    return {
        **{name: values.astype(np.int32) for name, values in tree_stats.items()},
        "root_feature": pa.array(model["feature_names"]).take(root_feature_indices),
        "root_threshold": pa.array(forest.threshold[roots], mask=is_leaf[roots]),
    }


def _count_splits(model: dict, forest: isolation.Forest) -> Columns:
    is_split = forest.feature != isolation.LEAF
    n_features = len(model["feature_names"])
    split_features = forest.feature[is_split]
    split_depths = isolation.node_depths(forest)[is_split]
    n_splits = np.bincount(split_features, minlength=n_features)
    min_thresholds, max_thresholds = isolation.group_ranges(
        forest.threshold[is_split], split_features, n_features
    )
    split_stats = {
        "mean_depth": np.bincount(split_features, split_depths, n_features)
        / np.maximum(n_splits, 1),
        "lowest_cut": min_thresholds * model["scales"] + model["means"],
        "highest_cut": max_thresholds * model["scales"] + model["means"],
    }
    return {
        "feature": pa.array(model["feature_names"]),
        "n_splits": n_splits,
        "n_root_splits": np.bincount(
            split_features[split_depths == 0], minlength=n_features
        ),
        **{
            name: pa.array(values, mask=n_splits == 0)
            for name, values in split_stats.items()
        },
    }
