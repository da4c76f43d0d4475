"""Time series operations. One DataFrame holds all series, keyed by host and feature set."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from fleetlens.functions.arrow import with_columns
from fleetlens.policy import FETCH_ROWS, ForestParams
from fleetlens.scale.hot_keys import HotKeys, find_hot_keys
from fleetlens.scale.limits import repartition_across_cores, task_rows
from fleetlens.scale.ordering import with_positions_by_range, with_positions
from fleetlens.scale.prefix_scan import MergeFunction, to_state_array, prefix_scan
from fleetlens.scale.scratch import stage

SERIES_KEYS = ("hostname", "feature_set")
TIME_ORDER = ("ts", "sample_id")

Columns = Mapping[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class Series:
    """Samples, their grouping keys, and the hot keys whose series are too long for one task.

    Each sample has a `sample_id` that is unique in its series, a timestamp `ts`, and `readings`.
    """

    samples: DataFrame
    hot: HotKeys | None
    keys: tuple[str, ...] = SERIES_KEYS

    @classmethod
    def of(cls, samples: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> Series:
        """Build a `Series` from any samples. Costs one counting pass to detect hot keys."""
        return cls(samples, find_hot_keys(samples, keys), tuple(keys))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply `func` to the samples. It must not lengthen any series that is not already hot."""
        return replace(self, samples=func(self.samples))


def extend_schema(
    df: DataFrame, columns: Sequence[str], added_schema: str
) -> StructType:
    """Return the schema of `columns`, followed by the fields in the DDL string `added_schema`."""
    schema = df.schema
    return StructType(
        [*(schema[name] for name in columns), *StructType.fromDDL(added_schema)]
    )


def order_series(series: Series) -> DataFrame:
    """Add each sample's row number in time order (`position`) and its series length (`n_rows`)."""
    return with_positions(series.samples, series.keys, TIME_ORDER, series.hot)


def cap_series(series: Series, max_rows: int = FETCH_ROWS) -> DataFrame:
    """Keep the oldest `max_rows` samples of each series, matching a search with a fetch limit."""
    return order_series(series).filter(col("position") <= max_rows)


def sampling_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the sample id and the seed."""
    return xxhash64(lit(seed), "sample_id")


def is_sampling_candidate(sample_size: int, count_col: str) -> Column:
    """Return whether the sampling key in `lot` may be among its series' `sample_size` smallest.

    `count_col` holds the series length. Whatever that length, this pre-shuffle filter keeps about
    `sample_size` rows plus ten standard deviations. The chance of keeping too few is below 1e-21.
    """
    expected_rows = sample_size + 10 * math.sqrt(sample_size) + 100
    return col("lot") / 2.0**64 + 0.5 <= expected_rows / col(count_col)


def subsample_series(
    series: Series, params: ForestParams = ForestParams()
) -> DataFrame:
    """Sample up to `max_samples` of each series' `n_samples` rows, numbered from 1 in `draw`."""
    keyed_samples = series.samples.withColumn("lot", sampling_key(params.seed))
    candidates = keyed_samples.filter(
        is_sampling_candidate(params.max_samples, "n_samples")
    )
    rank = row_number().over(
        Window.partitionBy(*series.keys).orderBy("lot", "sample_id")
    )
    ranked = candidates.withColumn("draw", rank).drop("lot")
    return ranked.filter(col("draw") <= params.max_samples)


@dataclass(frozen=True)
class StateAggregator:
    """Computes the small state vector that a per-series function needs from other chunks.

    `summarize` returns the state of a chunk of samples. `merge` combines the states of two
    consecutive chunks. It must be associative, but need not be commutative. Totals, means, fits,
    last known values and linear recurrences can all be expressed this way.
    """

    summarize: Callable[[pa.Table], Sequence[float]]
    merge: MergeFunction


def apply_per_series(
    series: Series,
    func: Callable[[pa.Table, np.ndarray | None, np.ndarray], Columns],
    added_schema: str,
    aggregator: StateAggregator,
    keep: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Apply `func` to every series in time order and append the columns it returns.

    `func` receives an Arrow table of consecutive samples with their `position`, the state of all
    preceding samples (None if there are none), and the state of the whole series. It returns one
    array for each column declared in `added_schema`.

    A regular series is processed as one chunk. A hot series is split into chunks, which are
    summarized in parallel, get both states from a prefix scan, and are then processed in parallel.
    """
    passthrough_cols = [*series.keys, *keep, "position"]
    group_keys = [*series.keys, "stretch"]

    def apply_to_series(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by("position")
        total_state = np.array(aggregator.summarize(samples), float)
        return with_columns(
            samples.select(passthrough_cols), func(samples, None, total_state)
        )

    def summarize_chunk(samples: pa.Table) -> pa.Table:
        state = np.array([aggregator.summarize(samples.sort_by("position"))], float)
        return with_columns(samples.select(group_keys).slice(0, 1), {"state": state})

    def apply_to_chunk(samples: pa.Table, scan_result: pa.Table) -> pa.Table:
        samples = samples.sort_by("position")
        states = to_state_array(scan_result["before"][0]), to_state_array(
            scan_result["whole"][0]
        )
        return with_columns(samples.select(passthrough_cols), func(samples, *states))

    regular_samples = series.samples
    hot_samples = None
    if series.hot:
        regular_samples, hot_samples = series.hot.stage_apart(
            series.samples, "sample_id"
        )
    ordered = order_series(Series(regular_samples, None, series.keys))
    schema = extend_schema(ordered, passthrough_cols, added_schema)
    results = ordered.groupBy(*series.keys).applyInArrow(apply_to_series, schema)
    if hot_samples is None:
        return results

    chunk_id = expr(f"(position - 1) div {task_rows(hot_samples.sparkSession)}")
    ordered = stage(
        with_positions_by_range(hot_samples, series.keys, TIME_ORDER).withColumn(
            "stretch", chunk_id
        )
    )
    chunks = _group_by_chunk(ordered, series)
    states = chunks.applyInArrow(
        summarize_chunk, extend_schema(ordered, group_keys, "state array<double>")
    )
    scan_results = _group_by_chunk(
        prefix_scan(states, series.keys, "stretch", aggregator.merge), series
    )
    return results.union(
        chunks.cogroup(scan_results).applyInArrow(apply_to_chunk, schema)
    )


def apply_with_lookback(
    series: Series,
    func: Callable[[pa.Table], Columns],
    added_schema: str,
    lookback: int,
    keep: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Like `apply_per_series`, for a stateless function that reads `lookback` preceding samples.

    A long series is processed as parallel chunks, each prefixed with the preceding `lookback`
    samples. Results for these overlapping rows are discarded.
    """
    chunk_size = max(task_rows(series.samples.sparkSession), lookback)
    first_chunk = f"(position - 1) div {chunk_size}"
    last_chunk = f"(least(position + {lookback}, n_rows) - 1) div {chunk_size}"
    chunked = order_series(series).withColumn(
        "stretch", expr(f"explode(sequence({first_chunk}, {last_chunk}))")
    )
    passthrough_cols = [*series.keys, *keep, "position"]

    def apply_to_chunk(key: tuple[pa.Scalar, ...], samples: pa.Table) -> pa.Table:
        samples = samples.sort_by("position")
        n_overlap = key[-1].as_py() * chunk_size + 1 - samples["position"][0].as_py()
        return with_columns(samples.select(passthrough_cols), func(samples)).slice(
            n_overlap
        )

    return _group_by_chunk(chunked, series).applyInArrow(
        apply_to_chunk, extend_schema(chunked, passthrough_cols, added_schema)
    )


def _group_by_chunk(df: DataFrame, series: Series) -> GroupedData:
    group_keys = [*series.keys, "stretch"]
    return (repartition_across_cores(df, *group_keys) if series.hot else df).groupBy(
        *group_keys
    )
