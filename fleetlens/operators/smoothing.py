"""Exponential smoothing, built on `apply_per_series`."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.functions.arrow import to_matrix
from fleetlens.operators.series import (
    StateAggregator,
    Columns,
    Series,
    apply_per_series,
)


def smooth_series(series: Series, alpha: float = 0.1) -> DataFrame:
    """Add `smoothed`, the exponentially weighted moving average of a series of complete samples.

    Each result is `alpha * sample + (1 - alpha) * previous`. A chunk maps the incoming level to
    `decay * level + offset`. Its state holds `decay`, `offset`, and the final level it would reach
    as the first chunk of the series.
    """

    def summarize(samples: pa.Table) -> np.ndarray:
        values = _feature_matrix(samples)
        decay = (1 - alpha) ** len(values)
        offset = alpha * (1 - alpha) ** np.arange(len(values))[::-1] @ values
        return np.concatenate(
            [np.full_like(offset, decay), offset, decay * values[0] + offset]
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        decay, offset, _ = right.reshape(3, -1)
        return (
            decay * left.reshape(3, -1) + [np.zeros_like(offset), offset, offset]
        ).ravel()

    def smooth(
        samples: pa.Table, prefix_state: np.ndarray | None, _: np.ndarray
    ) -> Columns:
        level = [] if prefix_state is None else prefix_state.reshape(3, -1)[2:]
        values = pd.DataFrame(np.vstack([*level, _feature_matrix(samples)]))
        return {
            "smoothed": values.ewm(alpha=alpha, adjust=False)
            .mean()
            .to_numpy()[len(level) :]
        }

    return apply_per_series(
        series, smooth, "smoothed array<double>", StateAggregator(summarize, merge)
    )


def _feature_matrix(samples: pa.Table) -> np.ndarray:
    readings = to_matrix(samples["readings"])
    return readings[:, np.isfinite(readings[0])]
