"""Score samples with saved models, and derive score documents and alerts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    struct,
)

from fleetlens.functions import features, isolation
from fleetlens.functions.arrow import flatten_lists, to_matrix, with_columns
from fleetlens.functions.scores import (
    ANOMALY,
    LABEL_COLUMN_BY_SET,
    SCORE_COLUMNS,
    SCORE_COLUMN_BY_SET,
    unpivot_feature_sets,
    label,
)
from fleetlens.functions.times import minute_of, utc_date
from fleetlens.operators.align import (
    HOST_MINUTE_KEYS,
    has_skewed_minute,
    latest_sample_value,
    with_all_set,
)
from fleetlens.operators.samples import (
    filter_usable_samples,
    select_features,
    stage_samples,
)
from fleetlens.operators.series import SERIES_KEYS, TIME_ORDER, Series, extend_schema
from fleetlens.policy import ALERT_THRESHOLD
from fleetlens.registry import ALL, FEATURE_SETS, METRICSETS, PATHS_BY_SET
from fleetlens.scale.hot_keys import HotKeys, hot_keys_from_sizes
from fleetlens.scale.joins import lookup_join, union_by_name
from fleetlens.scale.limits import max_hash_join_bytes, repartition_across_cores
from fleetlens.scale.side_table import SideTable

VERSION_KEYS = (*SERIES_KEYS, "trained_at")
_SCORING_FIELDS = (
    "feature_names",
    "means",
    "scales",
    "sample_size",
    "score_offset",
    "trees",
)
_METADATA_FIELDS = ("feature_set", *_SCORING_FIELDS[:-1])
_RAW_SCORE_SCHEMA = "raw_score double, score_offset double"
_SAMPLE_KEYS = (*SERIES_KEYS, *TIME_ORDER)


class ScoringInputs(NamedTuple):
    """Samples that have every feature their model requires, and the matching models."""

    series: Series
    models: DataFrame


def current_versions(models: DataFrame, *columns: str) -> DataFrame:
    """Return `trained_at` and metadata `columns` of each series' latest model. Reads no trees."""
    latest = F.max(struct("trained_at", *columns)).alias("latest")
    return models.groupBy(*SERIES_KEYS).agg(latest).select(*SERIES_KEYS, "latest.*")


def measure_versions(versions: DataFrame, **metrics: Column) -> SideTable:
    """Build a side table of model versions with the statistics `load_model_versions` needs."""
    return SideTable.measure(
        versions, run_days=collect_set(utc_date("trained_at")), **metrics
    )


def load_model_versions(models: DataFrame, versions: SideTable) -> DataFrame:
    """Return the full model rows for the given versions.

    Reads from a model store are pruned to the matching `run_day` partitions and shuffle no trees.
    """
    if "run_day" in models.columns:
        models = models.filter(col("run_day").isin(versions.facts["run_days"]))
    requested = versions.select(
        "hostname AS host", "feature_set AS of_set", "trained_at AS time"
    )
    # BETWEEN keeps the time out of the equi-join keys. A third key would make Spark shuffle the
    # models, which are bucketed by the other two.
    join_condition = (
        "hostname = host AND feature_set = of_set AND trained_at BETWEEN time AND time"
    )
    return models.join(requested.hinted(), expr(join_condition), "left_semi")


def current_models(models: DataFrame) -> DataFrame:
    """Return the latest model for each host and feature set."""
    return load_model_versions(models, measure_versions(current_versions(models)))


def _versions_in_use(
    samples: DataFrame, models: DataFrame, hosts: DataFrame | None
) -> SideTable:
    """Return the latest model versions for hosts that have samples.

    Each row includes `needed`, the bitmask of required features, and `n_samples`, the length of
    the host's longest series. Takes one shuffle and reads no trees.
    """
    combined = union_by_name(
        samples.select(*SERIES_KEYS, lit(True).alias("is_sample")),
        models.select(*VERSION_KEYS, features.required_features_mask().alias("needed")),
    )
    is_listed = lit(True)
    if hosts is not None:
        combined = union_by_name(
            combined, hosts.select("hostname", lit(True).alias("is_listed"))
        )
        is_listed = bool_or("is_listed")
    filters = {
        name.lower(): f"FILTER (WHERE feature_set = '{name}')" for name in FEATURE_SETS
    }
    count_exprs = ", ".join(f"count(is_sample) {clause}" for clause in filters.values())
    per_host = combined.groupBy("hostname").agg(
        is_listed.alias("is_listed"),
        expr(f"greatest({count_exprs}) AS n_samples"),
        *(
            expr(f"max(trained_at) {clause} AS {n}_trained_at")
            for n, clause in filters.items()
        ),
        *(
            expr(f"max_by(needed, trained_at) {clause} AS {n}_needed")
            for n, clause in filters.items()
        ),
    )
    active_hosts = per_host.filter("is_listed AND n_samples > 0")
    versions = active_hosts.select(
        "hostname", "n_samples", unpivot_feature_sets("trained_at", "needed")
    )
    return measure_versions(versions.dropna(), n_samples=F.max("n_samples"))


def attach_models(
    samples: DataFrame, models: DataFrame, hosts: DataFrame | None = None
) -> ScoringInputs:
    """Match samples to the latest model for their exact host and feature set.

    Drops samples that have no model, lack a required feature, or are not in `hosts` (if given).
    The model's `trained_at` is joined onto the samples, but its trees are not.
    """
    versions = _versions_in_use(samples, models, hosts)
    scorable = filter_usable_samples(samples, versions.select(*VERSION_KEYS, "needed"))
    hot_keys = hot_keys_from_sizes(versions, ["hostname"], "n_samples")
    return ScoringInputs(
        Series(scorable, hot_keys), load_model_versions(models, versions)
    )


def scorable_samples(
    samples: DataFrame, models: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return the samples that can be scored in each of the six feature sets. Reads no trees."""
    versions = _versions_in_use(samples, models, hosts)
    feature_masks = versions.select(*SERIES_KEYS, "needed")
    hot_keys = hot_keys_from_sizes(versions, ["hostname"], "n_samples")
    return filter_usable_samples(
        with_all_set(
            Series(filter_usable_samples(samples, feature_masks), hot_keys)
        ).samples,
        feature_masks,
    )


def _score_readings(
    readings: np.ndarray,
    model: dict[str, Any],
    trees: pa.ListScalar,
    shift: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows that have all the model's features, and those rows' raw scores."""
    paths = PATHS_BY_SET[model["feature_set"]]
    if not set(model["feature_names"]).issubset(paths):
        return np.zeros(len(readings), bool), np.empty(0)
    values = readings[:, [paths.index(name) for name in model["feature_names"]]]
    valid_mask = np.isfinite(values).all(axis=1)
    scaled = (values[valid_mask] - model["means"]) / model["scales"]
    if shift is not None:
        scaled += shift[valid_mask, None]
    forest = isolation.from_arrow(trees.values)
    return valid_mask, isolation.raw_scores(forest, model["sample_size"], scaled)


def _score_group(samples: pa.Table, models: pa.Table, kept: Sequence[str]) -> pa.Table:
    """Score one shard of one series. Either side of the cogroup may be empty."""
    raw_score = np.empty(0)
    offset = 0.0
    valid_mask = np.zeros(len(samples), bool)
    if len(samples) and len(models):
        model = {name: models[name][0].as_py() for name in _METADATA_FIELDS}
        readings = to_matrix(samples["readings"])
        offset = model["score_offset"]
        shift = samples["shift"].to_numpy() if "shift" in kept else None
        valid_mask, raw_score = _score_readings(
            readings, model, models["trees"][0], shift
        )
    scores = {"raw_score": raw_score, "score_offset": np.full(len(raw_score), offset)}
    return with_columns(samples.select(kept).filter(valid_mask), scores)


def _score_nested_samples(
    batch: pa.RecordBatch, keys: Sequence[str], kept: Sequence[str]
) -> pa.Table:
    """Score each model row's nested `samples`. Builds one table per batch, not one per model."""
    samples = batch["samples"].flatten()
    parent_indices = batch["samples"].value_parent_indices()
    readings = samples.field("readings")
    lengths = batch["samples"].value_lengths().to_pylist()
    shifts = samples.field("shift").to_numpy() if "shift" in kept else None
    results, start = [], 0
    for model, trees, n in zip(
        batch.select(_METADATA_FIELDS).to_pylist(), batch["trees"], lengths
    ):
        matrix = flatten_lists(readings.slice(start, n)).reshape(n, -1)
        shift = None if shifts is None else shifts[start : start + n]
        results.append(_score_readings(matrix, model, trees, shift))
        start += n
    valid_mask, raw_score = map(np.concatenate, zip(*results))
    columns = {
        n: batch[n].take(parent_indices) if n in keys else samples.field(n)
        for n in kept
    }
    offset = batch["score_offset"].take(parent_indices.filter(valid_mask))
    scores = {"raw_score": raw_score, "score_offset": offset}
    return with_columns(pa.table(columns).filter(valid_mask), scores)


def _score_versions(
    samples: pa.Table, models: pa.Table, kept: Sequence[str]
) -> pa.Table:
    """Score one series, matching each sample to its model version on `trained_at`."""

    def filter_by_version(table: pa.Table, trained_at: pa.Scalar) -> pa.Table:
        mask = pc.equal(table["trained_at"], trained_at)
        return table if pc.all(mask, skip_nulls=False).as_py() else table.filter(mask)

    scored = [
        _score_group(
            filter_by_version(samples, trained_at),
            filter_by_version(models, trained_at),
            kept,
        )
        for trained_at in models["trained_at"].unique()
    ]
    return pa.concat_tables(scored) if scored else _score_group(samples, models, kept)


def _replicate_per_shift(samples: pa.Table, shifts: Sequence[int]) -> pa.Table:
    """Replicate the samples once per `shift`, or return them unchanged if `shifts` is empty."""
    columns = (pa.array(np.full(len(samples), shift, np.int32)) for shift in shifts)
    copies = [samples.append_column("shift", column) for column in columns]
    return pa.concat_tables(copies).combine_chunks() if copies else samples


def label_samples(raw_scores: DataFrame) -> DataFrame:
    """Add `score` (`raw_score` minus `score_offset`) and its `label`."""
    scores = raw_scores.withColumn("score", expr("raw_score - score_offset"))
    return scores.withColumn("label", label("score"))


def score_samples(
    series: Series,
    models: DataFrame,
    keep: Sequence[str] = TIME_ORDER,
    shifts: Sequence[int] = (),
) -> DataFrame:
    """Score each series with the one model matching its keys, passing through the `keep` columns.

    Samples and models are cogrouped, so a forest is shuffled once per shard of a series rather
    than once per sample, and is never broadcast. Samples that lack a feature are skipped. If
    `keep` includes `shift`, that column is added to each of a sample's scaled values. Pass
    `shifts` instead to score each sample at every shift while shuffling it only once.
    """
    group_keys = list(series.keys)
    kept = [*series.keys, *keep]
    samples, models = series.samples, models.select(*group_keys, *_SCORING_FIELDS)
    if series.hot:
        samples, models = series.hot.scatter(
            samples, "sample_id"
        ), series.hot.replicate(models)
        group_keys.append("shard")
    repartitioned = (
        repartition_across_cores(df, *group_keys) for df in (samples, models)
    )
    return _score_cogrouped(*repartitioned, group_keys, kept, shifts)


def _score_cogrouped(
    samples: DataFrame,
    models: DataFrame,
    group_keys: Sequence[str],
    kept: Sequence[str],
    shifts: Sequence[int] = (),
) -> DataFrame:
    samples = samples.select(*dict.fromkeys([*group_keys, *kept, "readings"]))
    cogrouped = samples.groupBy(*group_keys).cogroup(models.groupBy(*group_keys))
    score_func = (
        _score_versions
        if "trained_at" in {*models.columns} - {*group_keys}
        else _score_group
    )
    schema = extend_schema(
        samples,
        kept,
        f"shift int, {_RAW_SCORE_SCHEMA}" if shifts else _RAW_SCORE_SCHEMA,
    )
    passthrough_cols = [*kept, "shift"] if shifts else kept

    def score_group(group_samples: pa.Table, group_models: pa.Table) -> pa.Table:
        return score_func(
            _replicate_per_shift(group_samples, shifts), group_models, passthrough_cols
        )

    return label_samples(cogrouped.applyInArrow(score_group, schema))


def score_small_batch(
    series: Series,
    models: DataFrame,
    source: SideTable,
    keep: Sequence[str] = TIME_ORDER,
    n_buckets: int = 0,
) -> DataFrame:
    """Like `score_samples`, for a few minutes of samples that are much smaller than the forests.

    Samples are sent to the tasks that read the models, so only the forests of hot series are
    shuffled. The samples are broadcast if their `source` is small; including the ALL samples, they
    are at most twice its size. Otherwise they are shuffled to match the model store's `n_buckets`.
    If each bucket's samples fit in memory, a shuffle hash join also avoids sorting the forests.
    """
    if hot_keys := series.hot:
        regular_samples, hot_samples = hot_keys.stage_apart(series.samples, "sample_id")
        hot_series = SideTable.measure(hot_samples.select(*SERIES_KEYS).distinct())
        hot_models = hot_keys.narrow(models).join(
            hot_series.hinted(), list(SERIES_KEYS), "left_semi"
        )
        regular_series = Series(regular_samples, None, series.keys)
        regular_scores = score_small_batch(
            regular_series, models, source, keep, n_buckets
        )
        return regular_scores.union(
            score_samples(Series(hot_samples, hot_keys, series.keys), hot_models, keep)
        )
    keys = list(series.keys)
    kept = [*series.keys, *keep]
    models = models.select(*keys, *_SCORING_FIELDS)
    memory_budget = n_buckets * max_hash_join_bytes(models.sparkSession)
    # All versions of a series share a bucket. Grouping or joining by version would shuffle trees.
    join_keys = [key for key in keys if key != "trained_at"]
    if not source.is_small and 2 * source.facts.get("n_bytes", np.inf) > memory_budget:
        return _score_cogrouped(series.samples, models, join_keys, kept)
    sample = struct(*dict.fromkeys([*keep, "readings"])).alias("sample")
    samples = series.samples.select(*keys, sample)
    if not source.is_small:
        # Each task reads only a few samples per series, so map-side aggregation would not help.
        samples = samples.repartition(n_buckets, *join_keys)
    nested_samples = samples.groupBy(*keys).agg(collect_list("sample").alias("samples"))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_nested_samples(batch, keys, kept).to_batches()

    nested_samples = nested_samples.withColumnRenamed("trained_at", "meant")
    joined = models.join(
        nested_samples.hint("broadcast" if source.is_small else "shuffle_hash"),
        join_keys,
    )
    if join_keys != keys:
        joined = joined.filter("trained_at BETWEEN meant AND meant")
    return label_samples(
        joined.mapInArrow(
            score_batches, extend_schema(series.samples, kept, _RAW_SCORE_SCHEMA)
        )
    )


def _concat_member_ids(ids: pa.Array, member_indices: Sequence[np.ndarray]) -> pa.Array:
    """Concatenate each minute's member ids into an ALL sample id, matching `concat_ws`."""
    separator, empty = (pa.scalar(text, ids.type) for text in ("|", ""))
    parts = (
        pc.binary_join_element_wise(empty, ids.take(indices), separator)
        for indices in member_indices
    )
    joined = pc.binary_join_element_wise(*parts, empty, null_handling="replace")
    return pc.binary_replace_slice(joined, 0, 1, "")


def _score_host(samples: pa.Table, models: pa.Table) -> pa.Table:
    """Score whole minutes of one host in all six feature sets. Either input may be empty."""
    sort_keys = [(name, "ascending") for name in TIME_ORDER]
    samples = samples.sort_by(sort_keys, null_placement="at_start").combine_chunks()
    minutes = samples["minute"].to_numpy().view(np.int64)
    model_rows = zip(models.select(_METADATA_FIELDS).to_pylist(), models["trees"])
    model_by_set = {model["feature_set"]: (model, trees) for model, trees in model_rows}
    set_ids = pc.index_in(samples["feature_set"], pa.array(METRICSETS)).to_numpy()
    keys, raw_score, offset = samples.select(_SAMPLE_KEYS), *np.zeros((2, len(samples)))
    is_scored, is_latest = np.zeros((2, len(samples)), bool)

    latest = []
    for set_id, name in enumerate(METRICSETS):
        if name not in model_by_set or not len(
            indices := np.flatnonzero(set_ids == set_id)
        ):
            continue
        readings = to_matrix(samples["readings"].take(indices))
        valid_mask, raw_scores = _score_readings(readings, *model_by_set[name], None)
        if not len(indices := indices[valid_mask]):
            continue
        latest_mask = np.append(minutes[indices[1:]] != minutes[indices[:-1]], True)
        is_scored[indices], is_latest[indices], raw_score[indices] = (
            True,
            latest_mask,
            raw_scores,
        )
        offset[indices] = model_by_set[name][0]["score_offset"]
        latest.append((indices[latest_mask], readings[valid_mask][latest_mask]))
    scores = {"raw_score": raw_score, "score_offset": offset, "is_latest": is_latest}
    scored = with_columns(keys, scores).filter(is_scored)
    if len(latest) < len(METRICSETS) or ALL not in model_by_set:
        return scored

    distinct_minutes, n_sets = np.unique(minutes[is_latest], return_counts=True)
    complete_minutes = distinct_minutes[n_sets == len(METRICSETS)]
    positions = [
        minutes[indices].searchsorted(complete_minutes) for indices, _ in latest
    ]
    readings = np.hstack([matrix[pos] for (_, matrix), pos in zip(latest, positions)])
    valid_mask, raw_scores = _score_readings(readings, *model_by_set[ALL], None)
    member_indices = [
        indices[pos[valid_mask]] for (indices, _), pos in zip(latest, positions)
    ]
    all_set_columns = {
        "feature_set": pa.repeat(
            pa.scalar(ALL, keys["feature_set"].type), len(raw_scores)
        ),
        "ts": samples["minute"].take(member_indices[0]),
        "sample_id": _concat_member_ids(keys["sample_id"].chunk(0), member_indices),
        "raw_score": raw_scores,
        "score_offset": np.full(
            len(raw_scores), model_by_set[ALL][0]["score_offset"], float
        ),
        "is_latest": np.ones(len(raw_scores), bool),
    }
    aligned = with_columns(
        keys.select(["hostname"]).take(member_indices[0]), all_set_columns
    )
    return pa.concat_tables([scored, aligned.cast(scored.schema)]).combine_chunks()


def _score_by_host(
    samples: DataFrame, models: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Align and score in one shuffle by cogrouping each host's samples with its six models.

    Hot hosts are sharded by minute, so a minute is never split across shards.
    """
    group_keys, models = ["hostname"], models.select(*SERIES_KEYS, *_SCORING_FIELDS)
    samples = samples.select(*_SAMPLE_KEYS, minute_of("ts").alias("minute"), "readings")
    if hot_keys:
        samples, models = hot_keys.scatter(samples, "minute"), hot_keys.replicate(
            models
        )
        group_keys.append("shard")
    left, right = (
        repartition_across_cores(df, *group_keys).groupBy(*group_keys)
        for df in (samples, models)
    )
    schema = extend_schema(
        samples, _SAMPLE_KEYS, f"{_RAW_SCORE_SCHEMA}, is_latest boolean"
    )
    return label_samples(left.cogroup(right).applyInArrow(_score_host, schema))


def score_all_sets(
    documents: DataFrame,
    models: DataFrame,
    hosts: DataFrame | None = None,
    n_buckets: int = 0,
    mark_latest: bool = False,
) -> DataFrame:
    """Score documents with their latest models in all six feature sets.

    Each minute's latest samples from the five metricsets are also scored together as ALL.
    If the models are stored in `n_buckets` buckets, the samples are moved instead of the models.
    Set `mark_latest` when passing the scores to `combine_scores` unfiltered. If whole minutes are
    scored in one task, `is_latest` then flags the latest score per feature set and minute.
    """
    samples = select_features(documents)
    if n_buckets:
        source = stage_samples(samples)
        series, required_models = attach_models(source.rows, models, hosts)
        return score_small_batch(
            with_all_set(series), required_models, source, n_buckets=n_buckets
        )
    versions = _versions_in_use(samples, models, hosts)
    hot_keys = hot_keys_from_sizes(versions, ["hostname"], "n_samples")
    required_models = load_model_versions(models, versions)
    if has_skewed_minute(Series(samples, hot_keys)):
        scorable = filter_usable_samples(
            samples, versions.select(*SERIES_KEYS, "needed")
        )
        return score_samples(with_all_set(Series(scorable, hot_keys)), required_models)
    model_hosts = versions.narrow(lambda df: df.select("hostname").distinct())
    model_hosts = (
        model_hosts if model_hosts.is_small else SideTable.measure(model_hosts.rows)
    )
    samples = lookup_join(samples, model_hosts, ["hostname"], "sample_id", "left_semi")
    scores = _score_by_host(samples, required_models, hot_keys)
    return scores if mark_latest else scores.drop("is_latest")


def combine_scores(scores: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Pivot to one row per host and minute, with scores and labels for ALL and its five members.

    `extra_aggs` adds named aggregates over the minute's scores. If the input has an `is_latest`
    column, the aggregation needs no sort.
    """

    def latest_score(name: str) -> Column:
        if "is_latest" not in scores.columns:
            return latest_sample_value(name, "score")
        return expr(f"max(if(is_latest AND feature_set = '{name}', score, NULL))")

    score_aggs = (
        latest_score(name).alias(SCORE_COLUMN_BY_SET[name]) for name in FEATURE_SETS
    )
    minute_scores = (
        scores.withColumn("minute", minute_of("ts"))
        .groupBy(*HOST_MINUTE_KEYS)
        .agg(
            *score_aggs,
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .dropna(subset=list(SCORE_COLUMN_BY_SET.values()))
    )
    return select_score_columns(minute_scores, *extra_aggs)


def select_score_columns(minute_scores: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the host, the minute as `ts`, each feature set's score and label, and `extra_cols`."""
    labelled = minute_scores.withColumns(
        {LABEL_COLUMN_BY_SET[n]: label(SCORE_COLUMN_BY_SET[n]) for n in FEATURE_SETS}
    )
    return labelled.select(
        "hostname", col("minute").alias("ts"), *SCORE_COLUMNS, *extra_cols
    )


def to_score_documents(minute_scores: DataFrame, run_day: Column) -> DataFrame:
    """Project combined scores to the score store's schema, adding the scoring run's `run_day`."""
    return minute_scores.select(
        "hostname", "ts", run_day.alias("run_day"), *SCORE_COLUMNS
    )


def detect_alerts(
    scores: DataFrame, raised_at: Column, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one alert for every sample that scores strictly below the threshold."""
    return scores.filter(col("score") < threshold).select(
        "hostname",
        col("feature_set").alias("feature"),
        lit(ANOMALY).alias("status"),
        "score",
        raised_at.alias("datetime"),
        "sample_id",
        col("ts").alias("sample_ts"),
    )
