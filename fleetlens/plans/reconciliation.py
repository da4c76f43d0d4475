"""Reconcile two alert stores after failed dual writes.

Each store sets its own timestamp, so alerts are matched on host, feature set, score and UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from fleetlens.functions.times import utc_date
from fleetlens.scale.copies import repeat_rows
from fleetlens.scale.hot_keys import hot_keys_from_sizes
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.ordering import running_sum
from fleetlens.scale.scratch import run_concurrently, stage
from fleetlens.scale.side_table import SideTable
from fleetlens.sources.alerts import AlertStore
from fleetlens.sources.editions import following_editions


def _union_stores(main: DataFrame, mirror: DataFrame) -> DataFrame:
    """Union both stores, adding the source `store` and the composite join key `alert`.

    The key is a struct, so null days compare equal when grouping and joining.
    """
    combined = main.withColumn("store", lit("main")).unionByName(
        mirror.withColumn("store", lit("mirror"))
    )
    day = utc_date("datetime").alias("day")
    return combined.withColumn("alert", struct("hostname", "feature", "score", day))


def _find_count_mismatches(combined: DataFrame) -> DataFrame:
    counts = [
        expr(f"count_if(store = '{name}') AS n_{name}") for name in ("main", "mirror")
    ]
    return (
        combined.groupBy("alert")
        .agg(*counts)
        .filter("n_main != n_mirror")
        .withColumn("short_store", expr("if(n_main < n_mirror, 'main', 'mirror')"))
    )


def compare_alert_stores(main: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return alerts whose row counts differ. `short_store` names the store with fewer rows."""
    return _find_count_mismatches(_union_stores(main, mirror)).select(
        "alert.*", "n_main", "n_mirror", "short_store"
    )


def missing_alerts(main: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the rows each `short_store` is missing, taken from the other store's latest rows."""
    combined = _union_stores(main, mirror)
    mismatches = SideTable.measure(
        _find_count_mismatches(combined).selectExpr(
            "alert",
            "short_store",
            "least(n_main, n_mirror) AS n_held",
            "greatest(n_main, n_mirror) AS n_due",
        )
    )
    distinct_rows = combined.groupBy(*combined.columns).count()
    candidates = lookup_join(distinct_rows, mismatches, ["alert"], "datetime").filter(
        "store != short_store"
    )
    sort_keys = ["datetime", *(name for name in main.columns if name != "datetime")]
    hot_keys = hot_keys_from_sizes(mismatches, ["alert"], "n_due")
    running_counts = running_sum(candidates, ["alert"], sort_keys, "count", hot_keys)
    missing_counts = running_counts.withColumn(
        "n_owed", expr("least(count, running - n_held)")
    )
    copies = repeat_rows(
        missing_counts.select("short_store", *main.columns, "n_owed"), "n_owed"
    )
    return copies.select("short_store", *main.columns)


@following_editions
def repair_alert_stores(main: AlertStore, mirror: AlertStore) -> None:
    """Backfill the alerts missing from each store. The repair is append-only and idempotent."""
    missing = stage(missing_alerts(main.read(), mirror.read()))
    run_concurrently(
        main.spark,
        lambda: main.append(missing.filter("short_store = 'main'").drop("short_store")),
        lambda: mirror.append(
            missing.filter("short_store = 'mirror'").drop("short_store")
        ),
    )
