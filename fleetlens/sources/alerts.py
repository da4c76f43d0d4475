"""Alert stores backed by files or a SQL database. Every alert is written to all stores."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetlens.functions.times import as_utc, timestamp_literal, to_micros, utc_date
from fleetlens.policy import RETENTION_DAYS
from fleetlens.scale.scratch import run_concurrently, stage
from fleetlens.sources import schemas
from fleetlens.sources.batch import Batch
from fleetlens.sources.editions import VersionSupersededError
from fleetlens.sources.place import Place
from fleetlens.sources.table import Table

# Deduplication key: each alert references its sample, so a store can detect alerts it already has.
# Legacy rows have a null `sample_id` and never match.
KEY_COLUMNS = ["hostname", "feature", "sample_id"]


class AlertSink(Protocol):
    """A destination that the scoring job writes alerts to."""

    def deliver(self, batch: Batch, may_repeat: bool) -> None:
        """Write the alerts of a run or cycle, skipping existing ones if `may_repeat` is set."""


class AlertStore(AlertSink, Protocol):
    """A sink that persists alerts with their sample references, for use by the other jobs."""

    spark: SparkSession

    def read(self, samples_since: datetime | None = None) -> DataFrame:
        """Return all alerts, or only those with a sample time at or after `samples_since`."""

    def append(self, alerts_df: DataFrame) -> None:
        """Append alerts without deduplicating them."""

    def delete_before(self, cutoff: datetime) -> None:
        """Delete alerts raised strictly before `cutoff`. Alerts with a null timestamp are kept."""


AlertStores = Mapping[str, AlertStore]


class FileAlertStore:
    """A file-based store partitioned by the `day` of the sample time, or the alert time if null.

    A duplicate alert therefore always maps to the same partition as the original.
    """

    def __init__(self, spark: SparkSession, storage: str | Place) -> None:
        self.spark = spark
        self.table = Table(
            spark,
            storage,
            f"{schemas.ALERTS}, sample_id string, sample_ts timestamp, day date",
            partition_by="day",
            partition_value=utc_date(coalesce("sample_ts", "datetime")),
            optional=("sample_id", "sample_ts"),
        )

    def read(self, samples_since: datetime | None = None) -> DataFrame:
        if samples_since is None:
            return self.table.read().drop("day")
        first_day = as_utc(samples_since).date().isoformat()
        recent_df = self._of_days(
            [day for day in self.table.partitions() if day >= first_day]
        )
        return _filter_by_sample_time(recent_df, samples_since)

    def append(self, alerts_df: DataFrame) -> None:
        self.table.append(alerts_df)

    def deliver(self, batch: Batch, may_repeat: bool) -> None:
        existing_df = self._of_days(batch.days if may_repeat else []).filter(
            batch.spans()
        )
        try:
            self.table.append(
                batch.rows.join(existing_df, KEY_COLUMNS, "left_anti"),
                len(batch.days) <= 2,
            )
        except VersionSupersededError:
            self.deliver(batch, may_repeat=True)

    def delete_before(self, cutoff: datetime) -> None:
        is_expired = col("datetime") < timestamp_literal(cutoff)
        if not self.table.read().filter(is_expired).isEmpty():
            is_retained = ~is_expired | col("datetime").isNull()
            self.table.republish(
                lambda df: df.filter(is_retained), f"keep from {to_micros(cutoff)}"
            )

    def _of_days(self, days: list[str]) -> DataFrame:
        first_day = lit(min(days, default=None)).try_cast("date")
        return self.table.read(days).filter(col("day") >= first_day).drop("day")


class JdbcAlertStore:
    """A store backed by an existing database table with the same columns as a file store.

    `properties` are JDBC connection properties, such as user and password. `n_connections` limits
    the number of tasks that read or write concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "alerts",
        properties: Mapping[str, str] | None = None,
        n_connections: int = 8,
    ) -> None:
        self.spark = spark
        self._url = url
        self._table = table
        self._n_connections = n_connections
        self._properties = dict(properties or {})

    def read(self, samples_since: datetime | None = None) -> DataFrame:
        bounds_query = f"(SELECT MIN(datetime) AS oldest, MAX(datetime) AS newest FROM {self._table}) span"
        bounds = (
            self._load(bounds_query)
            .selectExpr("string(oldest)", "string(newest)")
            .first()
        )
        partition_options = {
            "partitionColumn": "datetime",
            "lowerBound": bounds[0],
            "upperBound": bounds[1],
            "numPartitions": self._n_connections,
        }
        alerts_df = self._load(self._table, **(partition_options if bounds[0] else {}))
        return _filter_by_sample_time(
            alerts_df.toDF(*map(str.lower, alerts_df.columns)), samples_since
        )

    def deliver(self, batch: Batch, may_repeat: bool) -> None:
        existing_df = (
            self.read().filter(batch.spans()) if may_repeat else batch.rows.limit(0)
        )
        self.append(batch.rows.join(existing_df, KEY_COLUMNS, "left_anti"))

    def append(self, alerts_df: DataFrame) -> None:
        # The input may read from the target table, so materialize it before inserting any rows.
        writer = stage(alerts_df).write.option("numPartitions", self._n_connections)
        writer.jdbc(self._url, self._table, "append", self._properties)

    def delete_before(self, cutoff: datetime) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        seconds, micros = divmod(to_micros(cutoff), 1_000_000)
        timestamp = java.sql.Timestamp(seconds * 1_000)
        timestamp.setNanos(micros * 1_000)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            statement = connection.prepareStatement(
                f"DELETE FROM {self._table} WHERE datetime < ?"
            )
            statement.setTimestamp(1, timestamp)
            statement.executeUpdate()
        finally:
            connection.close()

    def _load(self, table: str, **options: str | int) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._properties, **options)
        return reader.load(url=self._url, dbtable=table)


def _filter_by_sample_time(alerts_df: DataFrame, start: datetime | None) -> DataFrame:
    return (
        alerts_df
        if start is None
        else alerts_df.filter(col("sample_ts") >= timestamp_literal(start))
    )


def open_alert_store(spark: SparkSession, storage: str | Place) -> AlertStore:
    """Open a file-based or JDBC alert store.

    A `Place` with format `jdbc` takes the options `url` and `dbtable`, plus any connection
    properties, such as `user` and `password`. A plain JDBC URL uses the `alerts` table.
    """
    if isinstance(storage, str):
        return (JdbcAlertStore if storage.startswith("jdbc:") else FileAlertStore)(
            spark, storage
        )
    if storage.format != "jdbc":
        return FileAlertStore(spark, storage)
    options = dict(storage.options)
    return JdbcAlertStore(
        spark, options.pop("url"), options.pop("dbtable", "alerts"), options
    )


def read_alerts(
    stores: AlertStores, samples_since: datetime | None = None
) -> DataFrame:
    """Union the alerts from all stores, adding each store's name as a `store` column."""
    store_dfs = (
        store.read(samples_since).select(lit(name).alias("store"), "*")
        for name, store in stores.items()
    )
    return reduce(DataFrame.unionByName, store_dfs)


def write_alerts(
    alerts: DataFrame | Batch, sinks: Mapping[str, AlertSink], may_repeat: bool = True
) -> None:
    """Write alerts to each sink, deduplicating against stored alerts in the same sample time range.

    A failing sink does not block the others, and a retry writes only the missing alerts.
    If `may_repeat` is False, keyed stores are not read to check for duplicates.
    """
    batch = alerts if isinstance(alerts, Batch) else Batch.stage(alerts, "sample_ts")
    if batch.days:
        actions = (partial(sink.deliver, batch, may_repeat) for sink in sinks.values())
        run_concurrently(batch.rows.sparkSession, *actions)


def purge_alerts(
    stores: AlertStores, now: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete alerts strictly older than `retention_days` from every store."""
    cutoff = as_utc(now) - timedelta(days=retention_days)
    if targets := list(stores.values()):
        run_concurrently(
            targets[0].spark,
            *(partial(store.delete_before, cutoff) for store in targets),
        )
