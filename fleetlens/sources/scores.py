"""The score store and its JSON export for a search index."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_timestamp,
)

from fleetlens.functions.scores import (
    LABEL_COLUMN_BY_SET,
    SCORE_COLUMNS,
    SCORE_COLUMN_BY_SET,
)
from fleetlens.functions.times import (
    as_utc,
    daily_partition,
    timestamp_literal,
    utc_date,
)
from fleetlens.policy import RETENTION_DAYS
from fleetlens.registry import ALL, FEATURE_SETS, METRICSETS
from fleetlens.scale.files import Location
from fleetlens.scale.scratch import shuffle_cleanup
from fleetlens.sources import schemas
from fleetlens.sources.batch import Batch
from fleetlens.sources.editions import VersionSupersededError, following_editions
from fleetlens.sources.place import Place
from fleetlens.sources.table import Table

KEY_COLUMNS = ["hostname", "ts"]

# A Parquet page is the smallest unit a reader can skip. Size each to about one day of one host's data.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.block.row.count.limit": "250000",
}


def _is_after_run_day() -> Column:
    return utc_date("ts") > col("run_day")


def lowest_score_document() -> Column:
    """Aggregate a minute's documents to the one with the lowest ALL score, as a struct.

    Ties are broken by the earliest run day, then by the lowest other scores in metricset order.
    """
    other_scores = map(SCORE_COLUMN_BY_SET.get, METRICSETS)
    return F.min(
        struct(
            SCORE_COLUMN_BY_SET[ALL],
            "run_day",
            *other_scores,
            *LABEL_COLUMN_BY_SET.values(),
        )
    )


class ScoreStore:
    """Score documents partitioned by `run_day`, with each file sorted by host and timestamp.

    A row's run day is normally on or after its event date, so lookups prune earlier partitions. The
    exception is future-dated rows caused by host clock skew, which are tracked in a small sibling
    index table, `ahead`. The index is written first, so it may have extra entries but never misses
    any. It is rebuilt from the store if absent; delete it after another tool appends to the store.
    """

    def __init__(self, spark: SparkSession, storage: str | Place) -> None:
        storage = Place.of(storage).tuned(_SMALL_PAGE_OPTIONS)
        schema = f"{schemas.SCORE_DOCUMENTS}, n_copies bigint"
        self.table = Table(
            spark,
            storage,
            schema,
            "run_day",
            optional=("n_copies",),
            sort_by=KEY_COLUMNS,
        )
        self.ahead = storage.path and Table(
            spark,
            f"{self.table.editions.home}.ahead",
            "hostname string, ts timestamp, run_day date, day date",
            partition_by="day",
            partition_value=utc_date("ts"),
        )

    def read(self, since: datetime | None = None, host: str | None = None) -> DataFrame:
        """Read documents, optionally filtered by start time (inclusive) and host."""
        predicate = lit(True) if host is None else col("hostname") == host
        if since is not None:
            predicate &= col("ts") >= timestamp_literal(since)
        if since is None or self.ahead is None:
            return self.table.read().filter(predicate).drop("n_copies")
        first_day = as_utc(since).date().isoformat()
        days = [day for day in self._days_ahead() if day >= first_day]
        index_entries = self.ahead.read(days).filter(predicate) if days else None
        return (
            self._from_day(first_day, index_entries).filter(predicate).drop("n_copies")
        )

    def around(self, key_batch: Batch) -> DataFrame:
        """Read a superset of the rows matching the (host, minute) keys, scanning the fewest files."""
        if self.ahead is None or not key_batch.days:
            return self.table.read([]).filter(key_batch.spans())
        days = set(key_batch.days).intersection(self._days_ahead())
        index_entries = (
            self.ahead.read(days).join(key_batch.rows, KEY_COLUMNS, "left_semi")
            if days
            else None
        )
        return self._from_day(key_batch.days[0], index_entries).filter(
            key_batch.spans()
        )

    def append(self, documents: DataFrame) -> DataFrame:
        """Append documents without deduplicating, and read back the written files."""
        # Clean up the shuffled samples and forests, which are many times larger than the scores.
        with shuffle_cleanup(self.table.spark):
            batch = self._staged(documents)
        return self._add(batch.rows, batch)

    def fill_gaps(self, documents: DataFrame) -> DataFrame:
        """Like `append`, but for backfilling missing minutes. Retention may run concurrently."""
        batch = self._staged(documents)
        try:
            return self._add(batch.rows, batch)
        except VersionSupersededError:
            self.write_scores(batch.rows)
            backfilled = self.around(batch).join(batch.rows, KEY_COLUMNS, "left_semi")
            return backfilled.select(*self.table.columns).drop("n_copies")

    @following_editions
    def write_scores(self, documents: DataFrame) -> DataFrame:
        """Insert documents with new keys, and return all input rows with an `already_stored` flag."""
        batch = self._staged(documents)
        key_conditions = [
            col(f"stored.{name}") == col(f"new.{name}").outer() for name in KEY_COLUMNS
        ]
        # The file list is fixed here, so the result is the same before and after the write.
        matches = (
            self.around(batch).alias("stored").filter(reduce(and_, key_conditions))
        )
        flagged = batch.rows.alias("new").withColumn("already_stored", matches.exists())
        if self.ahead is None:
            flagged = self._staged(flagged).rows
        self._add(flagged.filter("NOT already_stored"), batch)
        return flagged

    def replace_minutes(
        self, key_batch: Batch, documents: DataFrame, revision: str | None = None
    ) -> None:
        """Replace all rows for the given (host, minute) keys with `documents`.

        Keys with no replacement are deleted. For `revision`, see `Table.upsert`.
        """
        batch = self._staged(documents)
        delete_keys = key_batch.rows.select(KEY_COLUMNS)
        self._point_to(batch.rows, batch)
        self.table.upsert(
            batch.rows,
            KEY_COLUMNS,
            delete_keys,
            lambda: self.around(key_batch),
            revision=revision,
        )

    def purge(self, today: date, retention_days: int = RETENTION_DAYS) -> None:
        """Drop partitions more than `retention_days` before `today`, without reading them."""
        cutoff = (today - timedelta(days=retention_days)).isoformat()
        if expired := [day for day in self.table.partitions() if day < cutoff]:
            operation_id = f"keep from {cutoff}"
            is_retained = col("run_day") >= cutoff
            self.table.republish(lambda df: df, operation_id, without=expired)
            if self.ahead.partitions():
                self.ahead.republish(lambda df: df.filter(is_retained), operation_id)

    def adopt(self) -> None:
        """Migrate score documents stored in a different layout; see `Table.adopt`."""
        self.table.adopt(lambda df: self.ahead.append(df.filter(_is_after_run_day())))

    def compact(self) -> DataFrame:
        """Deduplicate documents by host and minute, and read the store back with `n_copies`.

        Keeps the `lowest_score_document` intact, so compaction never hides an anomaly in the ALL set.
        """
        duplicates = (
            self.table.read()
            .groupBy("ts", "hostname")
            .agg(
                lowest_score_document().alias("kept"),
                expr("sum(coalesce(n_copies, 1)) AS n_copies"),
                count("*").alias("n_rows"),
            )
            .filter("n_rows > 1")
        )
        self.table.upsert(
            duplicates.select(*KEY_COLUMNS, "kept.*", "n_copies"), KEY_COLUMNS
        )
        return self.table.read().fillna({"n_copies": 1})

    def _staged(self, documents: DataFrame) -> Batch:
        is_single_run = expr("min(run_day) = max(run_day)")
        return Batch.stage(
            documents,
            "ts",
            n_ahead=count_if(_is_after_run_day()),
            of_one_run=is_single_run,
        )

    def _add(self, documents: DataFrame, source_batch: Batch) -> DataFrame:
        self._point_to(documents, source_batch)
        files = (
            self.table.append(documents, source_batch.facts["of_one_run"])
            if source_batch.days
            else []
        )
        return self.table.read_files(files).drop("n_copies")

    def _point_to(self, documents: DataFrame, source_batch: Batch) -> None:
        if self.ahead is not None:
            self._days_ahead()
            if source_batch.facts["n_ahead"]:
                self.ahead.append(documents.filter(_is_after_run_day()))

    def _days_ahead(self) -> list[str]:
        """List the event dates of future-dated rows, scanning the store to rebuild a missing index."""
        index_dir = Location(self.table.spark, self.ahead.path)
        if not index_dir.exists():
            if self.table.partitions():
                self.ahead.draft(self.table.read().filter(_is_after_run_day())).move_to(
                    index_dir.path
                )
            index_dir.make_folder()
        return self.ahead.partitions()

    def _from_day(self, first_day: str, index_entries: DataFrame | None) -> DataFrame:
        """Read the partitions from `first_day` onward, plus any referenced by `index_entries`."""
        run_days = [day for day in self.table.partitions() if day >= first_day]
        if index_entries is not None:
            run_days += index_entries.agg(
                collect_set(col("run_day").cast("string"))
            ).first()[0]
        return self.table.read(run_days).filter(
            col("run_day") >= min(run_days, default=first_day)
        )


class ScoreExport:
    """Score documents exported as JSON Lines, partitioned by daily index."""

    def __init__(
        self, spark: SparkSession, path: str, index_prefix: str = "scores-"
    ) -> None:
        score_fields = ", ".join(
            f"{name}_score double, {name}_label int" for name in FEATURE_SETS
        )
        json_options = {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
            "timeZone": "UTC",
        }
        schema = (
            f"hostname string, `@timestamp` {{}}, {score_fields}, index_name string"
        )
        self.table, self._as_written = (
            Table(
                spark,
                Place(path, "json", json_options),
                schema.format(ts_type),
                "index_name",
            )
            for ts_type in ("timestamp", "string")
        )
        self._index_prefix = index_prefix

    def publish(self, documents: DataFrame) -> None:
        """Export documents by run day, overwriting any previous export of the same day."""
        index_name = daily_partition(self._index_prefix, "run_day").alias("index_name")
        records = documents.select(
            "hostname",
            col("ts").alias("@timestamp"),
            *(
                col(SCORE_COLUMN_BY_SET[name]).alias(f"{name}_score")
                for name in FEATURE_SETS
            ),
            *(
                col(LABEL_COLUMN_BY_SET[name]).alias(f"{name}_label")
                for name in FEATURE_SETS
            ),
            index_name,
        )
        self.table.replace_partitions(records)

    def read(self) -> DataFrame:
        """Read the exported records with their index name and both raw and parsed timestamps."""
        exported = self._as_written.read().toDF(
            "hostname", "timestamp_text", *SCORE_COLUMNS, "index_name"
        )
        ts = to_timestamp("timestamp_text").alias("ts")
        return exported.select(
            "index_name", "hostname", "timestamp_text", ts, *SCORE_COLUMNS
        )
