"""Directories in Spark's bucketed layout, which can be joined on their keys without a shuffle.

Spark only supports bucketing through its catalog, so a directory is registered as an external table
just long enough to write it or plan a read. It remains a plain directory for other tools.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens.scale.files import Location
from fleetlens.scale.limits import task_count
from fleetlens.sources.place import Place

_BUCKET_MARKER_PREFIX = "_buckets-"


@dataclass(frozen=True)
class BucketSpec:
    """The bucket count and bucketing columns of a directory."""

    count: int
    keys: Sequence[str]

    @classmethod
    def of(cls, directory: Location, keys: Sequence[str]) -> BucketSpec | None:
        """Read a directory's bucket marker, or return None, as for data written by another tool."""
        markers = directory.children(f"{_BUCKET_MARKER_PREFIX}*")
        return (
            cls(int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)), keys)
            if len(markers) == 1
            else None
        )

    def mark(self, directory: Location) -> None:
        """Mark a directory that has no files yet as using this bucket spec for all its files."""
        directory.make_folder(f"{_BUCKET_MARKER_PREFIX}{self.count}")

    def write(
        self, rows: DataFrame, storage: Place, partition_by: str, grouped: bool
    ) -> None:
        """Write bucketed rows to an empty directory.

        Rows already `grouped` by `repartition_across_cores` rarely need another shuffle.
        """
        spark = rows.sparkSession
        if not grouped or task_count(spark) % self.count:
            rows = rows.repartition(self.count, *self.keys)
        writer = rows.write.partitionBy(partition_by).bucketBy(self.count, *self.keys)
        with _temp_table_name(spark) as name:
            writer.saveAsTable(
                name,
                storage.format,
                path=_absolute_uri(spark, storage),
                **storage.options,
            )

    def read(self, spark: SparkSession, storage: Place, schema: str) -> DataFrame:
        """Read a bucketed directory. Partition discovery and pruning work as in a regular read."""
        location = (
            _absolute_uri(spark, storage).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING {storage.format} LOCATION '{location}' "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
            )
            return spark.table(name)


def _absolute_uri(spark: SparkSession, storage: Place) -> str:
    """Return the qualified path, since the catalog resolves relative paths in its warehouse."""
    return Location(spark, storage.path).qualified()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are kept."""
    name = f"fleetlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
