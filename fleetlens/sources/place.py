"""External storage settings for Spark readers and writers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options that let text formats round-trip every value. By default, Spark truncates timestamps to
# milliseconds and, for CSV, trims whitespace and reads empty strings as null.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
LOSSLESS_CSV_OPTIONS = {
    **LOSSLESS_JSON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
}


@dataclass(frozen=True)
class Place:
    """The path, format and read/write options of a Spark data source.

    `path` is None for connectors such as `jdbc`, where the options identify the table.
    """

    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, storage: str | Place) -> Place:
        """Coerce to a `Place`, treating a plain path as a Parquet directory."""
        return cls(storage) if isinstance(storage, str) else storage

    def tuned(self, parquet_options: Mapping[str, str]) -> Place:
        """Return a copy with defaults added if the format is Parquet. Existing options take precedence."""
        defaults = parquet_options if self.format == "parquet" else {}
        return replace(self, options={**defaults, **self.options})

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the data source using the given DDL schema."""
        struct_type = StructType.fromDDL(schema)
        reader = spark.read.options(**self.options)
        if self.path is None:
            return reader.format(self.format).load().to(struct_type)
        return reader.load(self.path, self.format, struct_type).select(
            *struct_type.names
        )

    def write(self, rows: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        rows.write.options(**self.options).save(self.path, self.format)

    def append(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to the table, creating it if needed."""
        rows.write.options(**self.options).save(
            self.path, self.format, "append", partition_by
        )
