"""Metric document sources: external files and the daily indices maintained by ingestion."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.operators.feed import keep_latest_documents, parse_feed
from fleetlens.scale.joins import measure_keys, filter_by_keys
from fleetlens.scale.scratch import stage
from fleetlens.sources import schemas
from fleetlens.sources.editions import TableVersions
from fleetlens.sources.place import Place
from fleetlens.sources.table import Table

# IDs are random, so only a Bloom filter can prune row groups. Each filter is sized to its row group,
# with a false positive rate at which looking up 10,000 absent IDs reads only 1% of the row groups.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#doc_id": "true",
    "parquet.bloom.filter.fpp#doc_id": "1e-7",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#doc_id": "10",
    "parquet.bloom.filter.max.bytes": str(4 * 2**20),
    "parquet.block.row.count.limit": "500000",
}


class DocumentStore:
    """Document table partitioned by `index_day`, with one row per `doc_id`."""

    def __init__(self, spark: SparkSession, storage: str | Place) -> None:
        storage = Place.of(storage).tuned(_BLOOM_FILTER_OPTIONS)
        self.table = Table(spark, storage, schemas.DOCUMENTS, partition_by="index_day")

    def read(self, day: date | None = None) -> DataFrame:
        """Read all documents, or only the partition for `day` without listing the others."""
        return self.table.read(day and [day.isoformat()])

    def find(self, documents: DataFrame) -> DataFrame:
        """Return the stored documents, from any partition, that match `documents` on `doc_id`."""
        return filter_by_keys(self.read(), measure_keys(documents.select("doc_id")))

    def merge(self, documents: DataFrame) -> DataFrame:
        """Upsert documents and return the IDs of the replaced rows; see `Table.upsert`."""
        return self.table.upsert(documents, ["doc_id"]).replaced


def correction_table(spark: SparkSession, path: str) -> Table:
    """Return the table of incoming records that differ from a stored document, pending merge."""
    return Table(spark, path, f"{schemas.DOCUMENTS}, line_id bigint", "index_day")


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected feed lines and their rejection reasons."""
    return Table(spark, path, schemas.QUARANTINE)


def read_index_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid documents from a search index dump in JSON Lines format.

    A dump has no arrival timestamps, so the file modification time is used as `received_at`.
    """
    lines = spark.read.text(path).selectExpr(
        "xxhash64(value) AS line_id",
        "_metadata.file_modification_time AS received_at",
        "value AS payload",
    )
    return keep_latest_documents(stage(parse_feed(lines)))


def read_documents(
    spark: SparkSession, source: str | Place, day: date | None = None
) -> DataFrame:
    """Read documents for one day or all days from any Spark format or an index 'dump'."""
    source = Place.of(source)
    if source.format == "dump":
        documents = read_index_dump(spark, source.path).drop("line_id")
    else:
        path = source.path and TableVersions(spark, source.path).current()
        documents = replace(source, path=path).read(spark, schemas.DOCUMENTS)
    return documents if day is None else documents.filter(col("index_day") == day)
