"""A table stored as plain Spark output files, one directory per partition, readable by any tool.

Files are append-only. To delete or replace rows, a job publishes a new version; see `editions`.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, md5, struct, to_json
from pyspark.sql.types import StructType

from fleetlens.scale.files import Location, TempDirectory, parallel_map
from fleetlens.scale.joins import prune_keys, measure_keys, filter_by_keys
from fleetlens.scale.limits import files_per_step, task_count
from fleetlens.scale.scratch import stage, stage_with_metrics
from fleetlens.sources.buckets import BucketSpec
from fleetlens.sources.editions import TableVersions, PendingVersion, following_editions
from fleetlens.sources.place import LOSSLESS_JSON_OPTIONS, Place

log = logging.getLogger(__name__)

RetentionFilter = Callable[[DataFrame], DataFrame]

_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Files averaging at least this size are not worth a shuffle to compact.
_FAIR_FILE_BYTES = 16 * 2**20


class UpsertResult(NamedTuple):
    """The upserted rows as stored in the table, and the keys that matched existing rows."""

    rows: DataFrame
    replaced: DataFrame


class Table:
    """A table with a declared schema, optionally partitioned by the `partition_by` column.

    If given, `partition_value` is the expression that derives that column. `optional` columns may
    be missing from the input and are then stored as null. Files are sorted by `sort_by` to enable
    data skipping. Rows that are too expensive to shuffle are bucketed by `bucket_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: str | Place,
        schema: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        optional: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.place = Place.of(place)
        self.schema = schema
        self.editions = self.place.path and TableVersions(spark, self.place.path)
        self.columns = {
            column.name: column.dataType for column in StructType.fromDDL(schema)
        }
        self._partition_by = partition_by
        self._partition_value = partition_value
        self._optional = optional
        self._sort_by = sort_by
        self._bucket_by = bucket_by

    @property
    def path(self) -> str:
        """The directory of the current table version."""
        if self.editions is None:
            raise ValueError(
                f"a table behind the {self.place.format} connector has no folders"
            )
        return self.editions.current()

    def partitions(self) -> list[str]:
        """List the partition values as strings. Dates use ISO format and sort chronologically."""
        return [name.partition("=")[2] for name in self._folders_in(self.path)]

    def n_buckets(self) -> int:
        """Return the current version's bucket count, or 0 if it is not bucketed."""
        bucket_spec = self._buckets_of(self.path)
        return bucket_spec.count if bucket_spec else 0

    def folder_name(self, partition: str) -> str:
        """Return the directory name for a partition value."""
        return f"{self._partition_by}={partition}"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only `partitions` without listing the others. A new table is empty."""
        if self.editions is None:
            return self.place.read(self.spark, self.schema)
        root = self.path
        if partitions is not None:
            return self._read_folders(root, map(self.folder_name, partitions))
        if bucket_spec := self._buckets_of(root):
            rows = bucket_spec.read(
                self.spark, replace(self.place, path=root), self.schema
            )
            return rows.select(*self.columns)
        return self.read_files(
            [root] if Location(self.spark, root).exists() else [], root
        )

    def read_files(self, paths: list[str], root: str | None = None) -> DataFrame:
        """Read the given files or directories of the table."""
        if not paths:
            row = lit(None).cast(f"struct<{self.schema}>").alias("row")
            return self.spark.range(0).select(row).select("row.*").limit(0)
        reader = self.spark.read.options(
            basePath=root or self.path, **self.place.options
        )
        return reader.load(paths, self.place.format, self.schema).select(*self.columns)

    def expose(self, view: str) -> None:
        """Create or replace a catalog view over the current version, for use by dashboards."""
        source = f"{self.place.format}.`{self.path}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")

    def append(self, rows: DataFrame, grouped: bool = False) -> list[str]:
        """Append rows and return the paths of the files written.

        Rows are rebalanced first unless already `grouped` by partition or bucket. On return, later
        versions are guaranteed to see them; otherwise this raises `VersionSupersededError`.
        """
        if self.editions is None:
            self.place.append(stage(self._shaped(rows)))
            return []
        with self.draft(rows, grouped) as staging_dir:
            return self._move_in(staging_dir)

    @following_editions
    def add_missing(self, rows: DataFrame, keys: Sequence[str]) -> list[str]:
        """Append only the rows whose keys are not in the table, making the write idempotent."""
        existing_df = filter_by_keys(self.read(), measure_keys(rows.select(*keys)))
        return self.append(rows.join(existing_df, list(keys), "left_anti"))

    @following_editions
    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete_keys: DataFrame | None = None,
        read_candidates: Callable[[], DataFrame] | None = None,
        grouped: bool = False,
        revision: str | None = None,
    ) -> UpsertResult:
        """Insert or replace rows by key, and delete the rows matching `delete_keys`.

        If no existing row must be replaced or deleted, this only appends. Otherwise all changes are
        published atomically as a new version. Pass `read_candidates` to limit the search to rows
        that could match the keys.

        A caller that already knows an existing row must be replaced or deleted can pass `revision`,
        a string that changes whenever the rows do, to skip reading rows for comparison.
        """
        keys = list(keys)
        with self.draft(rows, grouped) as staging_dir:
            if not self.partitions():
                return UpsertResult(
                    self.read_files(self._move_in(staging_dir)),
                    self.read([]).select(keys),
                )
            incoming_df = self.read_files([staging_dir.path], staging_dir.path)
            incoming_keys = incoming_df.select(keys)
            affected_keys = measure_keys(
                incoming_keys
                if delete_keys is None
                else incoming_keys.unionByName(delete_keys)
            )
            candidates_df = (read_candidates or self.read)()
            pruned_keys = prune_keys(candidates_df, affected_keys)
            existing_df = filter_by_keys(candidates_df, pruned_keys)
            if revision is None:
                existing_df, metrics = stage_with_metrics(
                    existing_df.select(*keys, self._digest()), n=count("*")
                )
                if not metrics["n"]:
                    return UpsertResult(
                        self.read_files(self._move_in(staging_dir)),
                        existing_df.select(keys),
                    )
                incoming_digests = measure_keys(
                    incoming_df.select(*keys, self._digest())
                )
                if not existing_df.exceptAll(incoming_digests.rows).isEmpty():
                    revision = f"upsert {incoming_digests.facts['checksum']}"
            if revision is None:
                self.append(incoming_df.join(existing_df, keys, "left_anti"))
            else:
                self.republish(
                    lambda df: df.join(
                        prune_keys(df, affected_keys).hinted(), keys, "left_anti"
                    ),
                    f"{revision} for {affected_keys.facts['checksum']}",
                    added=staging_dir,
                    shuffles=not pruned_keys.is_small,
                )
        return UpsertResult(
            self.read().join(affected_keys.hinted(), keys, "left_semi"),
            existing_df.select(keys),
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions that occur in `rows`."""
        with self.draft(rows) as staging_dir:
            staged_partitions = {
                name.partition("=")[2] for name in self._folders_in(staging_dir.path)
            }
            if staged_partitions.isdisjoint(self.partitions()):
                self._move_in(staging_dir)
            else:
                self.republish(
                    lambda df: df, uuid.uuid4().hex, staged_partitions, staging_dir
                )

    def republish(
        self,
        retention_filter: RetentionFilter,
        operation_id: str,
        without: Collection[str] = (),
        added: TempDirectory | None = None,
        shuffles: bool = False,
    ) -> None:
        """Publish a new version containing the rows that pass `retention_filter`.

        The filter must evaluate each row independently. Partitions in `without` are dropped without
        being read, and the staged rows in `added` are included. The table is rewritten partition by
        partition. Only partitions with small files are shuffled, to compact them, unless the filter
        `shuffles` the rows anyway. For the others, staged files are moved in without being read.

        After an interruption, any process using the same `operation_id` writes only the missing
        partitions. Files appended concurrently by other jobs are included. Readers see no changes
        until the rewrite is complete.
        """
        # Choose the target name first, so any version published after the source conflicts with it.
        pending_version = PendingVersion(
            self.spark, self.editions.unused(), operation_id
        )
        source = self.path
        staged_partitions = dict.fromkeys(
            self._folders_in(added.path) if added else (), frozenset()
        )
        files = staged_partitions | self._files_in(source, without)
        copied_files = {
            name: files[name]
            for name in pending_version.resume(_count_files_by_partition(files))
        }
        while True:
            pending_files = {
                n: f - copied_files.get(n, set())
                for n, f in files.items()
                if f != copied_files.get(n)
            }
            for batch, skip_shuffle in self._steps(
                source, _count_files_by_partition(pending_files), shuffles
            ):
                paths = [
                    f"{source}/{name}/{file}"
                    for name in batch
                    for file in sorted(pending_files[name])
                ]
                rows = retention_filter(self.read_files(paths, source))
                partitions_to_add = [
                    name
                    for name in batch
                    if name in staged_partitions and name not in copied_files
                ]
                if partitions_to_add and not skip_shuffle:
                    rows = rows.unionByName(
                        self._read_folders(added.path, partitions_to_add)
                    )
                with self.draft(
                    rows, skip_shuffle, pending_version.path
                ) as staging_dir:
                    if skip_shuffle:
                        for name in partitions_to_add:
                            partition_dir = Location(self.spark, f"{added.path}/{name}")
                            partition_dir.move_files_to(f"{staging_dir.path}/{name}")
                    pending_version.take(staging_dir, _count_files_by_partition(files))
            pending_version.offer()
            copied_files, files = files, staged_partitions | self._files_in(
                source, without
            )
            if files == copied_files and pending_version.publish():
                break
            pending_version.take_back()
        log.info("%s is superseded by %s", source, self.path)

    def adopt(self, prepare: Callable[[DataFrame], object] | None = None) -> None:
        """Migrate unpartitioned or differently laid out data to a new version in this layout.

        `prepare` is called with all rows first. The rewrite runs in a single step and fails if rows
        are appended concurrently. Does nothing if the table already has the expected layout.
        """
        target, source = self.editions.unused(), self.path
        files = self._all_files(source)
        partitioned_df = self.read(self.partitions())
        misplaced_files = sorted(
            map(unquote, files.difference(partitioned_df.inputFiles()))
        )
        if not misplaced_files and all(map(self._is_in_place, files)):
            return
        rows = self.read_files(misplaced_files, source).union(partitioned_df)
        if prepare:
            prepare(rows)
        pending_version = PendingVersion(self.spark, target, uuid.uuid4().hex)
        with self.draft(rows, bound_for=pending_version.path) as staging_dir:
            pending_version.take(staging_dir, defaultdict(int))
        pending_version.offer()
        if self._all_files(source) != files or not pending_version.publish():
            raise OSError(f"rows were added to {source} while it was adopted")

    def draft(
        self, rows: DataFrame, grouped: bool = False, bound_for: str | None = None
    ) -> TempDirectory:
        """Write rows to a staging directory, in the layout of the `bound_for` or current version."""
        rows = self._shaped(rows)
        staging_dir = self.editions.new_draft()
        storage = Place(
            staging_dir.path,
            self.place.format,
            {**self.place.options, **_NO_SUCCESS_FILE_OPTIONS},
        )
        if bucket_spec := self._bucket_by and self._buckets_for(bound_for or self.path):
            bucket_spec.write(rows, storage, self._partition_by, grouped)
            return staging_dir
        if self._partition_by and not grouped:
            rows = rows.hint("rebalance", self._partition_by)
        if self._sort_by:
            rows = rows.sortWithinPartitions(self._partition_by, *self._sort_by)
        storage.append(rows, self._partition_by)
        return staging_dir

    def _shaped(self, rows: DataFrame) -> DataFrame:
        for column in set(self._optional).difference(rows.columns):
            rows = rows.withColumn(column, lit(None).cast(self.columns[column]))
        if self._partition_value is not None:
            rows = rows.withColumn(self._partition_by, self._partition_value)
        return rows.select(*self.columns)

    def _digest(self) -> Column:
        return md5(to_json(struct(*self.columns), LOSSLESS_JSON_OPTIONS)).alias(
            "digest"
        )

    def _buckets_of(self, root: str) -> BucketSpec | None:
        return (
            BucketSpec.of(Location(self.spark, root), self._bucket_by)
            if self._bucket_by
            else None
        )

    def _buckets_for(self, root: str) -> BucketSpec | None:
        """Return a version's bucket spec. New versions inherit it or use the session's task count."""
        if not (self._buckets_of(root) or self._folders_in(root)):
            bucket_spec = self._buckets_of(self.path) or BucketSpec(
                task_count(self.spark), self._bucket_by
            )
            bucket_spec.mark(Location(self.spark, root))
        return self._buckets_of(root)

    def _folders_in(self, root: str) -> list[str]:
        return Location(self.spark, root).children(self.folder_name("*"))

    def _read_folders(self, root: str, names: Iterable[str]) -> DataFrame:
        existing_dirs = sorted({*names}.intersection(self._folders_in(root)))
        return self.read_files([f"{root}/{name}" for name in existing_dirs], root)

    def _files_in(self, root: str, without: Collection[str]) -> dict[str, set[str]]:
        """Map each partition directory to the names of its data files."""
        files = defaultdict(set)
        excluded_dirs = set(map(self.folder_name, without))
        for uri in self.read_files([root], root).inputFiles():
            if not self._is_in_place(uri):
                raise ValueError(
                    f"{root} is not partitioned by {self._partition_by}; adopt it"
                )
            partition_dir, name = unquote(uri).split("/")[-2:]
            if partition_dir not in excluded_dirs:
                files[partition_dir].add(name)
        return dict(files)

    def _all_files(self, root: str) -> set[str]:
        if not Location(self.spark, root).exists():
            return set()
        reader = self.spark.read.options(recursiveFileLookup=True, **self.place.options)
        return set(reader.load(root, self.place.format, self.schema).inputFiles())

    def _is_in_place(self, file: str) -> bool:
        return file.split("/")[-2].startswith(self.folder_name(""))

    def _steps(
        self, root: str, file_counts: dict[str, int], shuffled: bool
    ) -> Iterator[tuple[list[str], bool]]:
        """Yield each batch of partitions to rewrite, and whether it can skip the shuffle."""
        bucket_spec = self._buckets_of(root)
        counts_by_skip_shuffle = {True: {}, False: {}}
        requires_shuffle = shuffled or bool(self._bucket_by and not bucket_spec)

        def has_small_files(name: str) -> bool:
            if (n := file_counts[name]) <= (bucket_spec.count if bucket_spec else 1):
                return False
            return (
                Location(self.spark, f"{root}/{name}").n_bytes() < n * _FAIR_FILE_BYTES
            )

        for name, n in file_counts.items():
            counts_by_skip_shuffle[not (requires_shuffle or has_small_files(name))][
                name
            ] = n
        for skip_shuffle, counts in counts_by_skip_shuffle.items():
            yield from (
                (batch, skip_shuffle)
                for batch in _batch_partitions(counts, files_per_step(self.spark))
            )

    def _move_in(self, staging_dir: TempDirectory) -> list[str]:
        def move_partition(subpath: str) -> None:
            Location(self.spark, staging_dir.path + subpath).move_files_to(
                root + subpath
            )

        root = self.path
        files = staging_dir.children("*=*/part-*" if self._partition_by else "part-*")
        if files and not staging_dir.become(root):
            parallel_map(
                move_partition,
                sorted({f"/{file}".rpartition("/")[0] for file in files}),
            )
            self.editions.confirm(root)
        return [f"{root}/{file}" for file in files]


def _count_files_by_partition(files: dict[str, set[str]]) -> dict[str, int]:
    return {name: len(file_names) for name, file_names in files.items()}


def _batch_partitions(file_counts: dict[str, int], limit: int) -> Iterator[list[str]]:
    """Yield sorted partitions in batches, closing each batch once it has at least `limit` files."""
    batch, total = [], 0
    for name in sorted(file_counts):
        batch.append(name)
        total += file_counts[name]
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch
