"""Copy-on-write table versioning that never modifies existing files.

A job that deletes or replaces rows writes the retained rows to a sibling directory and commits it
with a single rename, so `scores` is followed by `scores.edition-1`, and so on. Each version is a
complete, plain table, and the latest is current. Removing old versions is left to the operator.

Concurrent appends use optimistic concurrency control instead of locks. The rewriting job first
*proposes* its version, then rechecks the table, and commits only if nothing was appended. After an
append, a job revokes any proposal it finds. Committing and revoking rename the same directory, so
only one succeeds: either the rewriting job rechecks the table, or the appending job detects that
its version was superseded and retries against the new one.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

from fleetlens.scale.files import Location, TempDirectory, parallel_map

log = logging.getLogger(__name__)

_VERSION_MARKER = ".edition-"
_PENDING_MARKER = ".unfinished-"
_PROPOSED_MARKER = ".offered"
_COPIED_FROM_MARKER = "_from-"


class VersionSupersededError(RuntimeError):
    """A new version was committed during a write and may contain all, some or none of its rows."""


def following_editions[**P, T](write: Callable[P, T]) -> Callable[P, T]:
    """Retry an idempotent, insert-only write whenever its target version is superseded."""

    @wraps(write)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        while True:
            try:
                return write(*args, **kwargs)
            except VersionSupersededError as exc:
                log.info("%s was superseded during a write, which is repeated", exc)

    return wrapper


class TableVersions:
    """The version directories of a table whose initial version is at `home`."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self.home = base_path.rstrip("/")
        parent, self._name = posixpath.split(self.home)
        self._parent = Location(spark, parent or ".")

    def current(self) -> str:
        """Return the path of the current version, which may not exist yet."""
        return self._folder(self._numbers()[-1])

    def unused(self) -> str:
        """Return the path for the next version."""
        latest = self._numbers()[-1]
        return self._folder(
            latest + 1 if latest or Location(self._spark, self.home).exists() else 0
        )

    def superseded(self) -> list[str]:
        """List the older versions that still exist. Jobs started from now on do not read them."""
        older_paths = map(self._folder, self._numbers()[:-1])
        return [path for path in older_paths if Location(self._spark, path).exists()]

    def abandoned(self) -> list[str]:
        """List pending versions, left by interrupted jobs, whose number has since been used."""
        latest = self._numbers()[-1]
        prefix = self._name + _VERSION_MARKER
        names = self._parent.children(f"{prefix}[0-9]*{_PENDING_MARKER}*")
        stale = (
            n for n in names if int(n.removeprefix(prefix).partition(".")[0]) <= latest
        )
        return [self.home + name.removeprefix(self._name) for name in stale]

    def new_draft(self) -> TempDirectory:
        """Return a staging directory next to the table, invisible to the table's readers."""
        return TempDirectory(self._spark, self._parent.path, f"{self._name}.draft")

    def confirm(self, version_path: str) -> None:
        """Revoke open proposals so that later versions include the files just appended.

        Raises `VersionSupersededError` if `version_path` is no longer current.
        """
        for name in self._parent.children(
            f"{self._name}{_VERSION_MARKER}*{_PROPOSED_MARKER}"
        ):
            proposal = Location(self._spark, f"{self._parent.path}/{name}")
            proposal.move_to(proposal.path.removesuffix(_PROPOSED_MARKER))
        if self.current() != version_path:
            raise VersionSupersededError(version_path)

    def _numbers(self) -> list[int]:
        prefix = self._name + _VERSION_MARKER
        suffixes = (
            name.removeprefix(prefix) for name in self._parent.children(f"{prefix}*")
        )
        return [0, *sorted(int(suffix) for suffix in suffixes if suffix.isdigit())]

    def _folder(self, version: int) -> str:
        return f"{self.home}{_VERSION_MARKER}{version}" if version else self.home


class PendingVersion:
    """The completed partitions of a version that will be committed to `path`.

    The directory name is derived from `operation_id`, so a new process can resume the same
    operation. Each partition has a marker recording its source file count. Versions are
    append-only, so this count shows whether the partition is still up to date.
    """

    def __init__(self, spark: SparkSession, path: str, operation_id: str) -> None:
        self._spark, self._final_path = spark, path
        self.path = f"{path}{_PENDING_MARKER}{hashlib.sha256(operation_id.encode()).hexdigest()[:16]}"
        self._folder = Location(spark, self.path)
        self._offer = Location(spark, self.path + _PROPOSED_MARKER)
        self.take_back()
        self._folder.make_folder()

    def resume(self, file_counts: dict[str, int]) -> set[str]:
        """Return the partitions whose markers match `file_counts`, and move the others out."""
        markers = set(self._folder.children(f"*=*/{_COPIED_FROM_MARKER}*"))
        up_to_date = {
            name
            for name, n in file_counts.items()
            if f"{name}/{_COPIED_FROM_MARKER}{n}" in markers
        }
        outdated_path = f"{self.path}.outdated-{uuid.uuid4().hex}"
        for name in set(self._folder.children("*=*")) - up_to_date:
            Location(self._spark, f"{self.path}/{name}").move_to(
                f"{outdated_path}/{name}"
            )
        return up_to_date

    def take(self, staging_dir: TempDirectory, file_counts: dict[str, int]) -> None:
        """Move staged partitions into this version and record their total source file counts."""

        def move_partition(name: str) -> None:
            source = Location(self._spark, f"{staging_dir.path}/{name}")
            target = f"{self.path}/{name}"
            marker = f"{_COPIED_FROM_MARKER}{file_counts[name]}"
            if name in existing_partitions:
                source.move_files_to(target)
                self._folder.make_folder(f"{name}/{marker}")
            else:
                source.make_folder(marker)
                source.move_to(target)

        existing_partitions = set(self._folder.children("*=*"))
        parallel_map(move_partition, staging_dir.children("*=*"))

    def offer(self) -> None:
        """Propose this version, signaling to concurrent writers that it may miss new appends."""
        if not self._folder.move_to(self._offer.path):
            raise OSError(f"another job has taken over {self.path}")

    def take_back(self) -> None:
        """Revoke the proposal. This is a no-op if there is none or another job has revoked it."""
        self._offer.move_to(self.path)

    def publish(self) -> bool:
        """Commit the proposal as the current version. Return False if it was revoked.

        Fails if another job has committed the same version number in the meantime.
        """
        return self._offer.move_to(self._final_path)
