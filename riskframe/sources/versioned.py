"""A versioned merge-on-read Parquet table that supports upserts without rewriting or risking existing data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.files import Files
from riskframe.sources.inputs import MissingTableError

_VERSION, _DELETED = "_version", "_deleted"
_COMMIT_PATTERN = re.compile(r"/(\d+)-(full|changes(?:-from-(\d+))?)/_SUCCESS$")
_BEFORE_FIRST_VERSION = -1


class _Commit(NamedTuple):
    """A commit directory holding the net changes of versions `first` through `version`."""

    version: int
    first: int
    path: str

    @property
    def is_full(self) -> bool:
        return self.first == _BEFORE_FIRST_VERSION


class VersionedTable:
    """A table stored as numbered commit directories, each a full snapshot or a delta from one or more upserts.

    A commit becomes visible once Spark writes its _SUCCESS marker, so a partial write is ignored and a retry
    overwrites it. Reads merge the deltas into the latest snapshot. Once `compact_after` deltas have accumulated,
    the newest are compacted, along with any older commit no larger than their combined size. Each row is therefore
    rewritten a logarithmic number of times, and the whole table only when the deltas have grown to its size.

    Superseded commits remain available for time travel until `retire` is called. Without a `key` the table is
    append-only: an upsert replaces nothing. Each file is sorted by the `sorted_by` columns, so that filters on them
    can skip Parquet pages in the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 32,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._compact_after = max(compact_after, 2)
        self._sorted_by = list(sorted_by)
        self._files = Files(spark)
        self._written: set[str] = set()

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def exists(self) -> bool:
        return self.version() is not None

    def read(self, as_of: int | None = None) -> DataFrame:
        commits = self._live_commits(as_of)
        if not commits:
            raise MissingTableError(f"No complete version of the table at {self.path}")
        snapshot_df = (
            self.spark.read.parquet(commits[0].path) if commits[0].is_full else None
        )
        deltas = [commit for commit in commits if not commit.is_full]
        if not deltas:
            return snapshot_df
        upserted_df = (
            self._net_changes(deltas).where(~F.col(_DELETED)).drop(_VERSION, _DELETED)
        )
        return (
            upserted_df
            if snapshot_df is None
            else self._untouched(snapshot_df, deltas).unionByName(upserted_df)
        )

    def keys_changed_since(self, version: int) -> DataFrame | None:
        """Return the distinct keys changed by upserts after `version`, or None if there are no such upserts."""
        deltas = [c for c in self._commits() if version < c.first == c.version]
        return (
            self._read_changes(deltas).select(*self.key).distinct() if deltas else None
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`, which may contain duplicate or null keys."""
        self._write(df, self._next_version() if version is None else version, "full")

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `df`, replacing all stored rows with a matching key, and delete the keys in `deleted`.

        Keys must be non-null and unique. Rewriting a `version` overwrites the earlier attempt,
        which makes replaying a micro-batch idempotent.
        """
        version = self._next_version() if version is None else version
        changes_df = df.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            changes_df.withColumn(_VERSION, F.lit(version).cast("long")),
            version,
            "changes",
        )
        if (
            sum(not commit.is_full for commit in self._live_commits())
            >= self._compact_after
        ):
            self._compact()

    def retire(self) -> None:
        """Delete the commits written by this instance that none of the last `compact_after` versions needs.

        This retention window lets a reader that started within that many upserts finish.
        """
        cutoff_version = self.version() - self._compact_after
        retained = self._live_commits(cutoff_version) + [
            commit for commit in self._commits() if commit.version > cutoff_version
        ]
        for path in self._written - {commit.path for commit in retained}:
            self._files.remove_own(path)
            self._written.remove(path)

    def _compact(self) -> None:
        candidates = self._live_commits()
        to_merge = [candidates.pop(), candidates.pop()]
        total_size = sum(self._files.size(commit.path) for commit in to_merge)
        while (
            candidates
            and (next_size := self._files.size(candidates[-1].path)) <= total_size
        ):
            to_merge.append(candidates.pop())
            total_size += next_size
        if to_merge[-1].is_full:
            self.replace(self.read(), to_merge[0].version)
        else:
            self._write(
                self._net_changes(to_merge),
                to_merge[0].version,
                f"changes-from-{to_merge[-1].first}",
            )

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        path = f"{self.path}/{version:010d}-{commit_type}"
        df = df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).mode("overwrite").parquet(path)
        self._written.add(path)

    def _next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def _commits(self) -> list[_Commit]:
        def parse_commit(
            version: str, commit_type: str, first_version: str | None
        ) -> _Commit:
            start_version = (
                _BEFORE_FIRST_VERSION
                if commit_type == "full"
                else int(first_version or version)
            )
            return _Commit(
                int(version), start_version, f"{self.path}/{version}-{commit_type}"
            )

        markers = filter(
            None,
            map(_COMMIT_PATTERN.search, self._files.matching(self.path, "*/_SUCCESS")),
        )
        return sorted(parse_commit(*marker.groups()) for marker in markers)

    def _live_commits(self, as_of: int | None = None) -> list[_Commit]:
        """Return the minimal set of commits needed to reconstruct a version, oldest first."""
        live: list[_Commit] = []
        for commit in sorted(self._commits(), key=lambda c: (-c.version, c.first)):
            if (as_of is None or commit.version <= as_of) and (
                not live or commit.version < live[-1].first
            ):
                live.append(commit)
        return live[::-1]

    def _read_changes(self, deltas: Sequence[_Commit]) -> DataFrame:
        return self.spark.read.parquet(*(commit.path for commit in deltas))

    def _net_changes(self, deltas: Sequence[_Commit]) -> DataFrame:
        changes_df = self._read_changes(deltas)
        if not self.key or len(deltas) == 1:
            return changes_df
        latest_values = (
            F.max_by(name, _VERSION).alias(name)
            for name in changes_df.columns
            if name not in self.key
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(*latest_values)
            .select(*changes_df.columns)
        )

    def _untouched(
        self, snapshot_df: DataFrame, deltas: Sequence[_Commit]
    ) -> DataFrame:
        """Return the snapshot rows that no delta changes. Null keys bypass the anti join to avoid skewing one task."""
        if not self.key:
            return snapshot_df
        has_key = reduce(and_, (F.col(name).isNotNull() for name in self.key))
        changed_keys_df = self._read_changes(deltas).select(*self.key)
        return snapshot_df.where(~has_key).unionByName(
            snapshot_df.where(has_key).join(changed_keys_df, self.key, "left_anti")
        )
