"""Versioned output tables with atomic commits.

Spark's overwrite deletes the old files before the new ones are in place, and cannot read the table
that it replaces. Here every write goes to a new `version=` folder and then adds a small commit file
that lists the live folders. A failed job leaves the table unchanged.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.dedupe import deduplicate_keep_last
from touchline.operators.skew import join_lookup
from touchline.sources import files

# Tiered compaction: updates are compacted after this many commits, again after its square, and so on.
# Readers therefore see few versions, and a row is rewritten only a logarithmic number of times.
COMPACTION_INTERVAL = 32

# Version folders created by this process, keyed by table path. Only these are ever deleted.
_managed_version_folders: dict[str, list[files.ManagedFolder]] = {}


@dataclass
class _Commit:
    """The metadata in a commit file. A table has two parts: its data ("rows") and its replaced keys ("keys")."""

    number: int = 0
    versions: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    def since(self, commit_number: int) -> _Commit:
        """Return a commit that lists only the versions written after `commit_number`."""
        min_version = f"{commit_number + 1:010d}"
        versions = {
            part: [name for name in names if name >= min_version]
            for part, names in self.versions.items()
        }
        return _Commit(self.number, versions, self.schemas)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table that supports one writer at a time.

    Attributes:
        key: the columns identifying a group of rows that `replace` overwrites together, such as league and season.
        folder: a non-null string column to partition the files by.
        cluster_by: columns to sort each file by, which enables data skipping when filtering on them.
        retention: the number of most recent commits that stay readable. Each write deletes the
            versions that none of them references, if this process wrote them; see `dead_versions`.
        regroup: rebalance the rows by `folder` before writing. Unnecessary if each task writes to few partitions.

    Every write accepts `marks`, markers that are committed atomically with the data. A job or stream
    records its progress in them and checks `has_marks` after a restart.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    folder: str | None = None
    cluster_by: Sequence[str] = ()
    retention: int | None = None
    regroup: bool = True

    def commits(self) -> int:
        """Return the number of commits. Commit files are numbered consecutively from 1."""

        def is_missing(commit_number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._commit_path(1))

    def has_marks(self, marks: Mapping[str, str]) -> bool:
        """Return whether all the given markers match their latest committed values."""
        return marks.items() <= self._head().marks.items()

    def mark(self, name: str) -> str | None:
        """Return the latest committed value of a marker, or None if it is not set."""
        return self._head().marks.get(name)

    def locations(self) -> list[str]:
        """Return the data folders of the live versions, oldest first."""
        return self._folders(self._head(), "rows")

    def dead_versions(self, retention: int = 1) -> list[str]:
        """List folders from any run that the last `retention` commits don't reference, excluding in-progress writes."""
        head = self._head()
        referenced = self._listed(retention)
        paths = [f"{self.path}/{part}" for part in ("rows", "keys")]
        cutoff = f"version={head.number + 1:010d}"
        folders = [
            f"{path}/{name}"
            for path in paths
            for name in files.list_names(self.spark, path)
            if name < cutoff
        ]
        return [folder for folder in folders if folder not in referenced]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect it as long as its commit is retained."""
        head = self._head()
        if not head.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._live_rows(head)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, pruning partitions if the partition column is part of the key."""
        rows = self.read()
        if self.folder in self.key:
            partition_values = [
                value for (value,) in keys.select(self.folder).distinct().collect()
            ]
            rows = rows.filter(F.col(self.folder).isin(partition_values))
        return self._join_keys(
            rows, keys.select(*self.key).distinct(), "left_semi"
        ).selectExpr(*rows.columns)

    def replaced_keys(self) -> DataFrame | None:
        """Return every replaced key with the metadata columns from its latest `replace`, or None if there are none."""
        head = self._head()
        return self._live_keys(head) if "keys" in head.versions else None

    def keys_changed_since(self, commit_number: int) -> DataFrame:
        """Return the keys written, or rewritten by compaction, after `commit_number`."""
        changes = self._head().since(commit_number)
        key_dfs = (
            self._scan(changes, part).select(*self.key) for part in changes.versions
        )
        return reduce(DataFrame.unionByName, key_dfs).distinct()

    def write(
        self, rows: DataFrame, marks: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite the table's data and markers with `rows` and `marks`, and return the new snapshot."""
        self._commit(_Commit(self.commits()), {"rows": rows}, marks)
        return self.read()

    def append(self, rows: DataFrame, marks: Mapping[str, str] | None = None) -> None:
        """Append `rows` to the table."""
        self._update({"rows": rows}, marks)

    def replace(
        self, keys: DataFrame, rows: DataFrame, marks: Mapping[str, str] | None = None
    ) -> None:
        """Replace all rows matching `keys` with `rows`, which may leave a key empty. Other keys are not rewritten."""
        self._update({"rows": rows, "keys": keys}, marks)

    def compact(self, commit_number: int = 0) -> None:
        """Compact all live data written after `commit_number` into a single version."""
        head = self._head()
        changes = head.since(commit_number)
        parts = {"rows": self._live_rows(changes)}
        if "keys" in changes.versions:
            parts["keys"] = self._live_keys(changes)
        for part, compacted_versions in changes.versions.items():
            head.versions[part] = [
                version
                for version in head.versions[part]
                if version not in compacted_versions
            ]
        self._commit(head, parts, None)

    def _update(
        self, parts: Mapping[str, DataFrame], marks: Mapping[str, str] | None
    ) -> None:
        next_commit_number = self._commit(self._head(), parts, marks) + 1
        compaction_span = 1
        while next_commit_number % (compaction_span * COMPACTION_INTERVAL) == 0:
            compaction_span *= COMPACTION_INTERVAL
        if compaction_span > 1:
            # Exclude the first version from compaction, as it holds the bulk of the data in most tables.
            self.compact(max(next_commit_number - compaction_span, 1))

    def _commit(
        self,
        commit: _Commit,
        parts: Mapping[str, DataFrame],
        marks: Mapping[str, str] | None,
    ) -> int:
        commit.number += 1
        commit.marks.update(marks or {})
        # A new folder isolates a retry from files left by a failed attempt.
        folders = {
            part: files.ManagedFolder(
                self.spark, f"{self.path}/{part}", f"version={commit.number:010d}"
            )
            for part in parts
        }
        for part, rows in parts.items():
            self._writer(part, rows).parquet(folders[part].path, mode="append")
            commit.versions.setdefault(part, []).append(
                folders[part].name.removeprefix("version=")
            )
            commit.schemas[part] = rows.schema.jsonValue()
        files.create_text(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        if self.retention:
            self._expire(folders.values())
        return commit.number

    def _expire(self, new_folders: Iterable[files.ManagedFolder]) -> None:
        managed = [*_managed_version_folders.get(self.path, []), *new_folders]
        referenced = self._listed(self.retention)
        _managed_version_folders[self.path] = [
            folder for folder in managed if folder.path in referenced
        ]
        for folder in managed:
            if folder.path not in referenced:
                folder.remove()

    def _listed(self, retention: int) -> set[str]:
        latest = self.commits()
        commits = map(
            self._read_commit, range(max(latest - retention, 0) + 1, latest + 1)
        )
        return {
            folder
            for commit in commits
            for part in commit.versions
            for folder in self._folders(commit, part)
        }

    def _join_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        # A few leading columns are enough to distribute a skewed key's rows, so the rest can still be pruned.
        return join_lookup(
            rows, keys, self.key, how, spread_by=self.cluster_by or rows.columns[:5]
        )

    def _live_rows(self, commit: _Commit) -> DataFrame:
        rows = self._scan(commit, "rows")
        if "keys" in commit.versions and len(commit.versions["rows"]) > 1:
            latest = (
                self._scan(commit, "keys")
                .groupBy(*self.key)
                .agg(F.expr("left(max(version), 10) AS replaced"))
            )
            rows = self._join_keys(rows, latest, "left").filter(
                "replaced IS NULL OR version >= replaced"
            )
        return rows.selectExpr(
            *(f"`{column['name']}`" for column in commit.schemas["rows"]["fields"])
        )

    def _live_keys(self, commit: _Commit) -> DataFrame:
        return deduplicate_keep_last(
            self._scan(commit, "keys"), self.key, ["version"]
        ).drop("version")

    def _writer(self, part: str, rows: DataFrame) -> DataFrameWriter:
        partition_columns = [self.folder] if self.folder and part == "rows" else []
        if partition_columns and self.key:
            # Rebalance to avoid a small file per task and partition on every update. Spark splits large partitions.
            rows = rows.hint("rebalance", *partition_columns) if self.regroup else rows
            rows = rows.sortWithinPartitions(*partition_columns, *self.cluster_by)
        return rows.write.partitionBy(*partition_columns)

    def _scan(self, commit: _Commit, part: str) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.path}/{part}")
        schema = StructType.fromJson(commit.schemas[part]).add("version", "string")
        rows = reader.schema(schema).parquet(*self._folders(commit, part))
        # Spark writes empty strings and nulls to the same default partition, so restore the empty strings.
        return (
            rows.fillna("", [self.folder]) if self.folder and part == "rows" else rows
        )

    def _folders(self, commit: _Commit, part: str) -> list[str]:
        return [
            f"{self.path}/{part}/version={version}"
            for version in commit.versions.get(part, [])
        ]

    def _head(self) -> _Commit:
        return self._read_commit(self.commits())

    def _read_commit(self, number: int) -> _Commit:
        return (
            _Commit(
                **json.loads(files.read_text(self.spark, self._commit_path(number)))
            )
            if number
            else _Commit()
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"
