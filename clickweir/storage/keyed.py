"""Primary-key tables with upsert semantics.

The Parquet implementation is merge-on-read. Each upsert adds one commit directory, so its cost depends on
the size of the write rather than the table. Readers take each key's row from the latest commit containing
it, unless that row is a tombstone. Commits are immutable once visible, so every `read()` is a consistent snapshot.
"""

import threading
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from clickweir.runtime import create_literal_df, scratch_dir
from clickweir.schemas import TEXT, conform_to_schema
from clickweir.storage.paths import Location, OwnFolder, DeferredCleanup

COMPACTION_INTERVAL = 16
RETENTION = timedelta(minutes=30)
_BULK_RATIO = 4
_TOMBSTONE_FIELD = StructField("_deleted", BooleanType())


@dataclass(frozen=True)
class TableSpec:
    """The schema and primary key of a table.

    If `version` names a timestamp column, the row with the highest version is kept for each key regardless
    of write order, with nulls ranked lowest. Otherwise the last write wins.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    version: str | None = None

    @property
    def values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]

    def clustering(self) -> list[Column]:
        """Return the sort order within a file: first key column ascending, the rest descending (newest first)."""
        return [F.asc(self.key[0]), *map(F.desc, self.key[1:])]

    def winners(self, df: DataFrame, precedence: Column) -> DataFrame:
        """Deduplicate by key, keeping the highest version, or the highest `precedence` if the table is unversioned."""
        if self.version:
            precedence = F.coalesce(F.unix_micros(self.version), F.lit(-(2**63)))
        agg_exprs = [F.max_by(name, precedence).alias(name) for name in self.values]
        return df.groupBy(*self.key).agg(*agg_exprs).select(*self.schema.names)

    def checked(self, df: DataFrame, unique: bool) -> DataFrame:
        """Prepare rows for writing: cast to the table schema, deduplicate unless `unique`, and fail on null keys."""
        df = conform_to_schema(df, self.schema)
        if not unique:
            # Resolve duplicate keys within a write by content hash, so that retries pick the same row.
            df = self.winners(df, F.xxhash64(*self.values))
        key_checks = {
            name: F.coalesce(
                name, F.raise_error(f"null {name} in the key of {self.name}")
            )
            for name in self.key
        }
        return df.withColumns(key_checks)


class Table(Protocol):
    """The storage-independent interface that jobs use to access a keyed table."""

    spec: TableSpec

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""

    def upsert(self, df: DataFrame, *, unique: bool = False) -> None:
        """Insert rows, replacing existing rows with the same key. Writes are idempotent.

        Set `unique` if the keys are known to be distinct, for example after aggregating by key. This
        skips deduplication and its shuffle.
        """


class _Commit(NamedTuple):
    """A commit directory containing the merged result of writes `first` through `last`."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"commit={self.first:012d}-{self.last:012d}"


class KeyedTable:
    """A Parquet-backed keyed table. Multiple processes may read and write it; the last write wins for each key.

    Each writer deletes its own commit directories once they have been superseded for `retention`. This keeps
    a streaming table from growing with every micro-batch and gives readers that long to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, path)
        self._retirement = DeferredCleanup(retention)
        self._committing = threading.Lock()
        self._written: dict[_Commit, OwnFolder] = {}

    @classmethod
    def inside(
        cls,
        spark: SparkSession,
        base_dir: str,
        spec: TableSpec,
        retention: timedelta = RETENTION,
    ) -> "KeyedTable":
        """Open the table at `<base_dir>/<spec.name>`."""
        return cls(spark, f"{base_dir}/{spec.name}", spec, retention)

    @classmethod
    def scratch(cls, spark: SparkSession, spec: TableSpec) -> "KeyedTable":
        """Create an empty table in the session's shared scratch directory."""
        return cls(spark, scratch_dir(spark, spec.name), spec)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan.

        If the oldest commit holds most of the data, it is only anti-joined against the newer keys.
        This avoids shuffling it as long as those keys are small enough for Spark to broadcast.
        """
        commits = _get_active_commits(self._commits())
        if len(commits) > 1 and not self.spec.version:
            base_bytes, *delta_bytes = (
                (self.location / commit.folder).size() for commit in commits
            )
            if base_bytes > _BULK_RATIO * sum(delta_bytes):
                base_df = self._read(commits[:1])
                delta_df = self._read(commits[1:])
                return _drop_tombstones(
                    delta_df.unionByName(
                        base_df.join(delta_df, list(self.spec.key), "left_anti")
                    )
                )
        return _drop_tombstones(self._read(commits))

    def upsert(self, df: DataFrame, *, unique: bool = False) -> None:
        """Upsert rows atomically. If the write fails, for example on a null key, the table is unchanged."""
        self._commit(self.spec.checked(df, unique))

    def delete(self, keys_df: DataFrame) -> None:
        """Atomically delete the rows with the given keys. Keys not in the table are ignored."""
        if self.spec.version:
            raise ValueError(
                f"a deletion has no {self.spec.version} to win a key of {self.spec.name} with"
            )
        tombstones_df = (
            keys_df.select(*self.spec.key)
            .dropna()
            .withColumns(dict.fromkeys(self.spec.values, F.lit(None)))
        )
        self._commit(
            conform_to_schema(tombstones_df, self.spec.schema).withColumn(
                _TOMBSTONE_FIELD.name, F.lit(True)
            )
        )

    def replace_all(self, df: DataFrame, *, unique: bool = False) -> None:
        """Overwrite the entire table with the given rows."""
        self._commit(self.spec.checked(df, unique), replace_all=True)

    def compact(self) -> None:
        """Merge all commits into one so that reads become a plain scan. Concurrent writes are allowed."""
        self._merge(_get_active_commits(self._commits()))

    def merge_small_writes(self) -> None:
        """Run tiered compaction: merge the newest commits once enough of them span a similar number of writes.

        Each row is rewritten a logarithmic number of times. Concurrent writes are allowed.
        """
        commits = _get_active_commits(self._commits())
        for start, oldest in enumerate(commits[: 1 - COMPACTION_INTERVAL]):
            if (
                COMPACTION_INTERVAL * (oldest.last - oldest.first + 1)
                <= commits[-1].last - oldest.first + 1
            ):
                self._merge(commits[start:])
                return

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, which new readers no longer open."""
        commits = self._commits()
        return [
            (self.location / commit.folder).path
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    def _commits(self) -> list[_Commit]:
        ranges = (
            name.removeprefix("commit=")
            for name in self.location.names()
            if name.startswith("commit=")
        )
        return [_Commit(*map(int, commit_range.split("-"))) for commit_range in ranges]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self.spec.schema, _TOMBSTONE_FIELD])
        paths = [(self.location / commit.folder).path for commit in commits]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        if len(paths) == 1:
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("commit", TEXT)])
        )
        df = reader.option("basePath", self.location.path).parquet(*paths)
        return replace(self.spec, schema=schema).winners(
            df, F.substring_index("commit", "-", -1).cast("bigint")
        )

    def _stage(self, df: DataFrame) -> OwnFolder:
        staging_dir = self.location.staging("_write")
        df.sortWithinPartitions(*self.spec.clustering()).write.parquet(
            staging_dir.location.path
        )
        return staging_dir

    def _commit(self, df: DataFrame, replace_all: bool = False) -> None:
        """Commit rows under the next sequence number, retrying on conflict with a concurrent writer."""
        staging_dir, published = self._stage(df), False
        while not published:
            sequence_number = 1 + max(
                (commit.last for commit in self._commits()), default=0
            )
            published = self._publish(
                staging_dir,
                _Commit(1 if replace_all else sequence_number, sequence_number),
            )

    def _merge(self, commits: list[_Commit]) -> None:
        if len(commits) > 1:
            merged_commit = _Commit(commits[0].first, commits[-1].last)
            df = self._read(commits)
            staging_dir = self._stage(
                _drop_tombstones(df) if merged_commit.first == 1 else df
            )
            if not self._publish(staging_dir, merged_commit):
                staging_dir.discard()

    def _publish(self, staging_dir: OwnFolder, commit: _Commit) -> bool:
        with self._committing:
            if not staging_dir.claim(self.location / commit.folder):
                return False
            for owned in [
                owned
                for owned in self._written
                if commit.first <= owned.first and owned.last <= commit.last
            ]:
                self._retirement.retire(self._written.pop(owned))
            self._written[commit] = staging_dir
            return True


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_TOMBSTONE_FIELD.name).isNull()).drop(_TOMBSTONE_FIELD.name)


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits whose range is not contained in another commit's range, oldest first."""
    active: list[_Commit] = []
    for commit in sorted(commits, key=lambda commit: (commit.first, -commit.last)):
        if not active or commit.last > active[-1].last:
            active.append(commit)
    return active
