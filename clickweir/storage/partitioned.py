"""Partitioned Parquet tables with exactly-once writes.

Tables use the standard directory layout, so any Parquet reader can open them. A write is staged in the
hidden `_staging` directory and committed by renaming it into `_appending` or `_swapping`. Its files
are then moved into place; if that is interrupted, the next write of the same kind completes it.
`_appended` holds a commit marker for each append with a write ID, and `_replaced` keeps replaced partitions.
`_expiring` lists the files waiting to be moved to `_expired`.
"""

import uuid
import zlib
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.runtime import read_folders, settings, shuffle_width
from clickweir.schemas import (
    ACTIVITY_SCHEMA,
    BIGINT,
    LOG_PARTITION_KEY,
    TEXT,
    conform_to_schema,
    build_schema,
)
from clickweir.storage.paths import Location, OwnFolder, for_each_path

ARCHIVE_PARTITION_COLUMNS = (*LOG_PARTITION_KEY, "timestamp_hour")
# Rewrite jobs process this many partitions at a time, which bounds memory use and the work lost on failure.
FOLDERS_PER_STEP = 2048
_PARENTS_PER_LISTING = 512

# Adaptive query execution splits partitions that are too large for one task. Small tasks are not coalesced
# below the cluster's parallelism, because task cost is dominated by the number of files opened.
# Each input of a union keeps its own tasks, even if each has only one.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.unionOutputPartitioning": "false",
}
# Splitting a shuffle partition adds a file to every table partition in it, so use many shuffle partitions.
_MIN_SHUFFLE_PARTITIONS = 200
# Staged writes are hidden until complete, so tasks can safely commit their own files in parallel.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Dictionary-encoding visitors, pages, products or offsets dominates write time. A fast zstd level saves as much space.
_ARCHIVE_ENCODING = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#action": "true",
    "parquet.enable.dictionary#referrer": "true",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class SwapInProgressError(RuntimeError):
    """A partition swap is in progress, so a read could miss data. Retry the read, or finish an interrupted swap."""


def fingerprint(file_names: Iterable[str]) -> int:
    """Return an order-independent checksum of a set of file names."""
    return sum(zlib.crc32(name.encode()) for name in file_names)


def compute_fingerprint(path_col: str) -> Column:
    """Return an aggregate expression that computes `fingerprint` from one row per file."""
    return F.sum(F.crc32(F.substring_index(path_col, "/", -1))).alias("fingerprint")


def file_metadata_on_first_row(field: str) -> Column:
    """Return a `_metadata` field for the first row of each file and null for the rest, which keeps grouping cheap."""
    return F.when(F.col("_metadata.row_index") == 0, F.col("_metadata")[field]).alias(
        field
    )


def write_partitioned_parquet(
    df: DataFrame, staging_dir: Location, partition_by: Sequence[str], **options: str
) -> None:
    """Write partitioned Parquet to a staging directory that is not yet visible to readers."""
    with settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.options(**_COMMITTER_V2_OPTIONS, **options).parquet(
            staging_dir.path, partitionBy=list(partition_by)
        )


class PartitionedTable:
    """A Parquet table with one directory per partition. Partition columns must not be null.

    One process may append to the table while another compacts it. `encoding` holds Parquet writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        encoding: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.encoding = encoding or {}
        self.pending_removals = self.location / "_expiring"

    def read(self, partition_values: Container[int] | None = None) -> DataFrame:
        """Read the table with its declared schema. A missing or empty directory yields no rows.

        If `partition_values` is given, only the matching partitions are listed and read (see `folders`).
        """
        swaps_before = self._finished_swaps()
        if partition_values is not None:
            df = self.read_folders(list(self.folders(partition_values)))
        else:
            df = self._rows([] if self.location.is_empty() else [self.location.path])
        if self._finished_swaps() != swaps_before:
            raise SwapInProgressError(self.location.path)
        return df

    def folders(self, partition_values: Container[int]) -> Iterator[str]:
        """Yield relative paths of the partitions whose last partition value, an integer, is in `partition_values`."""
        depth = len(self.partition_by) - 1
        for parents in batched(
            self.location.descendants(depth) if depth else [""], _PARENTS_PER_LISTING
        ):
            listings = for_each_path(
                lambda parent: (self.location / parent).names(), parents
            )
            for parent, names in zip(parents, listings, strict=True):
                yield from (
                    f"{parent}/{name}".lstrip("/")
                    for name in names
                    if int(name.partition("=")[2]) in partition_values
                )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the partition directories at the given relative paths."""
        return self._rows(
            [(self.location / folder).path for folder in folders],
            basePath=self.location.path,
        )

    def read_in_tasks(self, folder_groups: Iterable[Sequence[str]]) -> DataFrame:
        """Read each group of partitions in a single task. Staging the result as is writes one file per partition."""
        return reduce(
            DataFrame.union,
            (self.read_folders(folders).coalesce(1) for folders in folder_groups),
        )

    def folder_of(self, path_col: str) -> Column:
        """Extract the relative partition path from a column containing `_metadata.file_path`."""
        depth = len(self.partition_by)
        path = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
        return F.substring_index(F.substring_index(path, "/", -depth - 1), "/", depth)

    def _finished_swaps(self) -> list[str]:
        if not (self.location / "_swapping").is_empty():
            raise SwapInProgressError(self.location.path)
        return (self.location / "_replaced").names()

    def _rows(self, paths: Sequence[str], **options: str) -> DataFrame:
        df = read_folders(self.spark, self.schema, paths, **options)
        # Partition directory names do not distinguish empty strings from nulls.
        string_cols = [
            name for name in self.partition_by if self.schema[name].dataType == TEXT
        ]
        return df.select(
            *(
                F.coalesce(name, F.lit("")).alias(name) if name in string_cols else name
                for name in self.schema.names
            )
        )

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append rows, unless a write with this ID has already been committed."""
        commit_marker = self._append(df, write_id or uuid.uuid4().hex)
        if not write_id:
            commit_marker.discard()

    def append_parts(self, df: DataFrame, write_ids: Mapping[int, str]) -> None:
        """Split `df` by its extra `part` column and append each part in order under its own ID. Scans `df` once."""
        self._finish_appends()
        if not (
            pending_parts := [
                part
                for part, write_id in write_ids.items()
                if not self._receipt(write_id).exists()
            ]
        ):
            return
        df = conform_to_schema(
            df, StructType([*self.schema, *build_schema(part=BIGINT)])
        ).filter(F.col("part").isin(pending_parts))
        staging_dir = self.location.staging()
        partition_cols = ["part", *self.partition_by]
        self._write_folders(
            df.hint("rebalance", *partition_cols), staging_dir.location, partition_cols
        )
        for part in pending_parts:
            self._commit_append(
                self._split_off(staging_dir.location, part), write_ids[part]
            )
        staging_dir.discard()

    def batch_appender(self) -> Callable[[DataFrame, str], None]:
        """Return an `append` function for the micro-batches of a single stream.

        Only the latest batch can be retried, so older commit markers are deleted.
        """
        commit_markers: list[OwnFolder] = []

        def append_batch(df: DataFrame, write_id: str) -> None:
            if commit_marker := self._append(df, write_id):
                commit_markers.append(commit_marker)
            while len(commit_markers) > 1:
                commit_markers.pop(0).discard()

        return append_batch

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.recover()
        if self.location.is_empty():
            self.append(df)
        else:
            self.swap_in(self.stage(self.balanced(df)), {})

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions are written as one file and large ones as several."""
        df = conform_to_schema(df, self.schema)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def stage(self, df: DataFrame) -> "PartitionedTable":
        """Write `df`, without repartitioning, to a hidden staging table with the same layout."""
        data_dir = self._write(df).location / "rows"
        return PartitionedTable(
            self.spark, data_dir.path, self.schema, self.partition_by, self.encoding
        )

    def swap_in(
        self,
        staging_table: "PartitionedTable",
        expected_fingerprints: Mapping[str, int],
    ) -> None:
        """Replace existing partitions with the staged ones.

        A partition in `expected_fingerprints` is left unchanged if its fingerprint no longer matches. If it
        matches, it is swapped out even when no replacement is staged. Reads fail until the swap completes.
        """
        if not self.pending_removals.is_empty():
            raise RuntimeError(
                f"finish the expiry in {self.pending_removals.path} before its files are replaced"
            )
        self.finish_swaps()
        write_dir = staging_table.location.parent
        (write_dir / "expected.json").write_json(dict(expected_fingerprints))
        write_dir.move_to(self.location / "_swapping" / write_dir.name)
        self.finish_swaps()

    def recover(self) -> None:
        """Complete writes that were interrupted after being committed. Must not run concurrently with a writer."""
        self.finish_swaps()
        self._finish_appends()

    def finish_swaps(self) -> None:
        """Complete all committed partition swaps. Concurrent appends are allowed."""
        for write_id in (self.location / "_swapping").names():
            self._swap(
                self.location / "_swapping" / write_id,
                self.location / "_replaced" / write_id,
            )

    def set_aside_leftovers(self, target: Location) -> None:
        """Move the hidden directories of replaced, expired and uncommitted files to `target`.

        Must not run concurrently with a writer.
        """
        for name in ("_replaced", "_expired", "_staging"):
            if (self.location / name).exists():
                (self.location / name).move_to(
                    target / f"{name[1:]}-{uuid.uuid4().hex}"
                )

    def _write(self, df: DataFrame) -> OwnFolder:
        write_dir = self.location.staging()
        self._write_folders(
            df.select(*self.schema.names),
            write_dir.location / "rows",
            self.partition_by,
        )
        return write_dir

    def _write_folders(
        self, df: DataFrame, staging_dir: Location, partition_by: Sequence[str]
    ) -> None:
        conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        num_partitions = max(
            _MIN_SHUFFLE_PARTITIONS,
            int(self.spark.conf.get(conf_key, None) or shuffle_width(self.spark)),
        )
        with settings(
            df.sparkSession, {conf_key: str(num_partitions)} if partition_by else {}
        ):
            write_partitioned_parquet(df, staging_dir, partition_by, **self.encoding)

    def _split_off(self, staging_dir: Location, part: int) -> OwnFolder:
        """Move one part of a staged write into its own staging directory."""
        write_dir = self.location.staging()
        part_dir = staging_dir / f"part={part}"

        # A task uses the same file name in every part, so the names would collide in the target partition.
        def add_part_suffix(file: str) -> None:
            (part_dir / file).rename(
                part_dir / f"{file.removesuffix('.parquet')}.{part}.parquet"
            )

        part_dir.create_folder()
        for_each_path(add_part_suffix, part_dir.descendants(len(self.partition_by) + 1))
        part_dir.move_to(write_dir.location / "rows")
        return write_dir

    def _append(self, df: DataFrame, write_id: str) -> OwnFolder | None:
        """Append rows and return the commit marker (the emptied write directory), or None if already committed."""
        self._finish_appends()
        if self._receipt(write_id).exists():
            return None
        return self._commit_append(self._write(self.balanced(df)), write_id)

    def _commit_append(self, write_dir: OwnFolder, write_id: str) -> OwnFolder:
        write_dir.move_to(self.location / "_appending" / write_id)
        self._move_files_in(write_dir.location)
        write_dir.move_to(self._receipt(write_id))
        return write_dir

    def _finish_appends(self) -> None:
        for write_id in (self.location / "_appending").names():
            write_dir = self.location / "_appending" / write_id
            self._move_files_in(write_dir)
            write_dir.move_to(self._receipt(write_id))

    def _move_files_in(self, write_dir: Location) -> None:
        (write_dir / "rows").merge_into(self.location, len(self.partition_by))

    def _swap(self, write_dir: Location, replaced_dir: Location) -> None:
        expected_fingerprints = (write_dir / "expected.json").read_json()

        def swap_partition(folder: str) -> None:
            staged = write_dir / "rows" / folder
            current = self.location / folder
            backup = replaced_dir / folder
            if current.exists() and not backup.exists():
                current.move_to(backup)
            # Check the fingerprint after the move, when concurrent appends can no longer add files.
            if (
                folder in expected_fingerprints
                and fingerprint(backup.names()) != expected_fingerprints[folder]
            ):
                current.create_folder()
                backup.merge_into(current)
            elif current.exists():
                staged.merge_into(current)
            elif staged.exists():
                current.parent.create_folder()
                staged.rename_folder(current)

        for_each_path(
            swap_partition,
            sorted(
                {
                    *expected_fingerprints,
                    *(write_dir / "rows").descendants(len(self.partition_by)),
                }
            ),
        )
        write_dir.move_to(replaced_dir / "_write")

    def _receipt(self, write_id: str) -> Location:
        return self.location / "_appended" / write_id


def open_activity_archive(
    spark: SparkSession, path: str, partitioned: bool = True
) -> PartitionedTable:
    """Open the archive of parsed activity, which the speed layer writes and the batch layer reads.

    A live archive is partitioned, while the archive in a dataset is not.
    """
    return PartitionedTable(
        spark,
        path,
        ACTIVITY_SCHEMA,
        ARCHIVE_PARTITION_COLUMNS if partitioned else (),
        _ARCHIVE_ENCODING,
    )
