"""Compact the small files that frequent appends create in the archive."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import batched, chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.clock import ALL_TIME, LOOKBACK_WINDOW, to_epoch_ms
from clickweir.functions.hits import sum_columns
from clickweir.runtime import (
    collect_bounded,
    create_literal_df,
    scratch_dir,
    shuffle_width,
)
from clickweir.schemas import LOG_PARTITION_KEY
from clickweir.sources.datasets import ARCHIVE_AS_OF, read_table
from clickweir.sources.offsets import materialize_partition_rows
from clickweir.storage.partitioned import (
    FOLDERS_PER_STEP,
    PartitionedTable,
    open_activity_archive,
    compute_fingerprint,
    file_metadata_on_first_row,
)

TARGET_FILE_BYTES = 128 * 2**20
# Each task sorts its rows by partition folder, which takes about ten times their on-disk size in memory.
_TASK_BYTES = 16 * 2**20
# Each task adds a separate scan to the write's query plan.
_TASKS_PER_WRITE = 128


class RowCountMismatchError(RuntimeError):
    """Raised when the row count of the compacted files differs from that of the original files."""


def closed_hours(
    as_of: datetime | None = None, look_back: timedelta = LOOKBACK_WINDOW
) -> range:
    """Return the epoch-ms range that precedes the batch layer's lookback window at `as_of` (default: now)."""
    return range(ALL_TIME.start, to_epoch_ms((as_of or datetime.now(UTC)) - look_back))


def compact(
    table: PartitionedTable,
    closed_range: range,
    target_bytes: int = TARGET_FILE_BYTES,
    step: int = FOLDERS_PER_STEP,
) -> int:
    """Compact the partition folders in `closed_range` to files of about `target_bytes`; return the folder count.

    Processes `step` folders at a time. Already compact folders are skipped and not counted, so a rerun does
    only the remaining work. Large folders are written by several tasks. A folder that receives a late
    append during compaction is deferred to the next run.
    """
    table.finish_swaps()
    num_compacted = 0
    for folders in batched(table.folders(closed_range), step):
        file_counts = _compact_folders(table, folders, target_bytes)
        num_compacted += len(file_counts)
        # Tiny files are mostly overhead, which inflates the size estimate, so another pass may need fewer files.
        while multi_file_folders := [
            folder for folder, count in file_counts.items() if count > 1
        ]:
            file_counts = _compact_folders(table, multi_file_folders, target_bytes)
    return num_compacted


def _compact_folders(
    table: PartitionedTable, folders: Sequence[str], target_bytes: int
) -> dict[str, int]:
    """Rewrite the folders that have more files than their size requires, and return each one's new file count."""
    fragmented = _find_fragmented_folders(table, folders, target_bytes)
    folder_stats = collect_bounded(fragmented, len(folders), "folders")

    # A folder that compacts to one file is read and written by the same task, which avoids a shuffle.
    small_folders = [stats for stats in folder_stats if stats.new_files == 1]
    for tasks in batched(
        _assign_folders_to_tasks(
            small_folders, table.spark.sparkContext.defaultParallelism
        ),
        _TASKS_PER_WRITE,
    ):
        df = table.read_in_tasks([stats.folder for stats in task] for task in tasks)
        _replace(table, df, list(chain(*tasks)))
    if large_folders := [stats for stats in folder_stats if stats.new_files > 1]:
        _replace(
            table,
            _repartition_folders(table, large_folders, fragmented.schema),
            large_folders,
        )
    return {stats.folder: stats.new_files for stats in folder_stats}


def _find_fragmented_folders(
    table: PartitionedTable, folders: Sequence[str], target_bytes: int
) -> DataFrame:
    df = table.read_folders(folders)
    by_file = df.groupBy(
        *table.partition_by,
        file_metadata_on_first_row("file_path"),
        file_metadata_on_first_row("file_size"),
    )
    return (
        by_file.agg(F.count("*").alias("row_count"))
        .groupBy(*table.partition_by)
        .agg(
            F.max(table.folder_of("file_path")).alias("folder"),
            *sum_columns("row_count", "file_size"),
            F.count("file_path").alias("old_files"),
            compute_fingerprint("file_path"),
        )
        .withColumn("new_files", F.ceil(F.col("file_size") / target_bytes))
        .filter(F.col("old_files") > F.col("new_files"))
    )


def _assign_folders_to_tasks(
    folder_stats: Sequence[Row], num_cores: int
) -> list[list[Row]]:
    """Assign folders round-robin by size to balance tasks, using enough tasks per core to keep each one small."""
    by_size = sorted(folder_stats, key=lambda stats: -stats.file_size)
    num_tasks = min(
        len(by_size),
        num_cores
        * math.ceil(
            sum(stats.file_size for stats in by_size) / (num_cores * _TASK_BYTES)
        ),
    )
    return [by_size[task_id::num_tasks] for task_id in range(num_tasks)]


def _repartition_folders(
    table: PartitionedTable, folder_stats: Sequence[Row], schema: StructType
) -> DataFrame:
    """Read the folders and distribute each one's rows over consecutive Spark partitions, one per output file."""
    partition_cols = table.partition_by
    stats_df = create_literal_df(table.spark, folder_stats, schema)
    df = table.read_folders([stats.folder for stats in folder_stats])
    df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    salted_hash = F.hash(*partition_cols) + F.pmod(
        F.xxhash64("file_path", "row_index"), F.col("new_files")
    )
    num_partitions = max(
        shuffle_width(table.spark), sum(stats.new_files for stats in folder_stats)
    )
    joined = df.join(
        F.broadcast(stats_df.select(*partition_cols, "new_files")), partition_cols
    )
    return joined.repartitionById(
        num_partitions, F.pmod(salted_hash, F.lit(num_partitions)).cast("int")
    )


def _replace(
    table: PartitionedTable, df: DataFrame, folder_stats: Sequence[Row]
) -> None:
    """Stage the rewritten folders, and swap them in only if every folder's row count is unchanged."""
    partition_cols = table.partition_by
    staged = table.stage(df)
    count_rows = collect_bounded(
        staged.read().groupBy(*partition_cols).count(), len(folder_stats), "folders"
    )
    staged_counts = {row[:-1]: row[-1] for row in count_rows}
    for stats in folder_stats:
        if staged_counts.get(stats[: len(partition_cols)]) != stats.row_count:
            raise RowCountMismatchError(
                f"nothing was replaced, because a compacted folder is incomplete: {stats}"
            )
    table.swap_in(staged, {stats.folder: stats.fingerprint for stats in folder_stats})


def get_folder_stats(archive: PartitionedTable, closed_range: range) -> DataFrame:
    """Count the rows, distinct products and data files in each partition folder."""
    # An archive that has never had a row has no files, so the `_metadata` column is unavailable.
    is_first_in_file = (
        F.lit(False)
        if archive.location.is_empty()
        else F.col("_metadata.row_index") == 0
    )
    is_closed = F.col("timestamp_hour").between(
        closed_range.start, closed_range.stop - 1
    )
    by_folder = archive.read().groupBy(*archive.partition_by, is_closed.alias("closed"))
    return by_folder.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product").alias("products"),
        F.count_if(is_first_in_file).alias("file_count"),
    )


def restore_archive(
    saved_activity: DataFrame, archive: PartitionedTable, appends: int = 3
) -> None:
    """Load saved activity into a new archive in offset order, split across several appends.

    Each append writes the next offset range of every log partition. A rerun skips completed appends.
    """
    offset = F.col("from_offset").try_cast("double")
    offset_ranges = materialize_partition_rows(
        saved_activity.groupBy(*LOG_PARTITION_KEY).agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        )
    )
    offset_bucket = F.least(
        F.width_bucket(offset, "low", "high", appends), F.lit(appends)
    )
    joined = saved_activity.join(F.broadcast(offset_ranges), list(LOG_PARTITION_KEY))
    write_ids = {
        bucket: f"restore-{bucket}-of-{appends}" for bucket in range(1, appends + 1)
    }
    archive.append_parts(joined.withColumn("part", offset_bucket), write_ids)


def archive_compaction(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Restore the saved activity as a partitioned archive, compact its closed hours, and return folder statistics."""
    archive = open_activity_archive(spark, scratch_dir(spark, "archive"))
    restore_archive(read_table(spark, data_dir, "stored_activity"), archive)
    closed_range = closed_hours(as_of)
    compact(archive, closed_range)
    return get_folder_stats(archive, closed_range)
