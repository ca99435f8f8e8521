"""Expire old raw activity from the archive while preserving its daily totals and offsets."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import ALL_TIME, DAY_MS, to_epoch_ms, utc_date
from clickweir.functions.hits import action_counts, sum_columns
from clickweir.functions.sql import ACTION_COUNTS_SQL, utc_date_sql
from clickweir.runtime import scratch_dir
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    COUNT_COLUMN_NAMES,
    DATE,
    TEXT,
    build_schema,
)
from clickweir.sources.datasets import ARCHIVE_AS_OF, copy_saved_archive
from clickweir.sources.offsets import save_resume_offsets
from clickweir.storage.partitioned import FOLDERS_PER_STEP, PartitionedTable
from clickweir.storage.paths import Location, for_each_path

RETENTION_DAYS = 3

DAILY_SUMMARY_SCHEMA = build_schema(
    product=TEXT, activity_date=DATE, hits=BIGINT, **COUNT_COLUMN_TYPES
)
_PRODUCT_DAY_KEY = ("product", "activity_date")


def open_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of expired activity totals. Each expiry step appends its own rows, so sum them per day."""
    return PartitionedTable(spark, path, DAILY_SUMMARY_SCHEMA, ())


def compute_daily_totals(activity: DataFrame) -> DataFrame:
    """Count hits and actions per product and UTC date."""
    by_day = activity.groupBy(
        "product", utc_date(F.col("timestamp_hour")).alias("activity_date")
    )
    return by_day.agg(F.count("*").alias("hits"), *action_counts())


def expire(
    archive: PartitionedTable,
    summary: PartitionedTable,
    as_of: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Summarize and remove partitions older than the retention window, and return the number removed.

    The window covers the last `retention_days` UTC dates up to and including `as_of`.

    Each step writes a file manifest, appends those files' totals exactly once, and then moves only those
    files to the archive's hidden `_expired` directory, for the operator to delete or move to cheaper
    storage. A rerun therefore completes an interrupted step, and rows archived late wait for the next run.
    """
    cutoff_ms = (
        to_epoch_ms(as_of or datetime.now(UTC)) // DAY_MS + 1 - retention_days
    ) * DAY_MS
    archive.finish_swaps()
    pending_dir = archive.pending_removals
    expired_count = 0
    for name in pending_dir.names():
        _finish_step(pending_dir / name, archive, summary)
    for folders in batched(
        archive.folders(range(ALL_TIME.start, cutoff_ms)), FOLDERS_PER_STEP
    ):
        manifest = pending_dir / f"{uuid.uuid4().hex}.json"
        manifest.remember(partial(_list_files_by_folder, archive, folders))
        _finish_step(manifest, archive, summary)
        expired_count += len(folders)
    return expired_count


def _list_files_by_folder(
    archive: PartitionedTable, folders: Sequence[str]
) -> dict[str, list[str]]:
    return dict(
        zip(
            folders,
            for_each_path(lambda folder: (archive.location / folder).names(), folders),
            strict=True,
        )
    )


def _finish_step(
    manifest: Location, archive: PartitionedTable, summary: PartitionedTable
) -> None:
    files = manifest.read_json()
    step_id = manifest.name.removesuffix(".json")
    target_dir = archive.location / "_expired" / step_id
    # The first move creates the target directory, so if it exists the totals and offsets are already committed.
    if not target_dir.exists():
        activity = archive.read_folders(
            [f"{folder}/{name}" for folder, names in files.items() for name in names]
        )
        save_resume_offsets(archive, activity)
        summary.append(compute_daily_totals(activity), step_id)

    def move_to_expired(folder: str) -> None:
        source = archive.location / folder
        destination = target_dir / folder
        if not destination.exists():
            source.move_to(destination)
        for late_file in set(destination.names()) - set(files[folder]):
            (destination / late_file).move_to(source / late_file)

    for_each_path(move_to_expired, list(files))
    manifest.move_to(target_dir / "_files.json")


def history(archive: PartitionedTable, summary: PartitionedTable) -> DataFrame:
    """Return all-time daily totals. `tier` is `summary` if any of the day's rows have expired, else `archive`."""
    expired = summary.read().withColumn("tier", F.lit("summary"))
    retained = compute_daily_totals(archive.read())
    combined = expired.unionByName(retained.withColumn("tier", F.lit("archive")))
    return combined.groupBy(*_PRODUCT_DAY_KEY).agg(
        F.max("tier").alias("tier"), *sum_columns("hits", *COUNT_COLUMN_NAMES)
    )


def archive_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Apply three-day retention to a copy of the archive and return each product's daily totals."""
    archive = copy_saved_archive(spark, data_dir)
    summary = open_summary_table(spark, scratch_dir(spark, "summary"))
    expire(archive, summary, as_of)
    return history(archive, summary)


ARCHIVE_RETENTION_SQL = f"""
SELECT product, {utc_date_sql("timestamp_hour")} AS activity_date,
       if(timestamp_hour < 1677456000000, 'summary', 'archive') AS tier, count(*) AS hits, {ACTION_COUNTS_SQL}
FROM stored_activity GROUP BY ALL
"""
