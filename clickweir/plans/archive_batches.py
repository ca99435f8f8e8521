"""Audit and deduplicate the archive, using offset ranges to detect missing, replayed and duplicated batches."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import sum_columns
from clickweir.functions.numbers import (
    floor_div,
    non_negative_difference,
    saturating_subtract,
    to_int64,
)
from clickweir.functions.sql import int64_sql
from clickweir.operators.joins import lookup_join
from clickweir.operators.ordering import with_prefix_max
from clickweir.runtime import materialize, scratch_dir
from clickweir.schemas import ACTIVITY_SCHEMA, LOG_PARTITION_KEY
from clickweir.sources.datasets import read_table
from clickweir.storage.partitioned import (
    ARCHIVE_PARTITION_COLUMNS,
    PartitionedTable,
    open_activity_archive,
)

BATCH_KEY = (*LOG_PARTITION_KEY, "first", "until")

_OFFSETS_PER_BLOCK = 2**14

RANGED_ACTIVITY_SQL = f"""(
    SELECT *, {int64_sql("from_offset")} AS low, {int64_sql("until_offset")} AS high FROM stored_activity)"""
_BATCHES_SQL = f"""(
    SELECT topic, log_partition, low, high, count(*) AS row_count FROM {RANGED_ACTIVITY_SQL}
    WHERE low IS NOT NULL AND high IS NOT NULL GROUP BY ALL)"""


class OffsetsChangedError(RuntimeError):
    """Raised when a rewritten archive would make the speed layer resume from different offsets."""


def with_offset_range(activity: DataFrame) -> DataFrame:
    """Parse each row's batch offset range into the integer columns `first` and `until`, null if unparseable."""
    return activity.withColumns(
        {
            "first": to_int64(F.col("from_offset")),
            "until": to_int64(F.col("until_offset")),
        }
    )


def _count_batch_rows(activity: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count the rows in each batch. The result is materialized so that validation scans the archive only once."""
    counts = (
        with_offset_range(activity)
        .groupBy(*BATCH_KEY, *extra_group_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return materialize(counts, "batches")


def _with_coverage(batches: DataFrame, same_start: Column) -> DataFrame:
    """Drop unparseable batches and add `covered`, the maximum end offset of preceding batches in the log partition."""
    block = floor_div(F.col("first"), _OFFSETS_PER_BLOCK)
    return with_prefix_max(
        batches.dropna(),
        "covered",
        F.col("until"),
        LOG_PARTITION_KEY,
        ["first", same_start],
        block,
    )


def _surplus_rows() -> Column:
    return non_negative_difference(
        F.col("row_count"), saturating_subtract(F.col("until"), F.col("first"))
    )


def audit_offsets(activity: DataFrame) -> DataFrame:
    """Return the batches that follow an offset gap, overlap earlier batches, or have more rows than offsets."""
    from_offset = F.col("first")
    until_offset = F.col("until")
    covered_until = F.coalesce("covered", "first")
    return (
        _with_coverage(_count_batch_rows(activity), same_start=until_offset.asc())
        .select(
            *LOG_PARTITION_KEY,
            from_offset.alias("from_offset"),
            until_offset.alias("until_offset"),
            "row_count",
            non_negative_difference(from_offset, covered_until).alias("missing_before"),
            non_negative_difference(
                F.least(covered_until, until_offset), from_offset
            ).alias("overlapping"),
            _surplus_rows().alias("surplus_rows"),
        )
        .filter(F.greatest("missing_before", "overlapping", "surplus_rows") > 0)
    )


def archive_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive for skipped messages, overlapping batches and batches stored more than once."""
    return audit_offsets(read_table(spark, data_dir, "stored_activity"))


ARCHIVE_OFFSET_AUDIT_SQL = f"""
SELECT topic, log_partition, low AS from_offset, high AS until_offset, row_count,
       greatest(low - covered, 0) AS missing_before, greatest(least(covered, high) - low, 0) AS overlapping,
       greatest(row_count - (high - low), 0) AS surplus_rows
FROM (SELECT *, coalesce(max(high) OVER (PARTITION BY topic, log_partition ORDER BY low, high
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), low) AS covered
      FROM {_BATCHES_SQL})
WHERE missing_before > 0 OR overlapping > 0 OR surplus_rows > 0
"""


def remove_replays(activity: DataFrame, target_table: PartitionedTable) -> DataFrame:
    """Write the activity to a new archive without duplicates caused by restarts; return row counts per partition.

    Rows have no ID and identical rows can be distinct hits, so duplicates are detected from offsets alone: a batch
    is dropped if another batch contains its range, and deduplicated if it has more rows than offsets.
    """
    # Join rows to their batches on the raw offset strings to avoid parsing them again for every row.
    raw_key_cols = ["from_offset", "until_offset", "timestamp_hour"]
    batch_counts = _count_batch_rows(activity, *raw_key_cols)
    invalid_batches = _find_invalid_batches(
        batch_counts.groupBy(*BATCH_KEY).agg(*sum_columns("row_count"))
    )
    invalid_counts = materialize(
        batch_counts.join(invalid_batches, list(BATCH_KEY)).drop("first", "until"),
        "flawed-batches",
    )
    flagged_df = lookup_join(
        activity, invalid_counts, [*LOG_PARTITION_KEY, *raw_key_cols], "left"
    )
    valid_df = flagged_df.filter(F.col("flaw").isNull()).select(*ACTIVITY_SCHEMA.names)
    deduplicated_df = (
        flagged_df.filter(F.col("flaw") == "repeated")
        .select(*ACTIVITY_SCHEMA.names)
        .distinct()
    )
    target_table.append(
        valid_df.unionByName(deduplicated_df), write_id="replay-cleanup"
    )

    partition_totals = materialize(
        _compute_partition_totals(batch_counts, invalid_counts, target_table.read()),
        "cleanup-report",
    )
    offset_checks = partition_totals.groupBy(*LOG_PARTITION_KEY).agg(
        F.max("until").eqNullSafe(F.max("kept_until")).alias("unchanged")
    )
    if mismatch := offset_checks.filter(~F.col("unchanged")).first():
        raise OffsetsChangedError(
            f"{target_table.location.path} does not end where the archive ends: {mismatch}"
        )
    duplicate_count = F.col("row_count") - F.col("kept_rows") - F.col("superseded_rows")
    return partition_totals.select(
        *ARCHIVE_PARTITION_COLUMNS,
        "kept_rows",
        "superseded_rows",
        duplicate_count.alias("repeated_rows"),
    )


def _compute_partition_totals(
    batch_counts: DataFrame, invalid_counts: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    """Return each archive partition's row count and maximum offset before and after cleanup, and rows superseded."""
    metric_dfs = [
        batch_counts.select(*ARCHIVE_PARTITION_COLUMNS, "row_count", "until"),
        invalid_counts.filter(F.col("flaw") == "superseded").selectExpr(
            *ARCHIVE_PARTITION_COLUMNS, "row_count AS superseded_rows"
        ),
        with_offset_range(cleaned_df).selectExpr(
            *ARCHIVE_PARTITION_COLUMNS, "1 AS kept_rows", "until AS kept_until"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "kept_rows", "superseded_rows")
            ),
            *(F.max(name).alias(name) for name in ("until", "kept_until")),
        )
    )


def _find_invalid_batches(batches: DataFrame) -> DataFrame:
    reason = F.when(F.col("covered") >= F.col("until"), "superseded").when(
        _surplus_rows() > 0, "repeated"
    )
    # Break ties on start offset by descending end offset, so a batch always sorts before those it contains.
    return (
        _with_coverage(batches, same_start=F.desc("until"))
        .select(*BATCH_KEY, reason.alias("flaw"))
        .dropna()
    )


def archive_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive without replayed batches, and report the retained and removed row counts per partition."""
    target_table = open_activity_archive(
        spark, scratch_dir(spark, "archive"), partitioned=False
    )
    return remove_replays(read_table(spark, data_dir, "stored_activity"), target_table)


ARCHIVE_REPLAY_CLEANUP_SQL = f"""
WITH batches AS {_BATCHES_SQL},
judged AS (
    SELECT *, row_count > high - low AS overfull,
           high < max(high) OVER (PARTITION BY topic, log_partition, low)
           OR high <= max(high) OVER (PARTITION BY topic, log_partition ORDER BY low
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS superseded
    FROM batches),
distinct_rows AS (SELECT *, count(*) AS copies FROM {RANGED_ACTIVITY_SQL} GROUP BY ALL)
SELECT topic, log_partition, timestamp_hour,
       sum(CASE WHEN superseded THEN 0 WHEN overfull THEN 1 ELSE copies END)::BIGINT AS kept_rows,
       sum(CASE WHEN superseded THEN copies ELSE 0 END)::BIGINT AS superseded_rows,
       sum(CASE WHEN superseded THEN 0 WHEN overfull THEN copies - 1 ELSE 0 END)::BIGINT AS repeated_rows
FROM distinct_rows LEFT JOIN judged USING (topic, log_partition, low, high)
GROUP BY ALL
"""
