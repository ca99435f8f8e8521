"""Offset tracking for message logs: starting offsets per partition and the ranges consumed by each batch."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import sum_columns
from clickweir.functions.numbers import to_int64
from clickweir.runtime import collect_bounded, create_literal_df
from clickweir.schemas import BIGINT, LOG_PARTITION_KEY, TEXT, build_schema
from clickweir.storage.partitioned import PartitionedTable

# Offsets by topic and partition number. Serialized as JSON, this matches the Kafka source's `startingOffsets`.
Offsets = dict[str, dict[str, int]]

# The partition count is configured and doesn't grow with the data. This limit keeps one row per partition safe to broadcast.
MAX_LOG_PARTITIONS = 500_000

_SAVED_OFFSETS_NAME = "_offsets"


def _collect_partition_rows(df: DataFrame) -> list[Row]:
    return collect_bounded(df, MAX_LOG_PARTITIONS, "log partitions")


def materialize_partition_rows(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with one row per log partition, and check that it is small enough to broadcast."""
    return create_literal_df(df.sparkSession, _collect_partition_rows(df), df.schema)


def to_offsets(df: DataFrame) -> Offsets:
    """Collect (topic, partition, offset) rows into `Offsets`, omitting partitions with a null offset."""
    offsets: Offsets = defaultdict(dict)
    for topic, partition, offset in _collect_partition_rows(df):
        if offset is not None:
            offsets[topic][str(partition)] = offset
    return dict(offsets)


def offsets_to_df(spark: SparkSession, offsets: Offsets) -> DataFrame:
    """Convert offsets to a DataFrame of `topic`, `log_partition` and `start_offset`."""
    rows = [
        (topic, int(partition), offset)
        for topic, topic_offsets in offsets.items()
        for partition, offset in topic_offsets.items()
    ]
    return create_literal_df(
        spark, rows, build_schema(topic=TEXT, log_partition=BIGINT, start_offset=BIGINT)
    )


def compute_resume_offsets(activity: DataFrame) -> DataFrame:
    """Compute each archived partition's `resume_offset` as its maximum `until_offset`, compared numerically.

    `until_offset` is exclusive, so this is the first offset that has not been archived.
    """
    return activity.groupBy(*LOG_PARTITION_KEY).agg(
        F.max(to_int64(F.col("until_offset"))).alias("resume_offset")
    )


def collect_resume_offsets(activity: DataFrame) -> Offsets:
    """Collect the result of `compute_resume_offsets` into `Offsets`."""
    return to_offsets(compute_resume_offsets(activity))


def _union_saved_offsets(activity: DataFrame, archive: PartitionedTable) -> DataFrame:
    offsets_dir = archive.location / _SAVED_OFFSETS_NAME
    saved_offsets = offsets_to_df(
        archive.spark,
        (offsets_dir / names[-1]).read_json() if (names := offsets_dir.names()) else {},
    )
    return activity.select(*LOG_PARTITION_KEY, "until_offset").union(
        saved_offsets.selectExpr(*LOG_PARTITION_KEY, "string(start_offset)")
    )


def read_archived_ranges(archive: PartitionedTable) -> DataFrame:
    """Return the partition and `until_offset` of everything an archive has consumed, including rows since removed."""
    return _union_saved_offsets(archive.read(), archive)


def get_archive_offsets(archive: PartitionedTable) -> Offsets:
    """Return the offsets from which a stream should resume writing to an archive."""
    return collect_resume_offsets(read_archived_ranges(archive))


def save_resume_offsets(archive: PartitionedTable, activity: DataFrame) -> None:
    """Save resume offsets for `activity`, so its rows are not consumed again even if they are not in the archive."""
    offsets_dir = archive.location / _SAVED_OFFSETS_NAME
    (offsets_dir / f"{len(offsets_dir.names()):09}.json").remember(
        lambda: collect_resume_offsets(_union_saved_offsets(activity, archive))
    )


def with_start_offset(df: DataFrame, offsets: Offsets) -> DataFrame:
    """Add the `start_offset` of each row's partition, or null if the partition has none."""
    return df.join(
        F.broadcast(offsets_to_df(df.sparkSession, offsets)),
        list(LOG_PARTITION_KEY),
        "left",
    )


def filter_from_offsets(messages: DataFrame, offsets: Offsets) -> DataFrame:
    """Keep messages at or after their partition's starting offset. Partitions not in `offsets` are not filtered."""
    if not offsets:
        return messages
    is_pending = F.col("start_offset").isNull() | (
        F.col("log_offset") >= F.col("start_offset")
    )
    return (
        with_start_offset(messages, offsets)
        .filter(is_pending)
        .select(*messages.columns)
    )


def with_offset_range(batch: DataFrame) -> DataFrame:
    """Add the batch's offset range for each message's partition, as `from_offset` and an exclusive `until_offset`."""
    offset_ranges = batch.groupBy(*LOG_PARTITION_KEY).agg(
        F.min("log_offset").alias("from_offset"),
        (F.max("log_offset") + 1).alias("until_offset"),
    )
    return batch.join(
        F.broadcast(materialize_partition_rows(offset_ranges)), list(LOG_PARTITION_KEY)
    )


def summarize_offsets(messages: DataFrame, group_column: str) -> DataFrame:
    """Compute the offset range, distinct `messages`, `deliveries` and `first_at` per partition and `group_column`.

    Distinct offsets are counted with 64-bit bitmaps, so only one row per 64 messages is shuffled.
    """
    offset = F.col("log_offset")
    bitmap_stats = messages.groupBy(
        *LOG_PARTITION_KEY, group_column, F.shiftright(offset, 6)
    ).agg(
        F.min(offset).alias("least"),
        F.max(offset).alias("greatest"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(log_offset & 63))"))).alias(
            "messages"
        ),
        F.count("*").alias("deliveries"),
        F.min("arrived_at").alias("first_at"),
    )
    return bitmap_stats.groupBy(*LOG_PARTITION_KEY, group_column).agg(
        F.min("least").alias("from_offset"),
        (F.max("greatest") + 1).alias("until_offset"),
        *sum_columns("messages", "deliveries"),
        F.min("first_at").alias("first_at"),
    )
