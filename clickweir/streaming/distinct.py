"""Streaming message deduplication and approximate distinct visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR_MS
from clickweir.functions.hits import visitor_sketch
from clickweir.functions.numbers import floor_div
from clickweir.functions.sql import hourly_counts_sql, parsed_lines_sql
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import count_actions
from clickweir.runtime import cached
from clickweir.schemas import (
    BIGINT,
    LOG_PARTITION_KEY,
    PRODUCT_HOUR_KEY,
    TEXT,
    build_schema,
)
from clickweir.sources.datasets import stream_table
from clickweir.sources.message_log import open_recorded_log
from clickweir.storage.keyed import KeyedTable, Table, TableSpec
from clickweir.storage.periods import MergeSpec
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming.folds import merge_and_publish_totals, build_hourly_sum_spec
from clickweir.streaming.job import StreamJob, drain_into_table

VISITOR_ESTIMATES = TableSpec(
    "visitor_estimates",
    build_schema(product=TEXT, timestamp_hour=BIGINT, approx_visitors=BIGINT),
    PRODUCT_HOUR_KEY,
)

# Each bitmap covers 64 consecutive offsets of a log partition, limited to messages with the same arrival hour.
_OFFSET_BITMAP_KEY = (*LOG_PARTITION_KEY, "arrival_hour", "stretch")
_OFFSET_BITMAP_SCHEMA = build_schema(
    topic=TEXT, log_partition=BIGINT, arrival_hour=BIGINT, stretch=BIGINT, seen=BIGINT
)


def _merge_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_OFFSET_BITMAP_KEY).agg(F.bit_or("seen").alias("seen"))


def start_deduplicated_counts(
    job: StreamJob, messages: DataFrame, serving_table: Table
) -> None:
    """Maintain running counts deduplicated by log offset, however often or late a message is redelivered.

    Each processed offset is tracked as one bit in a bitmap. Duplicates retain the original arrival time, so a
    batch reads only the bitmaps for its own arrival hours.
    """
    totals = job.state_table(build_hourly_sum_spec(serving_table.spec))
    seen_offsets = job.state_table(
        MergeSpec(
            "seen_positions",
            _OFFSET_BITMAP_SCHEMA,
            _OFFSET_BITMAP_KEY,
            _merge_bitmaps,
            F.col("arrival_hour"),
        )
    )

    def count_new_messages(batch: DataFrame, write_id: str) -> None:
        with cached(batch.distinct()) as distinct_messages:
            with_bitmaps = distinct_messages.join(
                seen_offsets.related(distinct_messages),
                list(_OFFSET_BITMAP_KEY),
                "left",
            )
            merge_and_publish_totals(
                count_actions(with_bitmaps.filter("coalesce(seen & bit, 0) = 0")),
                totals,
                serving_table,
                write_id,
            )
            # Record the offsets last so that a retry identifies the same messages as new.
            seen_offsets.add(
                distinct_messages.withColumnRenamed("bit", "seen"), write_id
            )

    activity = parse_lines(messages).select(
        *LOG_PARTITION_KEY,
        floor_div(F.unix_millis("arrived_at"), HOUR_MS).alias("arrival_hour"),
        F.shiftright("log_offset", 6).alias("stretch"),
        F.expr("shiftleft(1L, int(log_offset & 63)) AS bit"),
        *PRODUCT_HOUR_KEY,
        "action",
    )
    job.for_each_batch(
        "deduplicated_totals", activity, count_new_messages, writes=serving_table
    )


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts per product and hour, ignoring duplicate deliveries."""
    totals = KeyedTable.scratch(spark, SPEED_ACTIVITY)
    with StreamJob.one_off(spark) as job:
        start_deduplicated_counts(
            job, open_recorded_log(spark, data_dir).stream(), totals
        )
    return totals.read()


STREAM_DEDUPLICATED_COUNTS_SQL = hourly_counts_sql(
    parsed_lines_sql("(SELECT DISTINCT * FROM weblog_messages)")
)


def visitor_estimates(messages: DataFrame) -> DataFrame:
    """Return a running estimate of distinct visitors per product and hour, using one HLL sketch of state per key."""
    estimate = F.hll_sketch_estimate(visitor_sketch()).alias("approx_visitors")
    return parse_lines(messages).groupBy(*PRODUCT_HOUR_KEY).agg(estimate)


def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors in the speed layer using bounded state per key."""
    return drain_into_table(
        visitor_estimates(stream_table(spark, data_dir, "weblog_messages")),
        VISITOR_ESTIMATES,
    )
