"""Batch queries over the message log: parsing, duplicate detection, offset ranges and consumer lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import BATCH_INTERVAL, batch_time_after
from clickweir.functions.sql import (
    BATCH_TIME_SQL,
    RESUME_OFFSETS_SQL,
    VALID_MESSAGES_SQL,
    parsed_lines_sql,
)
from clickweir.functions.weblog import parse_lines
from clickweir.operators.joins import lookup_join, skew_join
from clickweir.runtime import materialize
from clickweir.schemas import HIT_FIELDS, LOG_PARTITION_KEY, LOG_POSITION_KEY
from clickweir.sources.datasets import read_table, open_saved_archive
from clickweir.sources.offsets import (
    summarize_offsets,
    materialize_partition_rows,
    compute_resume_offsets,
)


def parse_weblog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid log lines into typed activity rows with their event time, hour and log position."""
    activity = parse_lines(read_table(spark, data_dir, "weblog_messages"))
    return activity.select(*LOG_POSITION_KEY, "ts_ms", "timestamp_hour", *HIT_FIELDS)


PARSE_WEBLOG_MESSAGES_SQL = f"SELECT * EXCLUDE (arrived_at) FROM {VALID_MESSAGES_SQL}"


def find_resent_messages(messages: DataFrame) -> DataFrame:
    """Return messages that duplicate an earlier valid line, with the log position of its first occurrence.

    A producer that misses an acknowledgement resends the line, and the log assigns it a new offset.
    Nearly all lines are unique, so a hash prefilter drops them before any text is shuffled.
    """
    hashed = messages.withColumn("line_hash", F.xxhash64("line"))
    position_hash = F.xxhash64(*LOG_POSITION_KEY)
    duplicate_hashes = (
        hashed.groupBy("line_hash")
        .agg((F.min(position_hash) < F.max(position_hash)).alias("twice"))
        .filter("twice")
    )
    candidates = lookup_join(
        hashed,
        materialize(duplicate_hashes, "resent-hashes"),
        ["line_hash"],
        "left_semi",
    )
    parsed = parse_lines(candidates.withColumn("text", F.col("line"))).select(
        "text", "arrived_at", *LOG_POSITION_KEY
    )
    parsed = materialize(parsed.distinct(), "resent-messages").withColumn(
        "sending", F.struct("arrived_at", *LOG_POSITION_KEY)
    )
    return (
        skew_join(
            parsed,
            parsed.groupBy("text").agg(F.min("sending").alias("first")),
            ["text"],
        )
        .filter(F.col("sending") != F.col("first"))
        .select(
            *LOG_POSITION_KEY,
            *(
                F.col(f"first.{name}").alias(f"first_{name}")
                for name in LOG_POSITION_KEY
            ),
            (F.unix_millis("arrived_at") - F.unix_millis("first.arrived_at")).alias(
                "after_ms"
            ),
        )
    )


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits duplicated by producer retries, which offset-based deduplication cannot detect."""
    return find_resent_messages(read_table(spark, data_dir, "weblog_messages"))


RESENT_MESSAGES_SQL = f"""
SELECT topic, log_partition, log_offset, first(topic) OVER sendings AS first_topic,
       first(log_partition) OVER sendings AS first_log_partition, first(log_offset) OVER sendings AS first_log_offset,
       epoch_us(arrived_at) // 1000 - first(epoch_us(arrived_at) // 1000) OVER sendings AS after_ms
FROM {parsed_lines_sql("(SELECT DISTINCT *, line AS sent FROM weblog_messages)")}
WINDOW sendings AS (PARTITION BY sent ORDER BY arrived_at, topic, log_partition, log_offset)
QUALIFY row_number() OVER sendings > 1
"""


def compute_batch_offset_ranges(
    messages: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return each micro-batch's offset range per non-idle partition, given the trigger `interval`."""
    batched_messages = messages.withColumn(
        "batch_time", batch_time_after(F.col("arrived_at"), interval)
    )
    return summarize_offsets(batched_messages, "batch_time").drop("first_at")


def microbatch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input lineage as the offset range of each 4-second micro-batch in each log partition."""
    return compute_batch_offset_ranges(read_table(spark, data_dir, "weblog_messages"))


MICROBATCH_OFFSET_RANGES_SQL = f"""
SELECT topic, log_partition, {BATCH_TIME_SQL} AS batch_time, min(log_offset) AS from_offset,
       max(log_offset) + 1 AS until_offset, count(DISTINCT log_offset) AS messages, count(*) AS deliveries
FROM weblog_messages GROUP BY ALL
"""


def compute_consumer_lag(archived: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the resume offset, end offset and backlog of each log partition seen in the archive or the log."""
    resume_offsets = materialize_partition_rows(compute_resume_offsets(archived))
    flagged_messages = messages.join(
        F.broadcast(resume_offsets), list(LOG_PARTITION_KEY), "left"
    ).withColumn(
        "pending",
        F.col("resume_offset").isNull()
        | (F.col("log_offset") >= F.col("resume_offset")),
    )
    lag = (
        summarize_offsets(flagged_messages, "pending")
        .groupBy(*LOG_PARTITION_KEY)
        .agg(
            F.max("until_offset").alias("end_offset"),
            F.sum(F.when(F.col("pending"), F.col("messages"))).alias(
                "pending_messages"
            ),
            F.min(F.when(F.col("pending"), F.col("first_at"))).alias(
                "oldest_pending_at"
            ),
        )
    )
    return resume_offsets.join(lag, list(LOG_PARTITION_KEY), "full").fillna(
        0, ["pending_messages"]
    )


def resume_offsets_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's resume offset and how far the archive lags behind the log."""
    return compute_consumer_lag(
        open_saved_archive(spark, data_dir).read(),
        read_table(spark, data_dir, "weblog_messages"),
    )


RESUME_OFFSETS_AND_LAG_SQL = f"""
SELECT topic, log_partition, resume_offset, max(log_offset) + 1 AS end_offset,
       count(DISTINCT log_offset) FILTER (pending) AS pending_messages,
       make_timestamp(min(epoch_us(arrived_at)) FILTER (pending)) AS oldest_pending_at
FROM (SELECT *, resume_offset IS NULL OR log_offset >= resume_offset AS pending
      FROM {RESUME_OFFSETS_SQL} FULL JOIN weblog_messages USING (topic, log_partition))
GROUP BY ALL
"""
