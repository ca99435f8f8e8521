"""Running counts that expire idle keys based on message arrival time or wall-clock time."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import (
    STATE_TIMEOUT,
    batch_time_after,
    to_micros,
    timestamp_literal,
)
from clickweir.functions.hits import action_counts, sum_columns
from clickweir.functions.sql import ACTION_COUNTS_SQL, VALID_MESSAGES_SQL
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import count_actions
from clickweir.runtime import scratch_dir
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    COUNT_COLUMN_NAMES,
    PRODUCT_HOUR_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from clickweir.sources.datasets import stream_table
from clickweir.storage.keyed import KeyedTable, TableSpec
from clickweir.storage.periods import MergeSpec, PeriodTable
from clickweir.streaming.folds import sessions
from clickweir.streaming.inputs import union_line_streams
from clickweir.streaming.job import StreamJob

KEY_SESSION_SCHEMA = build_schema(
    product=TEXT,
    timestamp_hour=BIGINT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    **COUNT_COLUMN_TYPES,
)
LIVE_TOTALS = TableSpec(
    "live_totals",
    build_schema(
        product=TEXT,
        timestamp_hour=BIGINT,
        **COUNT_COLUMN_TYPES,
        last_seen_at=TIMESTAMP,
        snapshot_at=TIMESTAMP,
        write_id=TEXT,
    ),
    PRODUCT_HOUR_KEY,
)


def build_key_session_spec(timeout: timedelta = STATE_TIMEOUT) -> MergeSpec:
    """Build a merge spec for counts per key and session. An arrival gap longer than `timeout` starts a new session.

    Later batches do not read an expired session's period unless a late message belongs to it.
    """
    return sessions(
        "lives",
        KEY_SESSION_SCHEMA,
        PRODUCT_HOUR_KEY,
        "first_at",
        "last_at",
        to_micros(timeout),
    )


def start_idle_timeout_counts(
    job: StreamJob,
    messages: DataFrame,
    session_table: PeriodTable,
    timeout: timedelta = STATE_TIMEOUT,
) -> None:
    """Incrementally update `session_table`, which must use `build_key_session_spec` with the same timeout."""
    job.require_unchanged("idle_timeout", timeout.total_seconds())

    def build_partial_sessions(batch: DataFrame) -> DataFrame:
        time_buckets = parse_lines(batch).groupBy(
            *PRODUCT_HOUR_KEY, batch_time_after(F.col("arrived_at"), timeout)
        )
        return time_buckets.agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            *action_counts(),
        )

    job.fold(
        messages.select("arrived_at", "line"), build_partial_sessions, session_table
    )


def with_expiry(
    key_sessions: DataFrame, timeout: timedelta = STATE_TIMEOUT
) -> DataFrame:
    """Add an `expired` column that flags sessions that have timed out as of the latest arrival across all keys."""
    last_arrival_us = F.unix_micros("last_at")
    return key_sessions.withColumn(
        "expired",
        last_arrival_us + to_micros(timeout)
        < F.lit(key_sessions.agg(F.max(last_arrival_us)).first()[0]),
    )


def stream_idle_timeout_counts(
    spark: SparkSession, data_dir: str, timeout: timedelta = STATE_TIMEOUT
) -> DataFrame:
    """Return counts per key and session, with an `expired` flag based on arrival time."""
    session_table = PeriodTable.scratch(spark, build_key_session_spec(timeout))
    with StreamJob.one_off(spark) as job:
        start_idle_timeout_counts(
            job,
            stream_table(spark, data_dir, "weblog_messages"),
            session_table,
            timeout,
        )
    return with_expiry(session_table.read(), timeout)


STREAM_IDLE_TIMEOUT_COUNTS_SQL = f"""
WITH hits AS (SELECT product, timestamp_hour, action, epoch_us(arrived_at) AS us FROM {VALID_MESSAGES_SQL}),
gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY product, timestamp_hour ORDER BY us) AS gap FROM hits),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7200000000) OVER (PARTITION BY product, timestamp_hour ORDER BY us) AS life
    FROM gaps)
SELECT product, timestamp_hour, make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at,
       {ACTION_COUNTS_SQL}, max(us) + 7200000000 < (SELECT max(us) FROM hits) AS expired
FROM numbered GROUP BY product, timestamp_hour, life
"""


def open_snapshot_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Open the `LIVE_TOTALS` table. Each snapshot is a full copy, so old ones are retained for only 30 seconds."""
    return KeyedTable.inside(
        spark, base_dir, LIVE_TOTALS, retention=timedelta(seconds=30)
    )


def compute_next_snapshot(
    previous_snapshot: DataFrame, activity: DataFrame, now: datetime, timeout: timedelta
) -> DataFrame:
    """Return updated totals by first evicting idle keys and then adding the batch's counts."""
    active_totals = previous_snapshot.filter(
        F.col("last_seen_at") >= timestamp_literal(now - timeout)
    )
    return (
        count_actions(activity)
        .withColumn("last_seen_at", timestamp_literal(now))
        .unionByName(
            active_totals.select(*PRODUCT_HOUR_KEY, *COUNT_COLUMN_NAMES, "last_seen_at")
        )
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(
            *sum_columns(*COUNT_COLUMN_NAMES),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .withColumn("snapshot_at", timestamp_literal(now))
    )


def start_wall_clock_snapshots(
    job: StreamJob,
    messages: DataFrame,
    table: KeyedTable,
    timeout: timedelta = STATE_TIMEOUT,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> None:
    """Overwrite the table on every trigger with the totals of all keys seen within the timeout.

    Each snapshot contains all active keys, so the latest one is the only state. It stores the write ID
    of the batch that produced it, which makes retries idempotent.
    """

    def publish_snapshot(activity: DataFrame, write_id: str) -> None:
        previous_snapshot = table.read()
        if previous_snapshot.filter(F.col("write_id") == write_id).isEmpty():
            snapshot = compute_next_snapshot(
                previous_snapshot, activity, clock(), timeout
            )
            table.replace_all(
                snapshot.withColumn("write_id", F.lit(write_id)), unique=True
            )

    # Spark skips triggers with no input, so add a heartbeat row to each batch. The parser drops it.
    # Drain mode also includes the heartbeat source, because a checkpoint is tied to a fixed set of sources.
    heartbeats = job.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    lines = union_line_streams(messages, heartbeats.select(F.lit("").alias("line")))
    job.for_each_batch(
        "snapshots",
        lines,
        lambda batch, write_id: publish_snapshot(parse_lines(batch), write_id),
    )


def stream_wall_clock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot: each active key's totals and last-seen time, plus the snapshot timestamp."""
    table = open_snapshot_table(spark, scratch_dir(spark, "snapshots"))
    with StreamJob.one_off(spark) as job:
        start_wall_clock_snapshots(
            job, stream_table(spark, data_dir, "weblog_messages"), table
        )
    return table.read().drop("write_id")
