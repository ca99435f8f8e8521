"""Bootstrapping the speed layer without a checkpoint, on the first run or after checkpoint loss.

Recovered offsets and totals are persisted in the new checkpoint. Later restarts reuse them instead of
rereading the archive or the log's end offsets.
"""

import logging
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.numbers import to_int64
from clickweir.functions.sql import (
    ACTION_COUNTS_SQL,
    PENDING_MESSAGES_SQL,
    parsed_lines_sql,
)
from clickweir.functions.weblog import parse_lines, rejected_lines
from clickweir.operators.counts import count_actions
from clickweir.runtime import cached, scratch_dir
from clickweir.schemas import LOG_PARTITION_KEY
from clickweir.sources.datasets import copy_saved_archive, open_saved_archive
from clickweir.sources.message_log import MessageLog, Position, open_recorded_log
from clickweir.sources.offsets import get_archive_offsets, with_start_offset
from clickweir.storage.keyed import KeyedTable, Table
from clickweir.storage.partitioned import (
    ARCHIVE_PARTITION_COLUMNS,
    PartitionedTable,
    open_activity_archive,
)
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming.folds import build_hourly_sum_spec
from clickweir.streaming.job import StreamJob
from clickweir.streaming.speed_layer import (
    start_archive_stream,
    start_bounded_state_counts,
)

logger = logging.getLogger(__name__)

FIRST_START = datetime(2023, 3, 1, 6, tzinfo=UTC)


def start_position(
    job: StreamJob,
    log: MessageLog,
    archive: PartitionedTable,
    skip_before: datetime | None = None,
) -> Position:
    """Return the job's starting offsets, which follow the last archived messages.

    If the archive is empty, start at the beginning of the log or, if `skip_before` is set, at the log's
    end offsets as of that time.
    """

    def resolve_start_offsets() -> Position:
        archive.recover()
        archived_offsets = get_archive_offsets(archive)
        logger.info(
            "starting without a checkpoint; the archive ends at %s",
            archived_offsets or "no offset",
        )
        return (
            archived_offsets
            if archived_offsets or skip_before is None
            else log.position_at(skip_before)
        )

    return job.pinned("start_position", resolve_start_offsets)


def start_counting_from_archive(
    job: StreamJob,
    messages: DataFrame,
    archive: PartitionedTable,
    totals: Table,
    horizon: timedelta | None = None,
) -> None:
    """Maintain running counts seeded from the archive's totals, so serving rows are not reset to zero.

    `messages` must start where the archive ends. Archived totals are stored once, by hour, and added to the
    keys that each batch updates. Streaming state therefore holds only keys with new traffic, and only those are written.

    By default all hits are counted, however late. Hits arriving more than `horizon` from their event hour are left to
    the batch layer and written to the checkpoint's `untimely` directory; see `start_bounded_state_counts`.
    """
    stored_totals = job.state_table(build_hourly_sum_spec(SPEED_ACTIVITY))

    def recover_totals() -> bool:
        with cached(
            count_actions(archive.read().filter(F.col("product").isNotNull()))
        ) as archived_counts:
            stored_totals.add(archived_counts, "archive")
        return True

    def publish_totals(streamed_counts: DataFrame, _: str) -> None:
        with cached(streamed_counts):
            totals.upsert(
                stored_totals.fold.merge(
                    streamed_counts.unionByName(stored_totals.related(streamed_counts))
                ),
                unique=True,
            )

    job.require_unchanged("has_horizon", horizon is not None)
    job.pinned("recovered", recover_totals)
    if horizon is None:
        job.for_each_batch(
            "recovered_totals",
            count_actions(parse_lines(messages)),
            publish_totals,
            writes=totals,
        )
    else:
        start_bounded_state_counts(
            job,
            messages,
            stored_totals,
            totals,
            horizon,
            (job.checkpoint / "untimely").path,
        )


def resume_speed_layer(
    job: StreamJob,
    log: MessageLog,
    archive: PartitionedTable,
    totals: Table,
    skip_before: datetime | None = None,
    horizon: timedelta | None = None,
) -> None:
    """Resume the speed layer from its checkpoint, falling back to the archive's offsets and totals."""
    with job:
        messages = log.stream(start_position(job, log, archive, skip_before))
        # Recover the totals before archiving starts so that they cover the same rows as the offsets.
        start_counting_from_archive(job, messages, archive, totals, horizon)
        start_archive_stream(job, messages, archive)


def speed_layer_resume_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume archiving into a copy of the archive and count the existing and appended rows per partition."""
    log = open_recorded_log(spark, data_dir)
    archive = copy_saved_archive(spark, data_dir)
    with StreamJob.one_off(spark) as job:
        offsets = start_position(job, log, archive)
        start_archive_stream(job, log.stream(offsets), archive)
    until_offset = to_int64(F.col("until_offset"))
    start_offset = F.col("start_offset")
    return (
        with_start_offset(archive.read(), offsets)
        .withColumn(
            "appended",
            F.coalesce(until_offset > start_offset, until_offset.isNotNull()),
        )
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(
            F.count_if(~F.col("appended")).alias("stored_rows"),
            F.count_if("appended").alias("appended_rows"),
        )
    )


SPEED_LAYER_RESUME_FROM_ARCHIVE_SQL = f"""
SELECT topic, log_partition, timestamp_hour,
       count(*) FILTER (NOT appended) AS stored_rows, count(*) FILTER (appended) AS appended_rows
FROM (SELECT topic, log_partition, timestamp_hour, false AS appended FROM stored_activity
      UNION ALL
      SELECT topic, log_partition, timestamp_hour, true FROM {parsed_lines_sql(PENDING_MESSAGES_SQL)})
GROUP BY ALL
"""


def speed_layer_cold_start(
    spark: SparkSession, data_dir: str, started_at: datetime = FIRST_START
) -> DataFrame:
    """Start at `started_at` with an empty archive and count skipped, archived and dropped rows per log partition."""
    log = open_recorded_log(spark, data_dir)
    archive = open_activity_archive(spark, scratch_dir(spark, "archive"))
    with StreamJob.one_off(spark) as job:
        offsets = start_position(job, log, archive, skip_before=started_at)
        start_archive_stream(job, log.stream(offsets), archive)
    messages = with_start_offset(log.read(), offsets)
    is_skipped = F.col("log_offset") < F.col("start_offset")
    outcomes = {
        "skipped_rows": messages.filter(is_skipped),
        "archived_rows": archive.read(),
        "dropped_rows": rejected_lines(messages.filter(~is_skipped)),
    }
    labeled_dfs = (
        df.select(*LOG_PARTITION_KEY, F.lit(name).alias("outcome"))
        for name, df in outcomes.items()
    )
    count_exprs = [
        F.count_if(F.col("outcome") == name).alias(name) for name in outcomes
    ]
    report = (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy(*LOG_PARTITION_KEY)
        .agg(*count_exprs)
    )
    return with_start_offset(report, offsets).select(
        *LOG_PARTITION_KEY, "start_offset", *outcomes
    )


SPEED_LAYER_COLD_START_SQL = f"""
WITH starts AS (
    SELECT topic, log_partition,
           coalesce(max(log_offset) FILTER (epoch_us(arrived_at) < 1677650400000000) + 1, min(log_offset))
               AS start_offset
    FROM weblog_messages GROUP BY ALL),
messages AS (SELECT * FROM weblog_messages JOIN starts USING (topic, log_partition)),
archived AS (
    SELECT topic, log_partition, count(*) AS n FROM {parsed_lines_sql("messages")}
    WHERE log_offset >= start_offset GROUP BY ALL)
SELECT topic, log_partition, start_offset, count(*) FILTER (log_offset < start_offset) AS skipped_rows,
       coalesce(max(n), 0) AS archived_rows, count(*) - skipped_rows - archived_rows AS dropped_rows
FROM messages LEFT JOIN archived USING (topic, log_partition)
GROUP BY topic, log_partition, start_offset
"""


def speed_layer_warm_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover offsets and totals from the archive, stream the rest of the log, and return the upserted rows."""
    totals = KeyedTable.scratch(spark, SPEED_ACTIVITY)
    log = open_recorded_log(spark, data_dir)
    archive = open_saved_archive(spark, data_dir)
    with StreamJob.one_off(spark) as job:
        start_counting_from_archive(
            job, log.stream(start_position(job, log, archive)), archive, totals
        )
    return totals.read()


SPEED_LAYER_WARM_RESTART_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_SQL}
FROM (SELECT product, timestamp_hour, action, false AS streamed FROM stored_activity
      UNION ALL
      SELECT product, timestamp_hour, action, true FROM {parsed_lines_sql(PENDING_MESSAGES_SQL)})
GROUP BY product, timestamp_hour HAVING bool_or(streamed)
"""
