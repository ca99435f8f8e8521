"""The speed layer: archive log activity and maintain running counts in the serving table.

These run as two streaming queries over the same messages, each with its own checkpoint. A slow archive
write therefore never blocks the counts, and each query can fail and resume independently.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import LOOKBACK_WINDOW, millis
from clickweir.functions.numbers import saturating_subtract
from clickweir.functions.sql import (
    ACTION_COUNTS_SQL,
    VALID_MESSAGES_SQL,
    hourly_counts_sql,
)
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import count_actions
from clickweir.runtime import scratch_dir
from clickweir.schemas import HOURLY_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
from clickweir.sources.datasets import copy_of_table
from clickweir.sources.message_log import open_recorded_log
from clickweir.sources.offsets import with_offset_range
from clickweir.storage.keyed import KeyedTable, Table
from clickweir.storage.partitioned import PartitionedTable, open_activity_archive
from clickweir.storage.periods import PeriodTable
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming.folds import merge_and_publish_totals, build_hourly_sum_spec
from clickweir.streaming.job import StreamJob


def start_archive_stream(
    job: StreamJob, messages: DataFrame, archive: PartitionedTable
) -> None:
    """Append each batch's valid activity to the archive exactly once.

    Offset ranges are computed before parsing so that they include invalid lines, which a restart from the
    archive would otherwise read again.
    """
    append = archive.batch_appender()

    def archive_batch(batch: DataFrame, write_id: str) -> None:
        append(parse_lines(with_offset_range(batch)), write_id)

    job.for_each_batch("archive", messages, archive_batch)


def start_hourly_counts(job: StreamJob, lines: DataFrame, totals: Table) -> None:
    """Maintain running counts per product and hour, upserting the updated rows after each batch."""
    job.upsert("totals", count_actions(parse_lines(lines)), totals)


def start_bounded_state_counts(
    job: StreamJob,
    messages: DataFrame,
    stored_totals: PeriodTable,
    totals: Table,
    horizon: timedelta,
    quarantine_dir: str,
) -> None:
    """Count hits that arrive within `horizon` of their event hour, and quarantine the rest in a Parquet directory.

    Counts are merged into the hourly `stored_totals` rather than Spark's state store, so a batch touches only
    the hours near its arrival times. Each message is checked against its own arrival time, so the result does not
    depend on batch boundaries or partition lag.
    """
    activity = parse_lines(messages)
    delay_ms = saturating_subtract(F.unix_millis("arrived_at"), F.col("timestamp_hour"))
    is_within_horizon = delay_ms.between(-millis(horizon), millis(horizon))

    def update_totals(batch: DataFrame, write_id: str) -> None:
        merge_and_publish_totals(count_actions(batch), stored_totals, totals, write_id)

    job.for_each_batch(
        "timely_totals",
        activity.filter(is_within_horizon).select(*PRODUCT_HOUR_KEY, "action"),
        update_totals,
        writes=totals,
    )
    job.append("untimely_activity", activity.filter(~is_within_horizon), quarantine_dir)


def run_speed_layer(
    job: StreamJob, messages: DataFrame, archive: PartitionedTable, totals: Table
) -> None:
    """Archive and count a stream of messages until the job is drained or stopped."""
    with job:
        start_archive_stream(job, messages, archive)
        start_hourly_counts(job, messages, totals)


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer over the whole log and return the updated speed view."""
    totals = copy_of_table(spark, data_dir, SPEED_ACTIVITY)
    archive = open_activity_archive(spark, scratch_dir(spark, "archive"))
    run_speed_layer(
        StreamJob.one_off(spark),
        open_recorded_log(spark, data_dir).stream(),
        archive,
        totals,
    )
    return totals.read()


SPEED_LAYER_JOB_SQL = f"""
WITH totals AS ({hourly_counts_sql(VALID_MESSAGES_SQL)})
SELECT * FROM totals
UNION ALL BY NAME
SELECT * FROM stream_activity_by_product ANTI JOIN totals USING (product, timestamp_hour)
"""


def speed_layer_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into a new archive, and return its rows with their offset ranges."""
    archive = open_activity_archive(spark, scratch_dir(spark, "archive"))
    with StreamJob.one_off(spark) as job:
        start_archive_stream(job, open_recorded_log(spark, data_dir).stream(), archive)
    return archive.read()


def speed_layer_bounded_state(
    spark: SparkSession, data_dir: str, horizon: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Count hits arriving within `horizon` (default six hours) of their event hour, and quarantined hits separately."""
    totals = KeyedTable.scratch(spark, SPEED_ACTIVITY)
    quarantine_dir = scratch_dir(spark, "untimely")
    with StreamJob.one_off(spark) as job:
        stored_totals = job.state_table(build_hourly_sum_spec(SPEED_ACTIVITY))
        start_bounded_state_counts(
            job,
            open_recorded_log(spark, data_dir).stream(),
            stored_totals,
            totals,
            horizon,
            quarantine_dir,
        )
    quarantined_by_key = (
        spark.read.schema(HOURLY_COUNTS_SCHEMA)
        .parquet(quarantine_dir)
        .groupBy(*PRODUCT_HOUR_KEY)
    )
    quarantined_counts = quarantined_by_key.agg(F.count("*").alias("untimely_rows"))
    return (
        totals.read().join(quarantined_counts, list(PRODUCT_HOUR_KEY), "full").fillna(0)
    )


SPEED_LAYER_BOUNDED_STATE_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_SQL}, count(*) FILTER (untimely) AS untimely_rows
FROM (SELECT product, timestamp_hour,
             abs(epoch_us(arrived_at) // 1000 - timestamp_hour::HUGEINT) > 21600000 AS untimely,
             CASE WHEN NOT untimely THEN action END AS action
      FROM {VALID_MESSAGES_SQL})
GROUP BY ALL
"""
