"""End-to-end pipeline: publish hits, stream them, recompute recent hours in batch, and serve both layers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import LOOKBACK_WINDOW
from clickweir.functions.sql import ACTION_COUNTS_SQL, parsed_lines_sql
from clickweir.functions.weblog import encode_line
from clickweir.plans.batch_layer import get_lookback_range, refresh_hourly_views
from clickweir.runtime import scratch_dir
from clickweir.serving.layers import find_layer_mismatches, build_merged_view
from clickweir.sources.datasets import HITS_AS_OF, read_table
from clickweir.sources.message_log import DEFAULT_TOPIC, FolderLog, MessageLog
from clickweir.storage.partitioned import open_activity_archive
from clickweir.storage.serving import VIEWS, ServingSchema
from clickweir.streaming.job import StreamJob
from clickweir.streaming.speed_layer import run_speed_layer


class LayerMismatchError(RuntimeError):
    """Raised when the speed and batch layers produce different counts for the same hits."""


def publish_hits(
    hits: DataFrame, log: MessageLog, idempotency_key: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Encode hits as log lines and publish them. A retry after a failure must reuse the same `idempotency_key`."""
    log.publish(hits.select(encode_line()), topic, idempotency_key)


def publish_weblog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded hits to a new message log, and return the lines as a consumer reads them."""
    log = FolderLog(spark, scratch_dir(spark, "log"))
    publish_hits(read_table(spark, data_dir, "site_hits"), log, "site_hits")
    return log.read().select("topic", "line")


def _sanitize_field_sql(expr: str) -> str:
    return rf"regexp_replace(coalesce({expr}, ''), '[\t\r\n]', ' ', 'g')"


PUBLISH_WEBLOG_LINES_SQL = f"""
SELECT 'weblogs-text' AS topic,
       concat_ws(chr(9), ts_ms, {_sanitize_field_sql("referrer")}, {_sanitize_field_sql("action")},
                 {_sanitize_field_sql("CASE WHEN referrer = 'Internal' THEN prev_page END")},
                 {_sanitize_field_sql("visitor")}, {_sanitize_field_sql("page")}, {_sanitize_field_sql("product")}) || chr(10) AS line
FROM site_hits
"""


def run_both_layers(
    hits: DataFrame,
    work_dir: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Run hits through every pipeline stage in a dedicated `work_dir` and return the merged serving view.

    Every stage is idempotent, so calling this again completes an interrupted run.
    """
    spark = hits.sparkSession
    serving = ServingSchema(spark, f"{work_dir}/serving").create_if_missing()
    speed, batch, visitors = map(serving.table, VIEWS)
    log = FolderLog(spark, f"{work_dir}/log")
    archive = open_activity_archive(spark, f"{work_dir}/archive")

    publish_hits(hits, log, "hits")
    run_speed_layer(
        StreamJob(spark, f"{work_dir}/checkpoint", drain=True),
        log.stream(),
        archive,
        speed,
    )
    refresh_hourly_views(
        archive.read(get_lookback_range(as_of, lookback)),
        batch,
        visitors,
        as_of,
        lookback,
    )

    mismatch = (
        find_layer_mismatches(speed.read(), batch.read())
        .filter(F.col("status") != "speed_only")
        .first()
    )
    if mismatch:
        raise LayerMismatchError(f"the layers disagree, for example on {mismatch}")
    return build_merged_view(speed.read(), batch.read(), visitors.read())


def two_layer_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = HITS_AS_OF
) -> DataFrame:
    """Build the serving view from recorded hits: batch results for the last six hours, speed results before that."""
    return run_both_layers(
        read_table(spark, data_dir, "site_hits"), scratch_dir(spark, "two-layer"), as_of
    )


TWO_LAYER_END_TO_END_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_SQL},
       CASE WHEN timestamp_hour >= 1677693600000 THEN count(DISTINCT visitor) END AS unique_visitors,
       CASE WHEN timestamp_hour >= 1677693600000 THEN 'batch' ELSE 'speed' END AS layer
FROM {parsed_lines_sql(f"({PUBLISH_WEBLOG_LINES_SQL})")} GROUP BY product, timestamp_hour
"""
