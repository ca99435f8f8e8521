"""Streaming views of running totals: exposure ratio snapshots, an update log, finalized hours and brand totals."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.clock import (
    HOUR_MS,
    STATE_TIMEOUT,
    batch_time_after,
    hour_of,
    millis,
)
from clickweir.functions.hits import action_counts, sum_columns, under_exposed
from clickweir.functions.numbers import floor_div
from clickweir.functions.sql import (
    ACTION_COUNTS_SQL,
    BATCH_TIME_SQL,
    BRAND_SQL,
    VALID_MESSAGES_SQL,
    hourly_counts_sql,
)
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import count_actions
from clickweir.operators.windows import window_by_key
from clickweir.runtime import cached, scratch_dir
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    COUNT_COLUMN_NAMES,
    PRODUCT_HOUR_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from clickweir.sources.datasets import read_table, stream_table
from clickweir.sources.masters import with_brand
from clickweir.storage.keyed import KeyedTable, Table, TableSpec
from clickweir.storage.periods import MergeSpec, PeriodTable
from clickweir.streaming.folds import merge_and_publish_totals, build_hourly_sum_spec
from clickweir.streaming.job import StreamJob

EXPOSURE = TableSpec(
    "exposure",
    build_schema(
        product=TEXT,
        timestamp_hour=BIGINT,
        purchase_count=BIGINT,
        page_view_count=BIGINT,
        under_exposed=BIGINT,
    ),
    PRODUCT_HOUR_KEY,
)
TOTALS_UPDATE = build_schema(
    product=TEXT,
    timestamp_hour=BIGINT,
    batch_time=TIMESTAMP,
    **COUNT_COLUMN_TYPES,
    under_exposed=BIGINT,
)
ON_TIME_TOTALS = TableSpec(
    "on_time_totals",
    build_schema(
        product=TEXT, timestamp_hour=BIGINT, **COUNT_COLUMN_TYPES, late_rows=BIGINT
    ),
    PRODUCT_HOUR_KEY,
)
BRAND_TOTALS = TableSpec(
    "brand_totals",
    build_schema(brand=TEXT, timestamp_hour=BIGINT, hits=BIGINT, **COUNT_COLUMN_TYPES),
    ("brand", "timestamp_hour"),
)

_UNDER_EXPOSED_SQL = (
    "coalesce(page_view_count // nullif(purchase_count, 0), 0) AS under_exposed"
)


def start_exposure_snapshots(
    job: StreamJob,
    messages: DataFrame,
    table: Table,
    on_snapshot: Callable[[DataFrame], None] | None = None,
) -> None:
    """Start a query that maintains page views per purchase for each product and hour.

    Each micro-batch atomically upserts only the changed keys. The table then holds a full
    snapshot of all keys, which is passed to `on_snapshot`.
    """

    def upsert_and_publish(updates: DataFrame, _: str) -> None:
        table.upsert(updates, unique=True)
        if on_snapshot:
            on_snapshot(table.read())

    job.for_each_batch(
        "exposure",
        count_actions(parse_lines(messages)).select("*", under_exposed()),
        upsert_and_publish,
        table,
    )


def stream_under_exposed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of page views per purchase, which identifies products with high sales but few views."""
    table = KeyedTable.scratch(spark, EXPOSURE)
    with StreamJob.one_off(spark) as job:
        start_exposure_snapshots(
            job, stream_table(spark, data_dir, "weblog_messages"), table
        )
    return table.read()


STREAM_UNDER_EXPOSED_RATIO_SQL = f"""
SELECT * EXCLUDE (add_to_cart_count), {_UNDER_EXPOSED_SQL} FROM ({hourly_counts_sql(VALID_MESSAGES_SQL)})
"""


def totals_log() -> MergeSpec:
    """Build the merge spec for each key's running totals after every 4-second interval that updates it.

    The `added_` columns hold the per-interval deltas. A message from a lagging partition is counted
    in its original interval and increments all subsequent totals.
    """
    delta_columns = [f"added_{name}" for name in COUNT_COLUMN_NAMES]
    cumulative_window = window_by_key(*PRODUCT_HOUR_KEY).orderBy("batch_time")

    def merge(df: DataFrame) -> DataFrame:
        intervals = (
            df.repartition(*PRODUCT_HOUR_KEY)
            .groupBy(*PRODUCT_HOUR_KEY, "batch_time")
            .agg(*sum_columns(*delta_columns))
        )
        totals = {
            name: F.sum(f"added_{name}").over(cumulative_window)
            for name in COUNT_COLUMN_NAMES
        }
        return intervals.withColumns(totals).select("*", under_exposed())

    schema = StructType(
        [*TOTALS_UPDATE, *build_schema(**dict.fromkeys(delta_columns, BIGINT))]
    )
    return MergeSpec(
        "totals_log",
        schema,
        PRODUCT_HOUR_KEY,
        merge,
        floor_div(F.col("timestamp_hour"), HOUR_MS),
    )


def start_totals_log(
    job: StreamJob, messages: DataFrame, log_table: PeriodTable
) -> None:
    """Start a query that merges each micro-batch into a table defined by `totals_log`."""

    def count_by_interval(batch: DataFrame) -> DataFrame:
        activity = parse_lines(batch).withColumn(
            "batch_time", batch_time_after(F.col("arrived_at"))
        )
        counts = count_actions(activity, [*PRODUCT_HOUR_KEY, "batch_time"]).select(
            "*", under_exposed()
        )
        return counts.withColumns(
            {f"added_{name}": F.col(name) for name in COUNT_COLUMN_NAMES}
        )

    job.fold(messages.select("arrived_at", "line"), count_by_interval, log_table)


def stream_running_totals_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state update log: each key's totals and ratio after every 4-second batch that updated it."""
    log_table = PeriodTable.scratch(spark, totals_log())
    with StreamJob.one_off(spark) as job:
        start_totals_log(
            job, stream_table(spark, data_dir, "weblog_messages"), log_table
        )
    return log_table.read().select(*TOTALS_UPDATE.names)


STREAM_RUNNING_TOTALS_LOG_SQL = f"""
SELECT *, {_UNDER_EXPOSED_SQL} FROM (
    SELECT product, timestamp_hour, batch_time,
           (sum(purchase_count) OVER so_far)::BIGINT AS purchase_count,
           (sum(add_to_cart_count) OVER so_far)::BIGINT AS add_to_cart_count,
           (sum(page_view_count) OVER so_far)::BIGINT AS page_view_count
    FROM (SELECT product, timestamp_hour, {BATCH_TIME_SQL} AS batch_time, {ACTION_COUNTS_SQL}
          FROM {VALID_MESSAGES_SQL} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY product, timestamp_hour ORDER BY batch_time))
"""


def start_hour_finalization(
    job: StreamJob,
    messages: DataFrame,
    totals: Table,
    late_data_dir: str,
    grace_period: timedelta = STATE_TIMEOUT,
) -> None:
    """Finalize each hour's counts `grace_period` after the hour ends, and append late hits to `late_data_dir`.

    Lateness is based on each message's arrival time rather than a watermark, so it is independent
    of micro-batch boundaries, and late hits are retained for the batch layer instead of being dropped.
    """
    activity = parse_lines(messages)
    is_late = F.unix_millis("arrived_at") - (HOUR_MS + millis(grace_period)) >= F.col(
        "timestamp_hour"
    )
    counts = activity.groupBy(*PRODUCT_HOUR_KEY).agg(
        *action_counts(among=~is_late), F.count_if(is_late).alias("late_rows")
    )
    job.upsert("on_time_totals", counts, totals)
    job.append("late_activity", activity.filter(is_late), late_data_dir)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time counts per product and hour, with the number of hits that arrived after the hour was finalized."""
    totals = KeyedTable.scratch(spark, ON_TIME_TOTALS)
    late_data_dir = scratch_dir(spark, "late_activity")
    with StreamJob.one_off(spark) as job:
        start_hour_finalization(
            job, stream_table(spark, data_dir, "weblog_messages"), totals, late_data_dir
        )
    return totals.read()


STREAM_CLOSED_HOURS_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_SQL}, count(*) FILTER (late) AS late_rows
FROM (SELECT product, timestamp_hour, epoch_us(arrived_at) // 1000 - 10800000 >= timestamp_hour AS late,
             CASE WHEN NOT late THEN action END AS action
      FROM {VALID_MESSAGES_SQL})
GROUP BY ALL
"""


def start_brand_totals(
    job: StreamJob, hits: DataFrame, product_lines: DataFrame, view: Table
) -> None:
    """Start a query that maintains hit and action counts per brand and hour using the static product master.

    Each micro-batch is pre-aggregated by product before the join to avoid skew from hot products.
    """
    totals = job.state_table(build_hourly_sum_spec(BRAND_TOTALS))

    def update_brand_totals(batch: DataFrame, write_id: str) -> None:
        with cached(
            batch.groupBy(*PRODUCT_HOUR_KEY).agg(
                F.count("*").alias("hits"), *action_counts()
            )
        ) as by_product:
            by_brand = (
                with_brand(by_product, product_lines)
                .groupBy(*BRAND_TOTALS.key)
                .agg(*sum_columns(*BRAND_TOTALS.values))
            )
            merge_and_publish_totals(by_brand, totals, view, write_id)

    activity = hits.select(
        "product", hour_of(F.col("ts_ms")).alias("timestamp_hour"), "action"
    )
    job.for_each_batch("brand_totals", activity, update_brand_totals, writes=view)


def stream_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts per brand and hour, with brands looked up in the product master."""
    product_master = read_table(spark, data_dir, "product_lines")
    view = KeyedTable.scratch(spark, BRAND_TOTALS)
    with StreamJob.one_off(spark) as job:
        start_brand_totals(
            job, stream_table(spark, data_dir, "site_hits"), product_master, view
        )
    return view.read()


STREAM_BRAND_COUNTS_SQL = f"""
SELECT {BRAND_SQL} AS brand, ts_ms - ts_ms % 3600000 AS timestamp_hour, count(*) AS hits, {ACTION_COUNTS_SQL}
FROM site_hits GROUP BY 1, 2
"""
