"""Streaming sliding windows and visitor sessions that include all late-arriving rows.

Each micro-batch is pre-aggregated by key and time slot, then merged into the affected stored windows or sessions.
Spark's built-in windows would have to either drop late rows with a watermark or keep all windows in state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import (
    BATCH_INTERVAL,
    HOUR_MS,
    SESSION_GAP,
    SLIDING_WINDOW,
    to_epoch_ms,
    to_micros,
    millis,
)
from clickweir.functions.hits import action_counts, all_non_empty, sum_columns
from clickweir.functions.numbers import floor_div
from clickweir.functions.sql import ACTION_COUNTS_SQL, floor_sql
from clickweir.operators.windows import group_into_sliding_windows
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
from clickweir.storage.periods import MergeSpec, PeriodTable
from clickweir.streaming.folds import sessions
from clickweir.streaming.job import drain_into_periods

PRODUCT_WINDOW = build_schema(
    product=TEXT, window_start=BIGINT, window_end=BIGINT, **COUNT_COLUMN_TYPES
)
SNAPSHOT_WINDOW = build_schema(
    product=TEXT,
    timestamp_hour=BIGINT,
    window_end=TIMESTAMP,
    batch_time=TIMESTAMP,
    **COUNT_COLUMN_TYPES,
)
SESSION = build_schema(
    visitor=TEXT, start_ms=BIGINT, end_ms=BIGINT, hits=BIGINT, **COUNT_COLUMN_TYPES
)


def _slots_per_window(length: timedelta, slide: timedelta) -> int:
    if length < slide or length % slide:
        raise ValueError("a window's length must be a multiple of its slide")
    return length // slide


def sliding_counts(
    hits: DataFrame,
    length: timedelta = SLIDING_WINDOW,
    slide: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Count actions per product and sliding window. The window start is inclusive.

    Windows whose bounds overflow a 64-bit integer are dropped.
    """
    slot_count = _slots_per_window(length, slide)
    slot = floor_div(F.col("ts_ms"), millis(slide)).alias("slot")
    by_slot = (
        hits.filter(F.col("product").isNotNull())
        .groupBy("product", slot)
        .agg(*action_counts())
    )
    start, end = (
        F.try_multiply(F.col("last_slot") + offset, F.lit(millis(slide)))
        for offset in (1 - slot_count, 1)
    )
    return (
        group_into_sliding_windows(by_slot, ["product"], slot_count)
        .agg(*sum_columns(*COUNT_COLUMN_NAMES))
        .select(
            "product",
            start.alias("window_start"),
            end.alias("window_end"),
            *COUNT_COLUMN_NAMES,
        )
        .dropna()
    )


def product_windows(
    length: timedelta = SLIDING_WINDOW, slide: timedelta = BATCH_INTERVAL
) -> MergeSpec:
    """Build the merge spec that sums `sliding_counts` across batches, partitioned by window end hour."""
    key = ("product", "window_start", "window_end")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(*sum_columns(*COUNT_COLUMN_NAMES))

    hour = floor_div(F.col("window_end"), HOUR_MS)
    return MergeSpec(
        "product_windows",
        PRODUCT_WINDOW,
        key,
        merge,
        hour,
        fan_out=_slots_per_window(length, slide),
    )


def live_activity(
    windows: PeriodTable, now: datetime, slide: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return each product's counts in the latest completed window, reading only one `product_windows` partition."""
    end_ms = to_epoch_ms(now) // millis(slide) * millis(slide)
    return windows.read([end_ms // HOUR_MS]).filter(F.col("window_end") == end_ms)


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's actions in a 28-second window that slides every 4 seconds."""
    hits = stream_table(spark, data_dir, "site_hits").select(
        "product", "ts_ms", "action"
    )
    return drain_into_periods(hits, sliding_counts, product_windows())


STREAM_SLIDING_COUNTS_SQL = f"""
SELECT product, window_start, window_start + 28000 AS window_end, {ACTION_COUNTS_SQL}
FROM (SELECT product, action, {floor_sql("ts_ms", 4000)} - unnest(range(0, 28000, 4000)) AS window_start
      FROM site_hits WHERE product IS NOT NULL)
GROUP BY ALL
"""


def _latest_snapshot_aggs() -> list[Column]:
    return [
        F.max("batch_time").alias("batch_time"),
        *(F.max_by(name, "batch_time").alias(name) for name in COUNT_COLUMN_NAMES),
    ]


def latest_in_windows(
    snapshots: DataFrame,
    length: timedelta = SLIDING_WINDOW,
    slide: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Return each key's latest totals per sliding window.

    The window end is inclusive because a batch is identified by its end time.
    """
    slot = (-floor_div(-F.unix_micros("batch_time"), to_micros(slide))).alias("slot")
    by_slot = snapshots.groupBy(*PRODUCT_HOUR_KEY, slot).agg(*_latest_snapshot_aggs())
    window_end = F.timestamp_micros(F.col("last_slot") * to_micros(slide)).alias(
        "window_end"
    )
    return (
        group_into_sliding_windows(
            by_slot, PRODUCT_HOUR_KEY, _slots_per_window(length, slide)
        )
        .agg(*_latest_snapshot_aggs())
        .select(*PRODUCT_HOUR_KEY, window_end, "batch_time", *COUNT_COLUMN_NAMES)
    )


def snapshot_windows(
    length: timedelta = SLIDING_WINDOW, slide: timedelta = BATCH_INTERVAL
) -> MergeSpec:
    """Build the merge spec that keeps the latest `latest_in_windows` rows across batches, partitioned by window end hour."""
    key = (*PRODUCT_HOUR_KEY, "window_end")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(*_latest_snapshot_aggs())

    hour = floor_div(F.unix_millis("window_end"), HOUR_MS)
    return MergeSpec(
        "snapshot_windows",
        SNAPSHOT_WINDOW,
        key,
        merge,
        hour,
        fan_out=_slots_per_window(length, slide),
    )


def snapshot_window_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running-total snapshot per key in each 28-second sliding window."""
    return drain_into_periods(
        stream_table(spark, data_dir, "state_snapshots"),
        latest_in_windows,
        snapshot_windows(),
    )


SNAPSHOT_WINDOW_LATEST_SQL = f"""
SELECT product, timestamp_hour, make_timestamp(end_us) AS window_end, make_timestamp(us) AS batch_time,
       purchase_count, add_to_cart_count, page_view_count
FROM (SELECT *, {floor_sql("(us + 3999999)", 4_000_000)} + unnest(range(0, 28000000, 4000000)) AS end_us
      FROM (SELECT *, epoch_us(batch_time) AS us FROM state_snapshots))
QUALIFY row_number() OVER (PARTITION BY product, timestamp_hour, end_us ORDER BY us DESC) = 1
"""


def visitor_spans(hits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the time range and counts of each visitor's hits per time slot, using the session gap as the slot size."""
    by_slot = hits.filter(all_non_empty("visitor")).groupBy(
        "visitor", floor_div(F.col("ts_ms"), millis(gap))
    )
    return by_slot.agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("hits"),
        *action_counts(),
    )


def visitor_sessions(gap: timedelta = SESSION_GAP) -> MergeSpec:
    """Build the merge spec that sessionizes `visitor_spans`, including open sessions. Both must use the same gap."""
    return sessions("sessions", SESSION, ["visitor"], "start_ms", "end_ms", millis(gap))


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming hits with a 30-minute inactivity gap, returning each session's time range and counts."""
    hits = stream_table(spark, data_dir, "site_hits").select(
        "visitor", "ts_ms", "action"
    )
    return drain_into_periods(hits, visitor_spans, visitor_sessions())


STREAM_VISITOR_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, ts_ms::HUGEINT - lag(ts_ms) OVER (PARTITION BY visitor ORDER BY ts_ms) AS gap
    FROM site_hits WHERE visitor <> ''),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY visitor ORDER BY ts_ms) AS visit FROM gaps)
SELECT visitor, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS hits, {ACTION_COUNTS_SQL}
FROM numbered GROUP BY visitor, visit
"""
