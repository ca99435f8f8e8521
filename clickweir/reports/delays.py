"""Measure message arrival delays, which state timeouts and lookback windows must cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import (
    BATCH_INTERVAL,
    HOUR_MS,
    LOOKBACK_WINDOW,
    STATE_TIMEOUT,
    millis,
)
from clickweir.functions.hits import sum_columns
from clickweir.functions.numbers import floor_div, saturating_subtract
from clickweir.functions.sql import VALID_MESSAGES_SQL, floor_sql
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import sketch_merge_salt
from clickweir.schemas import LOG_PARTITION_KEY
from clickweir.sources.datasets import read_table

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A KLL sketch of this size has a rank error of about 0.04%.
_SKETCH_SIZE = 8192


def _with_delay(messages: DataFrame) -> DataFrame:
    return parse_lines(messages).withColumn(
        "delay", saturating_subtract(F.unix_millis("arrived_at"), F.col("ts_ms"))
    )


def compute_delay_histogram(messages: DataFrame) -> DataFrame:
    """Count valid messages in each delay bucket, per topic and arrival hour."""
    delay = F.col("delay")
    batch_ms, timeout_ms, lookback_ms = map(
        millis, (BATCH_INTERVAL, STATE_TIMEOUT, LOOKBACK_WINDOW)
    )
    buckets = {
        "early": delay < 0,
        "within_batch": delay.between(0, batch_ms),
        "within_timeout": delay.between(batch_ms + 1, timeout_ms),
        "within_lookback": delay.between(timeout_ms + 1, lookback_ms),
        "beyond_lookback": delay > lookback_ms,
    }
    arrival_hour = (floor_div(F.unix_millis("arrived_at"), HOUR_MS) * HOUR_MS).alias(
        "arrival_hour"
    )
    counts = [F.count_if(condition).alias(name) for name, condition in buckets.items()]
    return _with_delay(messages).groupBy("topic", arrival_hour).agg(*counts)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare message delays with the batch interval, the state timeout and the batch lookback window."""
    return compute_delay_histogram(read_table(spark, data_dir, "weblog_messages"))


ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT topic, {floor_sql("arrived_ms", 3_600_000)} AS arrival_hour, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay >= 0 AND delay <= 4000) AS within_batch,
       count(*) FILTER (delay > 4000 AND delay <= 7200000) AS within_timeout,
       count(*) FILTER (delay > 7200000 AND delay <= 21600000) AS within_lookback,
       count(*) FILTER (delay > 21600000) AS beyond_lookback
FROM (SELECT topic, {floor_sql("epoch_us(arrived_at)", 1000)} // 1000 AS arrived_ms,
             arrived_ms::HUGEINT - ts_ms AS delay
      FROM {VALID_MESSAGES_SQL})
GROUP BY ALL
"""


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate delay quantiles per log partition. Only sketches are shuffled; each estimate is an observed delay."""
    merged_sketch = F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(QUANTILES.values()))
    )
    return (
        _with_delay(messages)
        .select("*", sketch_merge_salt())
        .groupBy(*LOG_PARTITION_KEY, "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint("delay", _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*LOG_PARTITION_KEY)
        .agg(*sum_columns("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 message delay for each log partition."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "weblog_messages"))
