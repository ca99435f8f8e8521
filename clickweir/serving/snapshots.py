"""Apply a backlog of running-total snapshots to the speed view, and recover totals after state resets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import sum_columns
from clickweir.operators.windows import window_by_key
from clickweir.runtime import collect_bounded, run_in_parallel
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    COUNT_COLUMN_NAMES,
    PRODUCT_HOUR_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from clickweir.sources.datasets import read_table
from clickweir.storage.keyed import KeyedTable, TableSpec
from clickweir.storage.serving import SPEED_ACTIVITY

VERSIONED_TOTALS = TableSpec(
    "timed_totals",
    build_schema(
        product=TEXT, timestamp_hour=BIGINT, **COUNT_COLUMN_TYPES, written_at=TIMESTAMP
    ),
    PRODUCT_HOUR_KEY,
    version="written_at",
)

_MIN_TIMESTAMP = -(2**63)
# Enough for one batch every four seconds for six weeks.
_MAX_BATCHES = 1_000_000


def apply_snapshots(snapshots: DataFrame, table: KeyedTable, writes: int = 3) -> None:
    """Upsert a backlog of running totals in parallel writes, bucketed by a hash of the batch time.

    The table is versioned by snapshot time, so the writes are idempotent and can be applied in any order.
    """
    versioned = snapshots.withColumnRenamed("batch_time", "written_at")
    buckets = [
        versioned.filter(F.pmod(F.xxhash64("written_at"), F.lit(writes)) == bucket_id)
        for bucket_id in range(writes)
    ]
    run_in_parallel(
        snapshots.sparkSession, *(partial(table.upsert, bucket) for bucket in buckets)
    )


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed view after upserting its snapshot backlog, keeping the latest record per key."""
    table = KeyedTable.scratch(spark, VERSIONED_TOTALS)
    table.upsert(
        read_table(spark, data_dir, SPEED_ACTIVITY.name).withColumn(
            "written_at", F.lit(None)
        ),
        unique=True,
    )
    apply_snapshots(read_table(spark, data_dir, "state_snapshots"), table)
    return table.read()


SNAPSHOT_UPSERT_SQL = """
SELECT * FROM (
    FROM stream_activity_by_product
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_time), make_timestamp(epoch_us(batch_time)) AS written_at FROM state_snapshots)
QUALIFY row_number() OVER (PARTITION BY product, timestamp_hour ORDER BY written_at DESC NULLS LAST) = 1
"""


def _detect_state_resets(totals: DataFrame) -> list[tuple[int, int]]:
    """Return the fewest state resets that explain every decrease in a total, as (before, after) timestamp bounds."""
    key_window = window_by_key(*PRODUCT_HOUR_KEY).orderBy("time")
    has_decreased = F.greatest(
        *(F.col(name) < F.lag(name).over(key_window) for name in COUNT_COLUMN_NAMES)
    )
    decreases = totals.select(
        "time",
        F.lag("time").over(key_window).alias("before"),
        has_decreased.alias("fell"),
    ).filter("fell")
    resets: list[tuple[int, int]] = []
    for end, start in sorted(
        collect_bounded(
            decreases.groupBy("time").max("before"), _MAX_BATCHES, "batches"
        )
    ):
        if resets and start < resets[-1][1]:
            resets[-1] = (max(start, resets[-1][0]), resets[-1][1])
        else:
            resets.append((start, end))
    return resets


def compute_totals_across_resets(
    snapshots: DataFrame, speed_view: DataFrame
) -> DataFrame:
    """Return corrected totals for keys that were counted both before and after a state reset.

    Totals never decrease between resets, so a decrease between two snapshots of any key means that all keys
    were reset, including those with no decrease of their own. A key's corrected totals are the sum of its final
    totals in each state generation. Its `speed_view` row starts the first generation, but has no timestamp and
    so cannot date a reset. Snapshots that could be on either side of a reset are excluded to avoid double counting.
    """
    snapshot_totals = snapshots.select(
        *PRODUCT_HOUR_KEY,
        *COUNT_COLUMN_NAMES,
        F.unix_micros("batch_time").alias("time"),
    ).distinct()
    totals = snapshot_totals.union(
        speed_view.select(
            *PRODUCT_HOUR_KEY,
            *map(F.zeroifnull, COUNT_COLUMN_NAMES),
            F.lit(_MIN_TIMESTAMP),
        )
    )
    resets = _detect_state_resets(snapshot_totals)
    reset_starts, reset_ends = (
        F.lit([reset[index] for reset in resets]).cast("array<bigint>")
        for index in (0, 1)
    )
    min_prior_resets = F.size(F.filter(reset_ends, lambda end: end <= F.col("time")))
    max_prior_resets = F.size(
        F.filter(reset_starts, lambda start: start < F.col("time"))
    )
    return (
        totals.filter(min_prior_resets == max_prior_resets)
        .groupBy(*PRODUCT_HOUR_KEY, min_prior_resets.alias("life"))
        .agg(*(F.max_by(name, "time").alias(name) for name in COUNT_COLUMN_NAMES))
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg((F.count("*") - 1).alias("resets"), *sum_columns(*COUNT_COLUMN_NAMES))
        .filter(F.col("resets") > 0)
    )


def snapshot_reset_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the totals of product-hours that were undercounted because of a state reset."""
    speed_view = read_table(spark, data_dir, SPEED_ACTIVITY.name)
    return compute_totals_across_resets(
        read_table(spark, data_dir, "state_snapshots"), speed_view
    )


SNAPSHOT_RESET_REPAIR_SQL = """
WITH RECURSIVE totals AS (
    SELECT DISTINCT product, timestamp_hour, epoch_us(batch_time) AS us,
           purchase_count AS p, add_to_cart_count AS c, page_view_count AS v
    FROM state_snapshots
    UNION ALL
    SELECT product, timestamp_hour, -9223372036854775807,
           coalesce(purchase_count, 0), coalesce(add_to_cart_count, 0), coalesce(page_view_count, 0)
    FROM stream_activity_by_product),
falls AS (
    SELECT lag(us) OVER in_time AS since, us FROM totals WHERE us > -9223372036854775807
    WINDOW in_time AS (PARTITION BY product, timestamp_hour ORDER BY us)
    QUALIFY p < lag(p) OVER in_time OR c < lag(c) OVER in_time OR v < lag(v) OVER in_time),
noticed(us) AS (
    SELECT min(us) FROM falls
    UNION ALL
    SELECT (SELECT min(f.us) FROM falls f WHERE f.since >= n.us) FROM noticed n WHERE n.us IS NOT NULL),
losses AS (SELECT n.us, max(f.since) AS since FROM noticed n JOIN falls f ON f.since < n.us GROUP BY n.us),
lives AS (
    SELECT *, (SELECT count(*) FROM losses l WHERE l.us <= t.us) AS life FROM totals t
    WHERE NOT EXISTS (FROM losses l WHERE l.since < t.us AND t.us < l.us))
SELECT product, timestamp_hour, count(*) - 1 AS resets, sum(p)::BIGINT AS purchase_count,
       sum(c)::BIGINT AS add_to_cart_count, sum(v)::BIGINT AS page_view_count
FROM (FROM lives QUALIFY us = max(us) OVER (PARTITION BY product, timestamp_hour, life))
GROUP BY product, timestamp_hour HAVING resets > 0
"""
