"""Incremental sum and session aggregations that can merge batches in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from clickweir.functions.clock import HOUR_MS
from clickweir.functions.hits import sum_columns
from clickweir.functions.numbers import floor_div, saturating_subtract
from clickweir.operators.windows import group_into_sessions
from clickweir.runtime import cached
from clickweir.storage.keyed import Table, TableSpec
from clickweir.storage.periods import PERIODS, MergeSpec, PeriodTable

# Maps each tier's period length, in multiples of the session gap, to the number of period IDs allocated to it.
_SESSION_PERIOD_TIERS = {4: PERIODS - 1025, 128: 992, 4096: 32}


def build_hourly_sum_spec(spec: TableSpec) -> MergeSpec:
    """Build a merge spec that sums a table's value columns by key. The key must include `timestamp_hour`."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*spec.key).agg(*sum_columns(*spec.values))

    return MergeSpec(
        spec.name,
        spec.schema,
        spec.key,
        sum_by_key,
        floor_div(F.col("timestamp_hour"), HOUR_MS),
    )


def merge_and_publish_totals(
    increments: DataFrame, totals: PeriodTable, serving_table: Table, write_id: str
) -> None:
    """Add a batch's counts to the hourly `totals` and upsert the affected keys' totals. Retries are idempotent."""
    with cached(increments):
        totals.add(increments, write_id)
        serving_table.upsert(totals.related(increments), unique=True)


def sessions(
    name: str,
    schema: StructType,
    key_columns: Sequence[str],
    start_column: str,
    end_column: str,
    gap: int,
) -> MergeSpec:
    """Build a merge spec that combines each key's intervals up to `gap` apart into sessions, summing other columns.

    For timestamp columns, `gap` is in microseconds. A new interval must be no longer than `gap`. Each session
    is stored by start time in a tier whose periods are longer than the session. An interval therefore finds all
    sessions it can merge with in a few periods, and an unbounded session never forces a scan of its full range.
    """
    start, end = (
        (
            F.unix_micros(column)
            if schema[column].dataType == TimestampType()
            else F.col(column)
        )
        for column in (start_column, end_column)
    )
    count_columns = [
        column
        for column in schema.names
        if column not in (*key_columns, start_column, end_column)
    ]

    def merge_sessions(df: DataFrame) -> DataFrame:
        session_groups = group_into_sessions(df, key_columns, start, end, gap)
        return session_groups.agg(
            F.min(start_column).alias(start_column),
            F.max(end_column).alias(end_column),
            *sum_columns(*count_columns)
        )

    tier_periods, lookup_periods, tier_offset = [], [], 0
    for gaps_per_period, num_periods in _SESSION_PERIOD_TIERS.items():
        start_period, duration = floor_div(
            start, gaps_per_period * gap
        ), saturating_subtract(end, start)
        tier_periods.append(
            F.when(
                duration <= (gaps_per_period - 1) * gap,
                tier_offset + F.pmod(start_period, F.lit(num_periods)),
            )
        )
        lookup_periods += [
            tier_offset + F.pmod(start_period + step, F.lit(num_periods))
            for step in (-1, 0, 1)
        ]
        tier_offset += num_periods
    return MergeSpec(
        name,
        schema,
        key_columns,
        merge_sessions,
        F.coalesce(*tier_periods, F.lit(tier_offset)),
        F.array(*lookup_periods, F.lit(tier_offset)),
    )
