"""Sessionization and sliding windows, built from data pre-aggregated into fixed time slots.

The pre-aggregation is a plain `groupBy`: it combines rows before the shuffle, works on streams
and accepts late data. Afterwards, the row count per key is bounded by the time range, regardless
of how many input rows the key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from clickweir.functions.numbers import floor_div, saturating_subtract

_WINDOWS_PER_BLOCK = 1024


def window_by_key(*key_cols: Column | str) -> WindowSpec:
    """Return a `Window.partitionBy` spec suited to string keys with a common prefix, such as visitors and products.

    Spark sorts by the first eight bytes of a key and compares whole rows on a tie. A leading hash avoids the ties.
    """
    return Window.partitionBy(F.xxhash64(*key_cols), *key_cols)


def group_into_sessions(
    slots: DataFrame, key_cols: Sequence[str], min_ts: Column, max_ts: Column, gap: int
) -> GroupedData:
    """Group each key's slots into sessions, starting a new session after inactivity longer than `gap`.

    `min_ts` and `max_ts` are a slot's earliest and latest event times. A slot must be no longer than the gap,
    so that no session boundary falls inside it. A slot may be split across several overlapping rows.
    """
    window = window_by_key(*key_cols).orderBy(min_ts)
    previous_max_ts = F.max(max_ts).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = saturating_subtract(min_ts, previous_max_ts) <= gap
    return (
        slots.repartition(*key_cols)
        .withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session", F.sum("_opens").over(window))
        .groupBy(*key_cols, "session")
    )


def group_into_sliding_windows(
    slots: DataFrame, key_cols: Sequence[str], window_size: int
) -> GroupedData:
    """Group rows indexed by `slot` into sliding windows of `window_size` slots, each identified by its `last_slot`.

    Rows are first shuffled into blocks of consecutive windows and only then exploded into their windows,
    so each row is shuffled about once rather than once per window.
    """
    first_window = F.col("slot")
    last_window = F.col("slot") + (window_size - 1)
    blocks = F.sequence(
        floor_div(first_window, _WINDOWS_PER_BLOCK),
        floor_div(last_window, _WINDOWS_PER_BLOCK),
    )
    block_start = F.col("_block") * _WINDOWS_PER_BLOCK
    windows = F.sequence(
        F.greatest(first_window, block_start),
        F.least(last_window, block_start + (_WINDOWS_PER_BLOCK - 1)),
    )
    return (
        slots.withColumn("_block", F.explode(blocks))
        .repartition(*key_cols, "_block")
        .withColumn("last_slot", F.explode(windows))
        .groupBy(*key_cols, "_block", "last_slot")
    )
