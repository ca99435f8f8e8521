"""Aggregations published by the batch and speed layers. The same code handles batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.hits import action_counts, unique_visitors
from clickweir.runtime import create_literal_df
from clickweir.schemas import PRODUCT_HOUR_KEY, TEXT, build_schema


def count_actions(
    activity: DataFrame, key_cols: Sequence[str] = PRODUCT_HOUR_KEY
) -> DataFrame:
    """Count purchases, cart additions and page views per key. Other actions create a row but are not counted.

    On a stream these are running totals. There is no watermark, so a late hit updates its event-time hour.
    """
    return activity.groupBy(*key_cols).agg(*action_counts())


def count_visitors(
    activity: DataFrame, key_cols: Sequence[str] = PRODUCT_HOUR_KEY
) -> DataFrame:
    """Return the exact distinct visitor count per key. Batch input only."""
    return activity.groupBy(*key_cols).agg(unique_visitors())


def count_actions_and_visitors(
    activity: DataFrame, key_cols: Sequence[str] = PRODUCT_HOUR_KEY
) -> DataFrame:
    """Count actions and distinct visitors per key in a single pass. Batch input only."""
    return activity.groupBy(*key_cols).agg(*action_counts(), unique_visitors())


def deduplicate_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Select `hit_id` and the given columns, and drop duplicates. Duplicates are combined before the shuffle."""
    return hits.select("hit_id", *columns).distinct()


def sketch_merge_salt() -> Column:
    """Return a salt column that spreads a group's sketches across tasks, so no single task merges them all."""
    return (F.spark_partition_id() % 256).alias("lane")


def aggregate_all_grains(
    df: DataFrame, dimension: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `dimension` and `activity_date`, by each alone and overall; `grain` identifies the level.

    Unlike a cube, this returns a grand total row of zeros even for empty input.
    """
    key_cols = ["grain", dimension, "activity_date"]
    grains = F.expr(
        f"""stack(4, '{dimension}_day', {dimension}, activity_date, '{dimension}', {dimension}, NULL,
                     'day', NULL, activity_date, 'all', NULL, NULL)"""
    )
    expanded = df.select(
        grains.alias(*key_cols), *(name for name in df.columns if name not in key_cols)
    )
    grand_total = create_literal_df(
        df.sparkSession, [("all",)], build_schema(grain=TEXT)
    )
    return (
        expanded.unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*aggregates)
        .fillna(0)
    )
