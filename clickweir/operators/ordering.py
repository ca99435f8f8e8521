"""Ranks, prefix aggregates and medians that avoid sorting a whole table or group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.numbers import floor_div
from clickweir.operators.joins import HotKeys
from clickweir.operators.windows import window_by_key
from clickweir.runtime import create_literal_df, materialize
from clickweir.schemas import BIGINT, INT, build_schema

MAX_TASK_ROWS = 2**33
_MEDIAN_BLOCK_SIZE = 2**16


def row_index_in_partition() -> Column:
    """Return a row's 0-based index within its partition: the low 33 bits of `monotonically_increasing_id`."""
    return F.monotonically_increasing_id().bitwiseAND(MAX_TASK_ROWS - 1)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_k: int,
) -> DataFrame:
    """Return the first `top_k` rows of each group, with their 1-based rank as `place`.

    Spark applies the limit in every task before the shuffle, so only the top rows of a large group are shuffled.
    """
    row_number = F.row_number().over(window_by_key(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number as `place`. The ordering must have no ties.

    Rows are numbered within each range partition. Only the partition sizes, one row each, are
    collected and broadcast as offsets to turn the local indexes into global row numbers.
    """
    numbered = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_row": row_index_in_partition()}
    )
    numbered = materialize(numbered, "ranges")
    partition_sizes = dict(sorted(numbered.groupBy("_range").count().collect()))
    start_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    offsets_df = create_literal_df(
        df.sparkSession, start_offsets, build_schema(_range=INT, _start=BIGINT)
    )
    joined = numbered.join(F.broadcast(offsets_df), "_range")
    return joined.select(*df.columns, (F.col("_start") + F.col("_row")).alias("place"))


def with_range_blocks(
    df: DataFrame, hot: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Add a `block` column that range-partitions the hot groups evenly by `order_by`; it is null for other groups."""
    non_hot_df = df.filter(~hot.match()).withColumn("block", F.lit(None).cast("int"))
    if not hot:
        return non_hot_df
    hot_df = df.filter(hot.match()).repartitionByRange(*hot.columns, *order_by)
    return non_hot_df.unionByName(
        materialize(hot_df.withColumn("block", F.spark_partition_id()), "blocks")
    )


def with_prefix_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows in each group, or null if there are none.

    `block` must be non-decreasing in the sort order; it may be null for all rows of a small group.
    """
    return _with_prefix_aggregate(
        df, output_col, value, group_cols, order_by, block, F.max, F.greatest
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in each group, starting at 0. See `with_prefix_max`."""
    return _with_prefix_aggregate(
        df,
        output_col,
        value,
        group_cols,
        order_by,
        block,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def _with_prefix_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an exclusive prefix aggregate using one window within each block and a second over the block totals."""
    preceding_rows = (Window.unboundedPreceding, -1)
    blocked = df.withColumn("_block", block)
    block_prefixes = (
        blocked.filter(F.col("_block").isNotNull())
        .groupBy(*group_cols, "_block")
        .agg(aggregate(value).alias("_total"))
        .withColumn(
            "_carried",
            aggregate(F.col("_total")).over(
                Window.partitionBy(*group_cols)
                .orderBy("_block")
                .rowsBetween(*preceding_rows)
            ),
        )
    )
    local_prefix = aggregate(value).over(
        window_by_key(*group_cols, "_block")
        .orderBy(*order_by)
        .rowsBetween(*preceding_rows)
    )
    return (
        blocked.repartition(*group_cols, "_block")
        .withColumn("_inside", local_prefix)
        .join(block_prefixes, [*group_cols, "_block"], "left")
        .select(
            *df.columns, combine(F.col("_carried"), F.col("_inside")).alias(output_col)
        )
    )


def lower_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact median of an integer column, taking the lower middle value for even counts.

    The histogram has one row per group and value, with the value's frequency in `weight_col`.
    """
    block = floor_div(F.col(value_col), _MEDIAN_BLOCK_SIZE)
    # Join the group total per block so that a high-cardinality group is not joined in a single task.
    totals = (
        histogram.groupBy(*group_cols, block.alias("_value_block"))
        .agg(F.sum(weight_col).alias("_size"))
        .withColumn("_size", F.sum("_size").over(Window.partitionBy(*group_cols)))
    )
    cumulative = with_prefix_sum(
        histogram, "_below", F.col(weight_col), group_cols, [value_col], block
    )
    weight_below = F.col("_below")
    total_weight = F.col("_size")
    return (
        cumulative.withColumn("_value_block", block)
        .join(totals, [*group_cols, "_value_block"])
        .filter(
            (2 * weight_below < total_weight)
            & (2 * (weight_below + F.col(weight_col)) >= total_weight)
        )
        .select(*group_cols, value_col)
    )
