"""Incrementally recompute the product-hours affected by late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR_MS
from clickweir.functions.hits import action_counts, unique_visitors
from clickweir.functions.numbers import is_in_values
from clickweir.functions.sql import (
    ACTION_COUNTS_SQL,
    PENDING_MESSAGES_SQL,
    parsed_lines_sql,
)
from clickweir.functions.weblog import parse_lines
from clickweir.operators.joins import lookup_join
from clickweir.runtime import materialize
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    PRODUCT_HOUR_KEY,
    TEXT,
    build_schema,
)
from clickweir.sources.datasets import read_table, open_saved_archive
from clickweir.sources.offsets import get_archive_offsets, filter_from_offsets
from clickweir.storage.keyed import KeyedTable, TableSpec
from clickweir.storage.partitioned import PartitionedTable

CORRECTIONS = TableSpec(
    "corrections",
    build_schema(
        product=TEXT,
        timestamp_hour=BIGINT,
        late_rows=BIGINT,
        **COUNT_COLUMN_TYPES,
        unique_visitors=BIGINT,
    ),
    PRODUCT_HOUR_KEY,
)

_MAX_LISTED_HOURS = 10_000


def late_hours(archive: PartitionedTable, messages: DataFrame) -> DataFrame:
    """Recompute action counts and unique visitors for each product-hour with a late, unarchived message.

    A message is late if it arrived after its hour ended. Only the archive partitions for the affected
    hours are scanned, and only rows with the affected keys are shuffled.
    """
    columns = [*PRODUCT_HOUR_KEY, "action", "visitor"]
    is_late = F.unix_millis("arrived_at") - HOUR_MS >= F.col("timestamp_hour")
    unarchived = parse_lines(
        filter_from_offsets(messages, get_archive_offsets(archive))
    ).select(*columns, is_late.alias("late"))
    affected_keys = materialize(
        unarchived.filter("late").select(*PRODUCT_HOUR_KEY).distinct(), "late-keys"
    )
    archived = filter_to_key_hours(archive.read(), affected_keys).select(
        *columns, F.lit(False).alias("late")
    )
    return (
        lookup_join(
            unarchived.unionByName(archived),
            affected_keys,
            PRODUCT_HOUR_KEY,
            "left_semi",
        )
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(F.count_if("late").alias("late_rows"), *action_counts(), unique_visitors())
    )


def filter_to_key_hours(archived: DataFrame, keys: DataFrame) -> DataFrame:
    """Prune the scan to the hours in `keys`, unless there are more than `_MAX_LISTED_HOURS` of them."""
    hours = [
        hour
        for (hour,) in keys.select("timestamp_hour")
        .distinct()
        .limit(_MAX_LISTED_HOURS + 1)
        .collect()
    ]
    return (
        archived.filter(is_in_values("timestamp_hour", hours))
        if len(hours) <= _MAX_LISTED_HOURS
        else archived
    )


def late_hours_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the product-hours affected by late messages into a keyed table."""
    corrections = KeyedTable.scratch(spark, CORRECTIONS)
    archive = open_saved_archive(spark, data_dir)
    corrections.upsert(
        late_hours(archive, read_table(spark, data_dir, "weblog_messages")), unique=True
    )
    return corrections.read()


LATE_HOURS_RECOMPUTE_SQL = f"""
SELECT product, timestamp_hour, count(*) FILTER (late) AS late_rows, {ACTION_COUNTS_SQL},
       count(DISTINCT visitor) AS unique_visitors
FROM (SELECT product, timestamp_hour, action, visitor, false AS late FROM stored_activity
      UNION ALL
      SELECT product, timestamp_hour, action, visitor, epoch_us(arrived_at) // 1000 - 3600000 >= timestamp_hour
      FROM {parsed_lines_sql(PENDING_MESSAGES_SQL)})
GROUP BY product, timestamp_hour HAVING late_rows > 0
"""
