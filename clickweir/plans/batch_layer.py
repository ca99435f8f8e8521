"""The batch layer: recompute and publish action counts and exact distinct visitor counts from raw activity."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import (
    ALL_TIME,
    LOOKBACK_WINDOW,
    to_epoch_ms,
    month_later,
    utc_date,
)
from clickweir.functions.hits import cart_score
from clickweir.functions.sql import (
    ACTION_COUNTS_SQL,
    CART_SCORE_SQL,
    FILE_LINES_SQL,
    hourly_counts_sql,
    parsed_lines_sql,
    utc_date_sql,
)
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import count_actions_and_visitors
from clickweir.runtime import cached, run_in_parallel, scratch_dir
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    COUNT_COLUMN_NAMES,
    DATE,
    TEXT,
    build_schema,
)
from clickweir.sources.datasets import (
    ARCHIVE_AS_OF,
    copy_of_table,
    prepare_log_folder,
    read_table,
)
from clickweir.sources.files import read_lines
from clickweir.storage.keyed import KeyedTable, Table, TableSpec
from clickweir.storage.partitioned import PartitionedTable
from clickweir.storage.serving import BATCH_ACTIVITY, BATCH_VIEWS, BATCH_VISITORS

PRODUCT_DATE_KEY = ("product", "shifted_date")
DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    build_schema(product=TEXT, shifted_date=DATE, **COUNT_COLUMN_TYPES),
    PRODUCT_DATE_KEY,
)
DAILY_VISITORS = TableSpec(
    "daily_visitors",
    build_schema(product=TEXT, shifted_date=DATE, unique_visitors=BIGINT),
    PRODUCT_DATE_KEY,
)
DAILY_VIEWS = (DAILY_ACTIVITY, DAILY_VISITORS)


class TableNotEmptyError(RuntimeError):
    """Raised when a target table that must be empty already contains rows."""


def get_lookback_range(
    as_of: datetime | None = None, look_back: timedelta = LOOKBACK_WINDOW
) -> range:
    """Return the epoch-ms range from `look_back` before `as_of` (default: now) onward, for partition pruning."""
    return range(to_epoch_ms((as_of or datetime.now(UTC)) - look_back), ALL_TIME.stop)


def recent(
    activity: DataFrame,
    as_of: datetime | None = None,
    look_back: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Filter activity to the hours that start within `get_lookback_range`."""
    return activity.filter(
        F.col("timestamp_hour") >= get_lookback_range(as_of, look_back).start
    )


def upsert_to_tables(totals: DataFrame, *tables: Table) -> None:
    """Upsert each table's columns from `totals`, which must be aggregated by the tables' shared key."""
    for table in tables:
        table.upsert(totals, unique=True)


def publish_views(activity: DataFrame, counts: Table, visitors: Table) -> None:
    """Compute hourly action and visitor counts in one pass and upsert them, skipping rows with a null product key.

    Each write is atomic and replaces whole rows, so a rerun recovers from a failure between the two writes.
    """
    with cached(
        count_actions_and_visitors(activity.filter(F.col("product").isNotNull()))
    ) as totals:
        upsert_to_tables(totals, counts, visitors)


def refresh_hourly_views(
    activity: DataFrame,
    counts: Table,
    visitors: Table,
    as_of: datetime | None = None,
    look_back: timedelta = LOOKBACK_WINDOW,
) -> None:
    """Run the periodic batch job: recompute the lookback window in both batch views of the serving schema."""
    publish_views(recent(activity, as_of, look_back), counts, visitors)


def join_counts_and_visitors(counts: Table, visitors: Table) -> DataFrame:
    """Full outer join the counts and visitors tables on their shared key."""
    return counts.read().join(visitors.read(), list(counts.spec.key), "full")


def run_daily_batch(
    activity: DataFrame,
    counts: Table,
    visitors: Table,
    history_dir: str,
    as_of: datetime | None = None,
    look_back: timedelta = LOOKBACK_WINDOW,
    upsert: bool = False,
) -> DataFrame:
    """Publish recent activity per product and date (shifted forward one month), and return it with cart scores.

    The tables use the `DAILY_VIEWS` specs. Every run also appends its counts to a date-partitioned history
    table. A run covers only part of a day, so existing rows are overwritten only when `upsert` is set.
    """
    history = PartitionedTable(
        activity.sparkSession, history_dir, DAILY_ACTIVITY.schema, ["shifted_date"]
    )
    for table in (visitors, counts):
        if not upsert and not table.read().isEmpty():
            raise TableNotEmptyError(f"{table.spec.name} already holds rows")
    shifted_activity = (
        recent(activity, as_of, look_back)
        .withColumn("shifted_date", month_later(utc_date(F.col("timestamp_hour"))))
        .dropna(subset=list(PRODUCT_DATE_KEY))
    )
    with cached(
        count_actions_and_visitors(shifted_activity, PRODUCT_DATE_KEY)
    ) as totals:
        upsert_to_tables(totals, counts, visitors)
        history.append(totals)
    return join_counts_and_visitors(counts, visitors).select(
        *PRODUCT_DATE_KEY, "unique_visitors", *COUNT_COLUMN_NAMES, cart_score()
    )


def batch_layer_job(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Compute visitors, action counts and cart score per product and month-shifted date for the last six hours."""
    activity = read_table(spark, data_dir, "stored_activity")
    tables = (KeyedTable.scratch(spark, spec) for spec in DAILY_VIEWS)
    return run_daily_batch(activity, *tables, scratch_dir(spark, "history"), as_of)


_RECENT_SQL = "(SELECT * FROM stored_activity WHERE timestamp_hour >= 1677618000000 AND product IS NOT NULL)"

BATCH_LAYER_JOB_SQL = f"""
SELECT *, {CART_SCORE_SQL} FROM (
    SELECT product,
           CASE WHEN day = last_day(day) THEN last_day(day + 1) ELSE (day + INTERVAL 1 MONTH)::DATE END AS shifted_date,
           count(DISTINCT visitor) AS unique_visitors, {ACTION_COUNTS_SQL}
    FROM (SELECT *, {utc_date_sql("timestamp_hour")} AS day FROM {_RECENT_SQL})
    GROUP BY ALL)
"""


def batch_layer_hourly_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Recompute the last six hours in copies of both hourly batch views, and return the joined views."""
    counts, visitors = run_in_parallel(
        spark, *(partial(copy_of_table, spark, data_dir, spec) for spec in BATCH_VIEWS)
    )
    refresh_hourly_views(
        read_table(spark, data_dir, "stored_activity"), counts, visitors, as_of
    )
    return join_counts_and_visitors(counts, visitors)


BATCH_LAYER_HOURLY_REFRESH_SQL = f"""
WITH counts AS ({hourly_counts_sql(_RECENT_SQL)}),
visitors AS (SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors FROM {_RECENT_SQL} GROUP BY ALL)
SELECT * FROM (
    FROM counts UNION ALL BY NAME FROM batch_activity_by_product ANTI JOIN counts USING (product, timestamp_hour)
) FULL JOIN (
    FROM visitors UNION ALL BY NAME FROM batch_visitors_by_product ANTI JOIN visitors USING (product, timestamp_hour)
) USING (product, timestamp_hour)
"""


def run_text_batch(
    spark: SparkSession, log_dirs: Sequence[str], counts: Table, visitors: Table
) -> None:
    """Run the batch layer over directories of log files instead of the archive."""
    publish_views(parse_lines(read_lines(spark, *log_dirs)), counts, visitors)


def text_files_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action and visitor counts per product and hour directly from log files."""
    output_dir = scratch_dir(spark, "views")
    counts = KeyedTable.inside(spark, output_dir, BATCH_ACTIVITY)
    visitors = KeyedTable.inside(spark, output_dir, BATCH_VISITORS)
    run_text_batch(spark, [prepare_log_folder(spark, data_dir)], counts, visitors)
    return join_counts_and_visitors(counts, visitors)


TEXT_FILES_BATCH_JOB_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_SQL}, count(DISTINCT visitor) AS unique_visitors
FROM {parsed_lines_sql(FILE_LINES_SQL)} GROUP BY ALL
"""
