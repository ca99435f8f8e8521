"""Backfill missed batch runs in time slices, tracking progress in a ledger."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import LOOKBACK_WINDOW, to_epoch_ms, millis
from clickweir.functions.hits import action_counts, sum_columns
from clickweir.functions.sql import ACTION_COUNTS_SQL
from clickweir.runtime import (
    CONCURRENT_JOBS,
    collect_bounded,
    run_in_parallel,
    create_literal_df,
    materialize,
    scratch_dir,
)
from clickweir.schemas import (
    BIGINT,
    COUNT_COLUMN_TYPES,
    COUNT_COLUMN_NAMES,
    PRODUCT_HOUR_KEY,
    build_schema,
)
from clickweir.sources.datasets import copy_of_table, read_table
from clickweir.storage.keyed import Table
from clickweir.storage.paths import Location
from clickweir.storage.serving import BATCH_ACTIVITY

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = build_schema(
    slice_start=BIGINT,
    rows_read=BIGINT,
    keys_inserted=BIGINT,
    keys_replaced=BIGINT,
    **COUNT_COLUMN_TYPES,
)

BACKFILL_START = datetime(2023, 2, 26, tzinfo=UTC)
BACKFILL_END = datetime(2023, 3, 1, 6, tzinfo=UTC)

SLICES_PER_PASS = 16


class _TimeSlice(NamedTuple):
    """A half-open interval in epoch milliseconds, with the paths of its started and finished ledger entries."""

    start: int
    end: int
    ledger: Location

    @property
    def started(self) -> Location:
        return self.ledger / "started" / f"{self.start}_{self.end}.json"

    @property
    def finished(self) -> Location:
        return self.ledger / "finished" / self.started.name


def backfill(
    activity: DataFrame,
    counts: Table,
    ledger_dir: str,
    start: datetime,
    end: datetime,
    slice_length: timedelta = LOOKBACK_WINDOW,
    concurrency: int = CONCURRENT_JOBS,
) -> DataFrame:
    """Upsert hourly counts from `start` to `end` (exclusive), and return the ledger entry for each slice.

    Slices marked as finished in the ledger are skipped. The rest are aggregated several per archive
    scan, then written and recorded individually. Slices share no keys, so writes can run concurrently.
    """
    spark = activity.sparkSession
    ledger = Location(spark, ledger_dir)
    start_ms = to_epoch_ms(start)
    end_ms = to_epoch_ms(end)
    step_ms = millis(slice_length)
    slices = [
        _TimeSlice(ts, min(ts + step_ms, end_ms), ledger)
        for ts in range(start_ms, end_ms, step_ms)
    ]
    for batch in batched(
        (time_slice for time_slice in slices if not time_slice.finished.exists()),
        SLICES_PER_PASS,
    ):
        new_counts = materialize(
            _count_by_slice(activity, batch), "backfill", partition_by=["slice_start"]
        )
        entries = _collect_ledger_entries(
            new_counts, _filter_to_slices(counts.read(), batch)
        )
        writes = (
            partial(_write_slice, time_slice, new_counts, entries, counts)
            for time_slice in batch
        )
        run_in_parallel(spark, *writes, at_once=concurrency)
    finished_entries = (time_slice.finished.read_json() for time_slice in slices)
    return create_literal_df(
        spark,
        ([entry[name] for name in LEDGER_SCHEMA.names] for entry in finished_entries),
        LEDGER_SCHEMA,
    )


def _filter_to_slices(df: DataFrame, slices: Sequence[_TimeSlice]) -> DataFrame:
    """Filter rows to the given slices and add `slice_start`. Partitions for other hours are pruned."""
    predicates = {
        time_slice.start: F.col("timestamp_hour").between(
            time_slice.start, time_slice.end - 1
        )
        for time_slice in slices
    }
    slice_start = F.coalesce(
        *(F.when(in_slice, start) for start, in_slice in predicates.items())
    ).cast("bigint")
    return df.filter(reduce(or_, predicates.values())).withColumn(
        "slice_start", slice_start
    )


def _count_by_slice(activity: DataFrame, slices: Sequence[_TimeSlice]) -> DataFrame:
    slice_activity = _filter_to_slices(
        activity.filter(F.col("product").isNotNull()), slices
    )
    return slice_activity.groupBy(*PRODUCT_HOUR_KEY, "slice_start").agg(
        F.count("*").alias("rows_read"), *action_counts()
    )


def _collect_ledger_entries(
    fresh: DataFrame, existing: DataFrame
) -> dict[int, dict[str, int]]:
    existing_keys = existing.select(*PRODUCT_HOUR_KEY, F.lit(True).alias("known"))
    totals = (
        fresh.join(existing_keys, list(PRODUCT_HOUR_KEY), "left")
        .groupBy("slice_start")
        .agg(
            F.count_if(F.col("known").isNull()).alias("keys_inserted"),
            F.count("known").alias("keys_replaced"),
            *sum_columns("rows_read", *COUNT_COLUMN_NAMES),
        )
    )
    return {
        row.slice_start: row.asDict()
        for row in collect_bounded(totals, SLICES_PER_PASS, "slices")
    }


def _write_slice(
    part: _TimeSlice,
    fresh: DataFrame,
    entries: Mapping[int, dict[str, int]],
    counts: Table,
) -> None:
    empty_entry = dict.fromkeys(LEDGER_SCHEMA.names, 0) | {"slice_start": part.start}
    # Write the ledger entry first: after the upsert, inserted keys are indistinguishable from existing ones.
    entry = part.started.remember(lambda: entries.get(part.start, empty_entry))
    counts.upsert(fresh.filter(F.col("slice_start") == part.start), unique=True)
    part.started.move_to(part.finished)
    logger.info("finished a slice: %s", entry)


def batch_layer_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill a copy of the batch view in six-hour slices, and report what each slice read and wrote."""
    counts = copy_of_table(spark, data_dir, BATCH_ACTIVITY)
    return backfill(
        read_table(spark, data_dir, "stored_activity"),
        counts,
        scratch_dir(spark, "ledger"),
        start,
        end,
    )


BATCH_LAYER_BACKFILL_SQL = f"""
WITH slices AS (SELECT unnest(range(1677369600000, 1677650400000, 21600000)) AS slice_start),
taken AS (
    SELECT a.*, b.product IS NOT NULL AS known
    FROM stored_activity a LEFT JOIN batch_activity_by_product b USING (product, timestamp_hour)
    WHERE a.product IS NOT NULL)
SELECT slice_start, count(product) AS rows_read,
       count(DISTINCT (product, timestamp_hour)) FILTER (NOT known) AS keys_inserted,
       count(DISTINCT (product, timestamp_hour)) FILTER (known) AS keys_replaced, {ACTION_COUNTS_SQL}
FROM slices LEFT JOIN taken ON timestamp_hour >= slice_start AND timestamp_hour < slice_start + 21600000
GROUP BY ALL
"""
