"""Prune rows from the speed view once the batch view covers them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR_MS, to_epoch_ms
from clickweir.schemas import PRODUCT_HOUR_KEY
from clickweir.sources.datasets import copy_of_table
from clickweir.storage.keyed import KeyedTable, Table
from clickweir.storage.serving import BATCH_ACTIVITY, SPEED_ACTIVITY

LAST_BATCH_RUN = datetime(2023, 2, 25, 12, 20, tzinfo=UTC)


def _is_closed_hour(as_of: datetime) -> Column:
    return F.col("timestamp_hour") <= to_epoch_ms(as_of) - HOUR_MS


def hand_over(speed: KeyedTable, batch: Table, as_of: datetime) -> None:
    """Delete speed rows whose key exists in the batch view and whose hour had ended by the batch run's `as_of`.

    The delete is atomic and idempotent, so every key is always present in at least one view.
    """
    speed_keys, batch_keys = (
        view.read().filter(_is_closed_hour(as_of)).select(*PRODUCT_HOUR_KEY)
        for view in (speed, batch)
    )
    speed.delete(speed_keys.join(batch_keys, list(PRODUCT_HOUR_KEY), "left_semi"))
    speed.compact()


def speed_view_handover(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_BATCH_RUN
) -> DataFrame:
    """Return the speed rows that remain after the handover to the batch view, with the reason each was retained."""
    speed, batch = (
        copy_of_table(spark, data_dir, spec)
        for spec in (SPEED_ACTIVITY, BATCH_ACTIVITY)
    )
    hand_over(speed, batch, as_of)
    return speed.read().withColumn(
        "kept_because",
        F.when(_is_closed_hour(as_of), "not_in_batch").otherwise("open_hour"),
    )


SPEED_VIEW_HANDOVER_SQL = """
SELECT *, if(timestamp_hour <= 1677324000000, 'not_in_batch', 'open_hour') AS kept_because
FROM stream_activity_by_product
ANTI JOIN (FROM batch_activity_by_product WHERE timestamp_hour <= 1677324000000) USING (product, timestamp_hour)
"""
