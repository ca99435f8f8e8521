"""Real-time conversion matching: a stream-stream join of cart additions and purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import CONVERSION_WINDOW, millis
from clickweir.functions.hits import ADD_TO_CART, PURCHASE, all_non_empty, is_action
from clickweir.functions.numbers import floor_div
from clickweir.operators.joins import many_to_many_join
from clickweir.runtime import cached, scratch_dir
from clickweir.schemas import BIGINT, VISITOR_PRODUCT_KEY, TEXT, build_schema
from clickweir.sources.datasets import stream_table
from clickweir.storage.partitioned import PartitionedTable
from clickweir.storage.periods import MergeSpec
from clickweir.streaming.job import StreamJob

CONVERSION_SCHEMA = build_schema(
    cart_hit_id=BIGINT,
    purchase_hit_id=BIGINT,
    visitor=TEXT,
    product=TEXT,
    wait_ms=BIGINT,
)
_SHOPPING_HIT_SCHEMA = build_schema(
    hit_id=BIGINT, ts_ms=BIGINT, action=TEXT, visitor=TEXT, product=TEXT
)


def open_conversion_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open an unpartitioned Parquet table of conversions."""
    return PartitionedTable(spark, path, CONVERSION_SCHEMA, ())


def find_new_conversions(
    new_hits: DataFrame, stored_hits: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Join cart additions to subsequent purchases by visitor and product, keeping pairs with at least one new hit.

    The join key includes a time bucket, so a purchase only matches cart additions in the same or previous period.
    Skewed keys are detected on each call and distributed across all tasks.
    """
    period = floor_div(F.col("ts_ms"), millis(window))
    is_cart = is_action(ADD_TO_CART)
    join_periods = F.explode(
        F.when(is_cart, F.array(period)).otherwise(F.array(period - 1, period))
    ).alias("period")
    probe_hits = new_hits.select(
        *VISITOR_PRODUCT_KEY,
        join_periods,
        is_cart.alias("from_cart"),
        "hit_id",
        "ts_ms",
    )
    # When both hits are new, match only from the cart side to avoid duplicate pairs.
    candidate_hits = stored_hits.unionByName(new_hits.filter(~is_cart)).select(
        *VISITOR_PRODUCT_KEY,
        join_periods,
        (~is_cart).alias("from_cart"),
        F.expr("hit_id AS other_id"),
        F.expr("ts_ms AS other_ms"),
    )
    pairs = many_to_many_join(
        probe_hits, candidate_hits, [*VISITOR_PRODUCT_KEY, "period", "from_cart"]
    ).selectExpr(
        "IF(from_cart, hit_id, other_id) AS cart_hit_id",
        "IF(from_cart, other_id, hit_id) AS purchase_hit_id",
        *VISITOR_PRODUCT_KEY,
        "IF(from_cart, other_ms - ts_ms, ts_ms - other_ms) AS wait_ms",
    )
    return pairs.filter(F.col("wait_ms").between(0, millis(window)))


def start_conversion_matching(
    job: StreamJob,
    hits: DataFrame,
    conversions: PartitionedTable,
    window: timedelta = CONVERSION_WINDOW,
) -> None:
    """Append each conversion exactly once, even if its hits arrive out of order or arbitrarily late.

    Cart additions and purchases are stored by period. Each batch is joined only to stored hits with the same
    visitor and product in the same or adjacent periods.
    """
    job.require_unchanged("conversion_window", window.total_seconds())
    period = floor_div(F.col("ts_ms"), millis(window))
    append = conversions.batch_appender()
    lookup_periods = F.array(period - 1, period, period + 1)
    hit_state = job.state_table(
        MergeSpec(
            "shopping",
            _SHOPPING_HIT_SCHEMA,
            VISITOR_PRODUCT_KEY,
            lambda df: df.distinct(),
            period,
            lookup_periods,
        )
    )

    def match_batch(batch: DataFrame, write_id: str) -> None:
        with cached(batch.distinct()) as batch_hits:
            stored_hits = hit_state.related(batch_hits)
            with cached(
                batch_hits.join(stored_hits, "hit_id", "left_anti")
            ) as new_hits:
                append(find_new_conversions(new_hits, stored_hits, window), write_id)
            # Update the state last so that a retry identifies the same hits as new.
            hit_state.add(batch_hits, write_id)

    shopping_hits = hits.filter(
        is_action(ADD_TO_CART, PURCHASE) & all_non_empty(*VISITOR_PRODUCT_KEY)
    ).select(*_SHOPPING_HIT_SCHEMA.names)
    job.for_each_batch("conversions", shopping_hits, match_batch)


def stream_cart_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream site hits and return cart additions matched to purchases made within the next two hours."""
    conversions = open_conversion_table(spark, scratch_dir(spark, "conversions"))
    with StreamJob.one_off(spark) as job:
        start_conversion_matching(
            job, stream_table(spark, data_dir, "site_hits"), conversions
        )
    return conversions.read()


STREAM_CART_PURCHASE_MATCH_SQL = """
WITH hits AS (SELECT DISTINCT * FROM site_hits WHERE visitor <> '' AND product <> '')
SELECT c.hit_id AS cart_hit_id, p.hit_id AS purchase_hit_id, visitor, product, p.ts_ms - c.ts_ms AS wait_ms
FROM hits c JOIN hits p USING (visitor, product)
WHERE c.action = 'add_to_cart' AND p.action = 'purchase' AND p.ts_ms::HUGEINT - c.ts_ms BETWEEN 0 AND 7200000
"""
