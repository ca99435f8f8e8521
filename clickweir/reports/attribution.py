"""Attribute purchases to external referrers. A touch is a hit that came from an external referrer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import INTERNAL, PURCHASE, all_non_empty, is_action
from clickweir.functions.numbers import saturating_subtract
from clickweir.operators.counts import deduplicate_hits
from clickweir.operators.joins import hot_keys, skew_join
from clickweir.operators.ordering import (
    with_prefix_max,
    with_range_blocks,
    with_prefix_sum,
)
from clickweir.runtime import materialize
from clickweir.schemas import HIT_SORT_KEY
from clickweir.sources.datasets import read_table


def _get_touches_and_purchases(hits: DataFrame) -> DataFrame:
    """Return deduplicated touches and purchases, with `referrer` set only on touches.

    Hits from high-volume visitors are split into range blocks to mitigate skew.
    """
    is_touch = all_non_empty("referrer", "visitor") & (F.col("referrer") != INTERNAL)
    relevant_hits = hits.filter(is_touch | is_action(PURCHASE)).withColumns(
        {
            "referrer": F.when(is_touch, F.col("referrer")),
            "purchased": is_action(PURCHASE),
            "product": F.when(is_action(PURCHASE), F.col("product")),
        }
    )
    events = deduplicate_hits(
        relevant_hits, "ts_ms", "visitor", "product", "referrer", "purchased"
    )
    return with_range_blocks(events, hot_keys(relevant_hits, ["visitor"]), HIT_SORT_KEY)


def _build_touch_struct() -> Column:
    return F.when(F.col("referrer").isNotNull(), F.struct(*HIT_SORT_KEY, "referrer"))


def last_touch(hits: DataFrame) -> DataFrame:
    """Return each purchase with the visitor's last touch, which may be the purchase itself."""
    return (
        with_prefix_max(
            _get_touches_and_purchases(hits),
            "earlier_touch",
            _build_touch_struct(),
            ["visitor"],
            HIT_SORT_KEY,
            F.col("block"),
        )
        .filter("purchased")
        .withColumn("touch", F.coalesce(_build_touch_struct(), "earlier_touch"))
        .select(
            "hit_id",
            "visitor",
            "product",
            F.col("touch.hit_id").alias("touch_hit_id"),
            "touch.referrer",
            saturating_subtract(F.col("ts_ms"), F.col("touch.ts_ms")).alias("lag_ms"),
        )
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the visitor's most recent external referrer."""
    return last_touch(read_table(spark, data_dir, "site_hits"))


PURCHASE_ATTRIBUTION_SQL = """
SELECT hit_id, visitor, product, touch.id AS touch_hit_id, touch.name AS referrer, ts_ms - touch.ms AS lag_ms
FROM (SELECT *, last_value(CASE WHEN referrer NOT IN ('', 'Internal') AND visitor <> ''
                                THEN {id: hit_id, name: referrer, ms: ts_ms} END IGNORE NULLS)
                OVER (PARTITION BY visitor ORDER BY ts_ms, hit_id) AS touch
      FROM (SELECT DISTINCT * FROM site_hits))
WHERE action = 'purchase'
"""


def compute_referrer_attribution(hits: DataFrame) -> DataFrame:
    """Attribute purchases to referrers using first-touch, last-touch and linear (`equal_shares`) models.

    A journey ends with a purchase and contains the touches since the visitor's previous purchase. `journeys`
    counts the journeys that include the referrer. Each model allocates one purchase per journey with touches.
    """
    events = _get_touches_and_purchases(hits.filter(all_non_empty("visitor")))
    purchase_flag = F.col("purchased").cast("int")
    events = with_prefix_sum(
        events, "journey", purchase_flag, ["visitor"], HIT_SORT_KEY, F.col("block")
    )
    journey_referrers = events.groupBy("visitor", "journey", "referrer").agg(
        F.count("referrer").alias("touches"),
        F.min(_build_touch_struct()).alias("first"),
        F.max(_build_touch_struct()).alias("last"),
        F.bool_or("purchased").alias("purchased"),
    )
    journey_referrers = materialize(journey_referrers, "journey-parts")
    completed_journeys = (
        journey_referrers.groupBy("visitor", "journey")
        .agg(
            F.sum("touches").alias("all_touches"),
            F.min("first").referrer.alias("opener"),
            F.max("last").referrer.alias("closer"),
            F.bool_or("purchased").alias("completed"),
        )
        .filter("completed")
    )
    return (
        skew_join(
            journey_referrers.filter(F.col("referrer").isNotNull()),
            completed_journeys,
            ["visitor", "journey"],
        )
        .groupBy("referrer")
        .agg(
            F.count("*").alias("journeys"),
            F.count_if(F.col("referrer") == F.col("opener")).alias("first_touch"),
            F.count_if(F.col("referrer") == F.col("closer")).alias("last_touch"),
            F.round(F.sum(F.col("touches") / F.col("all_touches")), 6).alias(
                "equal_shares"
            ),
        )
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare referrers under first-touch, last-touch and linear attribution."""
    return compute_referrer_attribution(read_table(spark, data_dir, "site_hits"))


MULTI_TOUCH_ATTRIBUTION_SQL = """
WITH ended AS (
    SELECT *, first_value(CASE WHEN action = 'purchase' THEN hit_id END IGNORE NULLS)
              OVER (PARTITION BY visitor ORDER BY ts_ms, hit_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
              AS purchase
    FROM (SELECT DISTINCT * FROM site_hits WHERE visitor <> '')),
touches AS (
    SELECT *, row_number() OVER (PARTITION BY purchase ORDER BY ts_ms, hit_id) AS place,
           count(*) OVER (PARTITION BY purchase) AS places
    FROM ended WHERE purchase IS NOT NULL AND referrer NOT IN ('', 'Internal'))
SELECT referrer, count(DISTINCT purchase) AS journeys, count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = places) AS last_touch, round(sum(1 / places), 6) AS equal_shares
FROM touches GROUP BY referrer
"""
