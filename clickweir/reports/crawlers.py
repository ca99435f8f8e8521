"""Detect crawlers and compute activity counts that exclude them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.clock import MINUTE_MS, hour_of
from clickweir.functions.hits import (
    ADD_TO_CART,
    PURCHASE,
    action_counts,
    all_non_empty,
    is_action,
    sum_columns,
)
from clickweir.functions.numbers import floor_div
from clickweir.functions.sql import ACTION_COUNTS_SQL
from clickweir.operators.counts import deduplicate_hits
from clickweir.operators.joins import lookup_join
from clickweir.operators.windows import window_by_key
from clickweir.reports.visitors import VISITS_SQL
from clickweir.runtime import materialize
from clickweir.schemas import PRODUCT_HOUR_KEY
from clickweir.sources.datasets import read_table


def compute_visitor_hit_rates(hits: DataFrame) -> DataFrame:
    """Return each visitor's total hits, shopping hits and peak hits in a sliding 60-second window.

    A window ending in a given clock minute contains that minute's hits so far, plus the previous minute's
    hits at a later millisecond offset. Each minute is therefore processed independently, over at most 60,000 rows.
    """
    visits = deduplicate_hits(
        hits.filter(all_non_empty("visitor")), "visitor", "ts_ms", "action"
    )
    is_current_minute = F.col("minutes_later") == 0
    counts_per_ms = (
        visits.withColumn("minutes_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "visitor",
            (floor_div(F.col("ts_ms"), MINUTE_MS) + F.col("minutes_later")).alias(
                "minute"
            ),
            F.pmod("ts_ms", F.lit(MINUTE_MS)).alias("instant"),
        )
        .agg(
            F.count_if(is_current_minute).alias("hits"),
            F.count_if(is_current_minute & is_action(ADD_TO_CART, PURCHASE)).alias(
                "shopping_hits"
            ),
            F.count_if(~is_current_minute).alias("expiring"),
        )
    )
    window = window_by_key("visitor", "minute").orderBy("instant")
    initial_count = F.sum("expiring").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_delta = F.sum(F.col("hits") - F.col("expiring")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counts_per_ms.withColumn("in_span", initial_count + running_delta)
        .groupBy("visitor")
        .agg(
            *sum_columns("hits", "shopping_hits"),
            F.max("in_span").alias("peak_minute_hits"),
        )
    )


def detect_crawlers(
    hits: DataFrame, burst_threshold: int = 30, browse_only_threshold: int = 100
) -> DataFrame:
    """Return visitors who reach `burst_threshold` hits in 60 seconds, or `browse_only_threshold` without shopping."""
    reason = F.when(F.col("peak_minute_hits") >= burst_threshold, "burst").when(
        (F.col("hits") >= browse_only_threshold) & (F.col("shopping_hits") == 0),
        "never_shops",
    )
    candidates = materialize(
        _find_crawler_candidates(hits, burst_threshold, browse_only_threshold),
        "shortlist",
    )
    hit_rates = compute_visitor_hit_rates(
        lookup_join(hits, candidates, ["visitor"], "left_semi")
    )
    return hit_rates.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _find_crawler_candidates(
    hits: DataFrame, burst_threshold: int, browse_only_threshold: int
) -> DataFrame:
    """Prefilter visitors using simple counts. At least half of any burst falls within one clock minute."""
    return (
        hits.filter(all_non_empty("visitor"))
        .groupBy("visitor", floor_div(F.col("ts_ms"), MINUTE_MS))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_action(ADD_TO_CART, PURCHASE)).alias("shopping"),
        )
        .groupBy("visitor")
        .agg(F.max("rows").alias("busiest"), *sum_columns("rows", "shopping"))
        .filter(
            (2 * F.col("busiest") >= burst_threshold)
            | ((F.col("rows") >= browse_only_threshold) & (F.col("shopping") == 0))
        )
        .select("visitor")
    )


def suspect_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected crawlers and scrapers, which inflate page views."""
    return detect_crawlers(read_table(spark, data_dir, "site_hits"))


SUSPECT_VISITORS_SQL = f"""
SELECT visitor, count(*) AS hits, count(*) FILTER (action IN ('add_to_cart', 'purchase')) AS shopping_hits,
       max(in_span) AS peak_minute_hits,
       CASE WHEN peak_minute_hits >= 30 THEN 'burst' WHEN hits >= 100 AND shopping_hits = 0 THEN 'never_shops' END
           AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY visitor ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING)
                AS in_span
      FROM {VISITS_SQL})
GROUP BY visitor HAVING reason IS NOT NULL
"""


def count_actions_excluding_visitors(hits: DataFrame, visitors: DataFrame) -> DataFrame:
    """Count actions per product and hour, excluding `visitors`, whose hits are reported as `excluded_hits`.

    Hits are not deduplicated, to match the serving views that these counts are compared with.
    """
    exclusions = materialize(
        visitors.select("visitor", F.lit(True).alias("excluded")).distinct(),
        "excluded-visitors",
    )
    activity = hits.filter(F.col("product").isNotNull()).select(
        "product", hour_of(F.col("ts_ms")).alias("timestamp_hour"), "action", "visitor"
    )
    return (
        lookup_join(activity, exclusions, ["visitor"], "left")
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(
            *action_counts(among=F.col("excluded").isNull()),
            F.count("excluded").alias("excluded_hits"),
        )
    )


def crawler_free_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts excluding crawlers and scrapers, whose page views lower a product's cart score."""
    hits = read_table(spark, data_dir, "site_hits")
    return count_actions_excluding_visitors(hits, detect_crawlers(hits))


CRAWLER_FREE_ACTIVITY_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_SQL}, count(reason) AS excluded_hits
FROM (SELECT product, ts_ms - ts_ms % 3600000 AS timestamp_hour, reason,
             CASE WHEN reason IS NULL THEN action END AS action
      FROM site_hits LEFT JOIN ({SUSPECT_VISITORS_SQL}) USING (visitor) WHERE product IS NOT NULL)
GROUP BY ALL
"""
