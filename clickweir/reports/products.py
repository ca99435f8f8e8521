"""Product time series reports: best sellers, trending products and rolling distinct visitors.

The window functions run over hourly aggregates, so each product's partition size is bounded by the
number of hours rather than by its traffic.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.clock import DAY_MS, HOUR_MS
from clickweir.functions.hits import PAGE_VIEW, all_non_empty, is_action
from clickweir.operators.counts import count_actions
from clickweir.operators.ordering import top_per_group
from clickweir.operators.windows import window_by_key
from clickweir.schemas import PRODUCT_HOUR_KEY
from clickweir.sources.datasets import read_table


def rank_best_sellers(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` products by purchases, breaking ties by page views and then name."""
    sold_products = count_actions(activity.filter(all_non_empty("product"))).filter(
        F.col("purchase_count") > 0
    )
    order_by = [F.desc("purchase_count"), F.desc("page_view_count"), "product"]
    return top_per_group(sold_products, ["timestamp_hour"], order_by, top_n).select(
        "timestamp_hour", "place", "product", "purchase_count", "page_view_count"
    )


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products for each hour."""
    return rank_best_sellers(read_table(spark, data_dir, "stored_activity"))


TOP_PRODUCTS_PER_HOUR_SQL = """
SELECT timestamp_hour, product, count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       (row_number() OVER (PARTITION BY timestamp_hour
                           ORDER BY purchase_count DESC, page_view_count DESC, product))::INT AS place
FROM stored_activity WHERE product <> ''
GROUP BY timestamp_hour, product HAVING purchase_count > 0 QUALIFY place <= 10
"""


def find_trending_products(
    activity: DataFrame, min_views: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return product-hours with more than `min_lift` times the mean hourly views of the previous 24 hours."""
    prior_day_window = (
        window_by_key("product").orderBy("timestamp_hour").rangeBetween(-DAY_MS, -1)
    )
    views = F.col("page_view_count")
    prior_views = F.col("prior_views")
    return (
        activity.filter(is_action(PAGE_VIEW) & all_non_empty("product"))
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(F.count("*").alias("page_view_count"))
        .withColumn(
            "prior_views", F.coalesce(F.sum(views).over(prior_day_window), F.lit(0))
        )
        .filter((views >= min_views) & (24 * views > min_lift * prior_views))
        .withColumn("lift", F.try_divide(views, prior_views / 24))
    )


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product-hours whose page views spike relative to the product's previous 24 hours."""
    return find_trending_products(read_table(spark, data_dir, "stored_activity"))


TRENDING_PRODUCTS_SQL = """
WITH views AS (
    SELECT product, timestamp_hour, count(*) AS n FROM stored_activity
    WHERE action = 'page_view' AND product <> '' GROUP BY ALL)
SELECT a.product, a.timestamp_hour, a.n AS page_view_count, coalesce(sum(b.n), 0)::BIGINT AS prior_views,
       a.n / (sum(b.n) / 24) AS lift
FROM views a LEFT JOIN views b ON a.product = b.product AND a.timestamp_hour - b.timestamp_hour BETWEEN 1 AND 86400000
WHERE a.n >= 5 GROUP BY 1, 2, 3 HAVING 8 * a.n > prior_views
"""


def count_rolling_visitors(activity: DataFrame, window_hours: int = 24) -> DataFrame:
    """Count exact distinct visitors per product for each hour and for the `window_hours` ending with that hour.

    To avoid copying visits into every window, each interval in which a visitor is counted emits +1 when
    it starts and -1 when it expires. The rolling count is the running sum of these deltas.
    """
    hour = F.col("timestamp_hour")
    lookback_ms = (window_hours - 1) * HOUR_MS
    has_visitor = F.col("visitor").isNotNull()
    visitor_window = window_by_key("product", "visitor").orderBy("timestamp_hour")
    visits = (
        activity.filter(F.col("product").isNotNull())
        .select(*PRODUCT_HOUR_KEY, "visitor")
        .distinct()
    )
    flagged_visits = visits.withColumns(
        {
            "starts": has_visitor
            & ~(
                F.try_subtract(hour, F.lag(hour).over(visitor_window)) <= lookback_ms
            ).eqNullSafe(True),
            "ends": has_visitor
            & ~(
                F.try_subtract(F.lead(hour).over(visitor_window), hour) <= lookback_ms
            ).eqNullSafe(True),
        }
    )
    is_expiry = F.col("leaving")
    deltas = (
        flagged_visits.withColumn("leaving", F.explode(F.lit([False, True])))
        .filter(~is_expiry | F.col("ends"))
        .groupBy(
            "product",
            F.when(is_expiry, F.try_add(hour, F.lit(lookback_ms + 1)))
            .otherwise(hour)
            .alias("timestamp_hour"),
        )
        .agg(
            F.bool_or(~is_expiry).alias("visited"),
            F.count_if(has_visitor & ~is_expiry).alias("hour_visitors"),
            F.sum(F.when(is_expiry, -1).otherwise(F.col("starts").cast("int"))).alias(
                "change"
            ),
        )
    )
    running_window = (
        window_by_key("product")
        .orderBy(hour.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.withColumn("day_visitors", F.sum("change").over(running_window))
        .filter("visited")
        .select(*PRODUCT_HOUR_KEY, "hour_visitors", "day_visitors")
    )


def rolling_day_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 24-hour distinct visitors per product, which cannot be summed from hourly counts."""
    return count_rolling_visitors(read_table(spark, data_dir, "stored_activity"))


ROLLING_DAY_VISITORS_SQL = """
WITH visits AS (SELECT DISTINCT product, timestamp_hour, visitor FROM stored_activity)
SELECT h.product, h.timestamp_hour,
       count(DISTINCT visitor) FILTER (v.timestamp_hour = h.timestamp_hour) AS hour_visitors,
       count(DISTINCT visitor) AS day_visitors
FROM (SELECT DISTINCT product, timestamp_hour FROM visits) h
JOIN visits v ON h.product = v.product AND h.timestamp_hour - v.timestamp_hour BETWEEN 0 AND 82800000
GROUP BY ALL
"""
