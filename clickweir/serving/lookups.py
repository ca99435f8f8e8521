"""Queries against a single serving view."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.hits import cart_score
from clickweir.functions.sql import CART_SCORE_SQL
from clickweir.operators.ordering import top_per_group
from clickweir.schemas import COUNT_COLUMN_NAMES, PRODUCT_HOUR_KEY
from clickweir.sources.datasets import read_table
from clickweir.storage.serving import BATCH_ACTIVITY, SPEED_ACTIVITY

BEST_SELLER = "Quorvane,Everyday Oat Drink 1 l"


def get_top_cart_scores(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top product-hours by score. Each task keeps a local top N, and only the global top N are ranked."""
    sort_order = [F.desc("score"), *PRODUCT_HOUR_KEY]
    top_scores = (
        counts.select(*PRODUCT_HOUR_KEY, cart_score()).orderBy(*sort_order).limit(limit)
    )
    return top_scores.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def cart_score_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product-hours in the batch view with the most cart additions per page view."""
    return get_top_cart_scores(read_table(spark, data_dir, BATCH_ACTIVITY.name))


CART_SCORE_TOP_FIVE_SQL = f"""
SELECT (row_number() OVER (ORDER BY score DESC, product, timestamp_hour))::INT AS place, *
FROM (SELECT product, timestamp_hour, {CART_SCORE_SQL} FROM batch_activity_by_product)
QUALIFY place <= 5
"""


def get_product_history(view: DataFrame, product: str) -> DataFrame:
    """Return a product's hours in a view, ranked latest first. Only the key columns are read."""
    product_hours = view.filter(F.col("product") == product).select(*PRODUCT_HOUR_KEY)
    recency_window = Window.partitionBy("product").orderBy(F.desc("timestamp_hour"))
    return product_hours.withColumn(
        "place", F.row_number().over(recency_window).cast("bigint")
    )


def product_history_lookup(
    spark: SparkSession, data_dir: str, product: str = BEST_SELLER
) -> DataFrame:
    """Return a product's hourly history from the batch view, ranked latest first."""
    return get_product_history(
        read_table(spark, data_dir, BATCH_ACTIVITY.name), product
    )


PRODUCT_HISTORY_LOOKUP_SQL = f"""
SELECT product, timestamp_hour, row_number() OVER (ORDER BY timestamp_hour DESC) AS place
FROM batch_activity_by_product WHERE product = '{BEST_SELLER}'
"""


def get_latest_hours(counts: DataFrame, num_hours: int = 3) -> DataFrame:
    """Return the latest `num_hours` rows for each product, ranked latest first."""
    return top_per_group(
        counts, ["product"], [F.desc("timestamp_hour")], num_hours
    ).select(*PRODUCT_HOUR_KEY, "place", *COUNT_COLUMN_NAMES)


def latest_hours_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three hours for each product in the speed view."""
    return get_latest_hours(read_table(spark, data_dir, SPEED_ACTIVITY.name))


LATEST_HOURS_PER_PRODUCT_SQL = """
SELECT product, timestamp_hour, (row_number() OVER (PARTITION BY product ORDER BY timestamp_hour DESC))::INT AS place,
       purchase_count, add_to_cart_count, page_view_count
FROM stream_activity_by_product QUALIFY place <= 3
"""
