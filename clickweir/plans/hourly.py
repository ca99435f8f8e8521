"""Compute and export hourly aggregates over the full archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import register_cart_score
from clickweir.functions.sql import CART_SCORE_SQL, hourly_counts_sql
from clickweir.operators.counts import count_actions, count_visitors
from clickweir.operators.ordering import with_global_row_number
from clickweir.runtime import scratch_dir
from clickweir.schemas import HOURLY_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
from clickweir.sources.datasets import read_table
from clickweir.storage.partitioned import PartitionedTable

COUNTS_VIEW = "hourly_activity"

_PRODUCT_COUNTS_SQL = hourly_counts_sql(
    "(FROM stored_activity WHERE product IS NOT NULL)"
)


def _load_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_actions(
        read_table(spark, data_dir, "stored_activity").filter(
            F.col("product").isNotNull()
        )
    )


def write_hourly_partitions(activity: DataFrame, path: str) -> DataFrame:
    """Write action counts partitioned by hour, and return the full table.

    Only the partitions for hours present in `activity` are overwritten, so reruns are idempotent.
    """
    table = PartitionedTable(
        activity.sparkSession, path, HOURLY_COUNTS_SCHEMA, ["timestamp_hour"]
    )
    table.replace_partitions(count_actions(activity))
    return table.read()


def activity_by_product_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, cart additions and page views per product and hour, via an hour-partitioned table."""
    return write_hourly_partitions(
        read_table(spark, data_dir, "stored_activity"), scratch_dir(spark, "hours")
    )


ACTIVITY_BY_PRODUCT_HOUR_SQL = hourly_counts_sql("stored_activity")


def visitors_by_product_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct visitor count per product and hour."""
    return count_visitors(read_table(spark, data_dir, "stored_activity"))


VISITORS_BY_PRODUCT_HOUR_SQL = """
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors FROM stored_activity GROUP BY ALL
"""


def count_hits_by_visitor(activity: DataFrame) -> DataFrame:
    """Count hits per product, hour and visitor, skipping rows with a null product or visitor."""
    valid_activity = activity.filter(
        F.col("product").isNotNull() & F.col("visitor").isNotNull()
    )
    return valid_activity.groupBy(*PRODUCT_HOUR_KEY, "visitor").agg(
        F.count("*").alias("hits")
    )


def visitor_hits_by_product_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits per product, hour and visitor, the input for audience and frequency reports."""
    return count_hits_by_visitor(read_table(spark, data_dir, "stored_activity"))


VISITOR_HITS_BY_PRODUCT_HOUR_SQL = """
SELECT product, timestamp_hour, visitor, count(*) AS hits FROM stored_activity
WHERE product IS NOT NULL AND visitor IS NOT NULL GROUP BY ALL
"""


def rank_by_cart_score(counts: DataFrame) -> DataFrame:
    """Compute the cart score and global rank of each product-hour.

    The `hourly_activity` temp view and `cart_score` function stay registered in the session for later queries.
    """
    spark = counts.sparkSession
    register_cart_score(spark)
    counts.createOrReplaceTempView(COUNTS_VIEW)
    scored = spark.sql(
        "SELECT product, timestamp_hour, add_to_cart_count, page_view_count, "
        f"cart_score(page_view_count, add_to_cart_count) AS score FROM {COUNTS_VIEW}"
    )
    return with_global_row_number(scored, [F.desc("score"), *PRODUCT_HOUR_KEY])


def cart_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product-hours by cart additions per page view."""
    return rank_by_cart_score(_load_product_counts(spark, data_dir))


CART_SCORE_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY score DESC, product, timestamp_hour) AS place
FROM (SELECT * EXCLUDE (purchase_count), {CART_SCORE_SQL} FROM ({_PRODUCT_COUNTS_SQL}))
"""


def read_busy_hours(
    spark: SparkSession, path: str, page_view_threshold: int = 2
) -> DataFrame:
    """Query exported counts by path for rows above `page_view_threshold`. The filter is pushed down to Parquet."""
    escaped_path = path.replace("`", "``")
    return spark.sql(
        f"SELECT * FROM parquet.`{escaped_path}` WHERE page_view_count > :views",
        {"views": page_view_threshold},
    )


def busy_hours_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hourly counts as unpartitioned Parquet, and read back those with more than two page views."""
    export_dir = scratch_dir(spark, "export")
    _load_product_counts(spark, data_dir).write.mode("append").parquet(export_dir)
    return read_busy_hours(spark, export_dir)


BUSY_HOURS_READBACK_SQL = (
    f"SELECT * FROM ({_PRODUCT_COUNTS_SQL}) WHERE page_view_count > 2"
)
