"""Data quality checks for archived rows, and repair of rows written by a legacy consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import (
    ACTIONS,
    INTERNAL,
    all_non_empty,
    is_action,
    sum_columns,
    unique_visitors,
)
from clickweir.functions.weblog import PAGE_PREFIX, VISITOR_PREFIX, without_line_feed
from clickweir.runtime import scratch_dir
from clickweir.schemas import PRODUCT_HOUR_KEY
from clickweir.sources.datasets import read_table
from clickweir.sources.masters import listed
from clickweir.storage.partitioned import PartitionedTable, open_activity_archive


def build_quality_report(activity: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, and those that violate any rule, per topic and hour.

    Rows are pre-aggregated by product so that hot products do not skew the join to the product master.
    """
    rules = {
        "unknown_action": ~is_action(*ACTIONS).eqNullSafe(True),
        "missing_visitor": ~all_non_empty("visitor"),
        "missing_product": ~all_non_empty("product"),
        "stray_prev_page": all_non_empty("prev_page")
        & ~F.col("referrer").eqNullSafe(INTERNAL),
    }
    product_counts = activity.groupBy("topic", *PRODUCT_HOUR_KEY).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        F.count_if(F.greatest(*rules.values())).alias("bad_rows"),
    )
    unlisted_count = F.when(
        all_non_empty("product") & F.col("listed").isNull(), F.col("row_count")
    )
    return (
        product_counts.join(listed(product_lines, "product"), "product", "left")
        .groupBy("topic", "timestamp_hour")
        .agg(
            *sum_columns(
                "row_count", "unknown_action", "missing_visitor", "missing_product"
            ),
            F.sum(unlisted_count.otherwise(0)).alias("unlisted_product"),
            *sum_columns("stray_prev_page"),
            F.sum(unlisted_count.otherwise(F.col("bad_rows"))).alias("bad_rows"),
        )
    )


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown actions, missing fields, unexpected previous pages and unlisted products per hour."""
    return build_quality_report(
        read_table(spark, data_dir, "stored_activity"),
        read_table(spark, data_dir, "product_lines"),
    )


ARCHIVE_QUALITY_REPORT_SQL = """
SELECT topic, timestamp_hour, count(*) AS row_count, count(*) FILTER (a) AS unknown_action,
       count(*) FILTER (v) AS missing_visitor, count(*) FILTER (p) AS missing_product,
       count(*) FILTER (u) AS unlisted_product, count(*) FILTER (s) AS stray_prev_page,
       count(*) FILTER (a OR v OR p OR u OR s) AS bad_rows
FROM (SELECT *, coalesce(action, '') NOT IN ('purchase', 'add_to_cart', 'page_view') AS a,
             coalesce(visitor, '') = '' AS v, coalesce(product, '') = '' AS p,
             product <> '' AND product NOT IN (SELECT line FROM product_lines) AS u,
             prev_page <> '' AND referrer IS DISTINCT FROM 'Internal' AS s
      FROM stored_activity)
GROUP BY ALL
"""


def repair_rows(activity: DataFrame) -> DataFrame:
    """Fix swapped visitor and page values, strip the product's trailing newline, and flag `swapped` and `trimmed`."""
    page = F.col("page")
    visitor = F.col("visitor")
    product = F.col("product")
    is_swapped = page.startswith(VISITOR_PREFIX) | visitor.startswith(PAGE_PREFIX)
    return activity.withColumns(
        {
            "page": F.when(is_swapped, visitor).otherwise(page),
            "visitor": F.when(is_swapped, page).otherwise(visitor),
            "product": without_line_feed(product),
            "swapped": is_swapped.eqNullSafe(True),
            "trimmed": product.endswith("\n").eqNullSafe(True),
        }
    )


def repair_archive(activity: DataFrame, target_archive: PartitionedTable) -> DataFrame:
    """Apply repairs, write all rows to a new archive, and return repair counts per product and hour."""
    repaired = repair_rows(activity)
    target_archive.append(repaired, write_id="legacy-repair")
    return repaired.groupBy(*PRODUCT_HOUR_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if("swapped").alias("swapped_rows"),
        F.count_if("trimmed").alias("trimmed_rows"),
        unique_visitors(),
    )


def archive_legacy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rows in which a legacy consumer swapped visitor and page and left a trailing newline."""
    target_archive = open_activity_archive(
        spark, scratch_dir(spark, "archive"), partitioned=False
    )
    return repair_archive(
        read_table(spark, data_dir, "stored_activity"), target_archive
    )


ARCHIVE_LEGACY_REPAIR_SQL = r"""
SELECT repaired AS product, timestamp_hour, count(*) AS row_count, count(*) FILTER (swapped) AS swapped_rows,
       count(*) FILTER (trimmed) AS trimmed_rows,
       count(DISTINCT CASE WHEN swapped THEN page ELSE visitor END) AS unique_visitors
FROM (SELECT *, regexp_replace(product, '\n\z', '') AS repaired, repaired <> product AS trimmed,
             starts_with(page, 'Visitor-') OR starts_with(visitor, 'Page-') AS swapped
      FROM stored_activity)
GROUP BY repaired, timestamp_hour
"""
