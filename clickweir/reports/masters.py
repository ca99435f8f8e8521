"""Reports that join traffic to master data: referrer traffic, brand rollups and catalog coverage."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import utc_date
from clickweir.functions.hits import (
    action_counts,
    all_non_empty,
    sum_columns,
    unique_visitors,
)
from clickweir.functions.sql import ACTION_COUNTS_SQL, BRAND_SQL, utc_date_sql
from clickweir.operators.counts import aggregate_all_grains, count_actions
from clickweir.operators.joins import lookup_join
from clickweir.runtime import create_literal_df
from clickweir.schemas import COUNT_COLUMN_NAMES, TEXT, build_schema
from clickweir.sources.datasets import read_table
from clickweir.sources.masters import listed, build_product_master, with_brand


def count_traffic_by_referrer(
    activity: DataFrame, referrer_lines: DataFrame
) -> DataFrame:
    """Aggregate traffic per listed referrer, including unused ones, plus one row each for missing and unlisted."""
    master = listed(referrer_lines, "referrer")
    status = (
        F.when(F.col("listed"), "listed")
        .when(all_non_empty("referrer"), "unlisted")
        .otherwise("missing")
    )
    referrer_name = F.when(F.col("listed"), F.col("referrer")).otherwise("")
    traffic = (
        lookup_join(
            activity.select("referrer", "action", "visitor"),
            master,
            ["referrer"],
            "left",
        )
        .groupBy(status.alias("status"), referrer_name.alias("referrer"))
        .agg(F.count("*").alias("hits"), *action_counts(), unique_visitors())
    )
    catch_all_rows = [("missing", ""), ("unlisted", "")]
    catch_all_keys = create_literal_df(
        activity.sparkSession, catch_all_rows, build_schema(status=TEXT, referrer=TEXT)
    )
    report_keys = master.select(
        F.lit("listed").alias("status"), "referrer"
    ).unionByName(catch_all_keys)
    return report_keys.join(traffic, ["status", "referrer"], "left").fillna(0)


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits, actions and visitors per referrer, including unlisted and unused referrers."""
    activity = read_table(spark, data_dir, "stored_activity")
    return count_traffic_by_referrer(
        activity, read_table(spark, data_dir, "referrer_lines")
    )


REFERRER_TRAFFIC_SQL = f"""
WITH lines AS (
    SELECT 'listed' AS status, line AS referrer FROM referrer_lines WHERE line <> ''
    UNION VALUES ('missing', ''), ('unlisted', '')),
traffic AS (
    SELECT CASE WHEN coalesce(a.referrer, '') = '' THEN 'missing'
                WHEN a.referrer IN (SELECT line FROM referrer_lines) THEN 'listed' ELSE 'unlisted' END AS kind,
           a.referrer AS name, action, visitor
    FROM stored_activity a)
SELECT status, referrer, count(kind) AS hits, {ACTION_COUNTS_SQL}, count(DISTINCT visitor) AS unique_visitors
FROM lines LEFT JOIN traffic ON status = kind AND referrer = CASE WHEN kind = 'listed' THEN name ELSE '' END
GROUP BY ALL
"""


def rollup_by_brand_and_day(activity: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Compute action counts and exact distinct visitors by brand and day, by brand, by day and overall.

    Hits are pre-aggregated to one row per brand, day and visitor before being expanded to the four grains.
    """
    hits = activity.select(
        "product",
        "visitor",
        "action",
        utc_date(F.col("timestamp_hour")).alias("activity_date"),
    )
    counts_per_visitor = count_actions(
        with_brand(hits, product_lines), ["brand", "activity_date", "visitor"]
    )
    return aggregate_all_grains(
        counts_per_visitor,
        "brand",
        *sum_columns(*COUNT_COLUMN_NAMES),
        unique_visitors(),
    )


def brand_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity and distinct visitors by brand and day, with brand, day and grand totals."""
    return rollup_by_brand_and_day(
        read_table(spark, data_dir, "stored_activity"),
        read_table(spark, data_dir, "product_lines"),
    )


BRAND_DAILY_ROLLUP_SQL = f"""
SELECT ['brand_day', 'brand', 'day', 'all'][1 + grouping(brand, activity_date)] AS grain, brand, activity_date,
       {ACTION_COUNTS_SQL}, count(DISTINCT visitor) AS unique_visitors
FROM (SELECT *, {BRAND_SQL} AS brand, {utc_date_sql("timestamp_hour")} AS activity_date FROM stored_activity)
GROUP BY CUBE (brand, activity_date)
"""


def find_coverage_gaps(activity: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Return products that appear in either the product master or the activity data, but not both."""
    traffic = (
        activity.filter(all_non_empty("product"))
        .groupBy("product")
        .agg(
            F.count("*").alias("hits"),
            F.min("timestamp_hour").alias("first_hour"),
            F.max("timestamp_hour").alias("last_hour"),
        )
    )
    status = F.when(F.col("hits").isNull(), "no_traffic").when(
        F.col("listed").isNull(), "unlisted"
    )
    return (
        traffic.join(listed(product_lines, "product"), "product", "full")
        .select(
            "product",
            status.alias("status"),
            F.zeroifnull("hits").alias("hits"),
            "first_hour",
            "last_hour",
        )
        .filter(F.col("status").isNotNull())
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed products with no traffic and visited products that are not listed."""
    return find_coverage_gaps(
        read_table(spark, data_dir, "stored_activity"),
        read_table(spark, data_dir, "product_lines"),
    )


CATALOG_COVERAGE_SQL = """
SELECT product, 'unlisted' AS status, count(*) AS hits, min(timestamp_hour) AS first_hour,
       max(timestamp_hour) AS last_hour
FROM stored_activity ANTI JOIN product_lines ON product = line WHERE product <> '' GROUP BY product
UNION
SELECT line, 'no_traffic', 0, NULL, NULL FROM product_lines ANTI JOIN stored_activity ON product = line WHERE line <> ''
"""


def normalize_text(text: Column) -> Column:
    """Normalize the Unicode form, case and whitespace of a text column."""

    @F.arrow_udf("string")
    def normalize_unicode(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    # With a nullable result, a join would evaluate the Python UDF a second time just to filter out nulls.
    non_null_text = F.coalesce(normalize_unicode(text), F.lit(""))
    return F.lower(F.trim(F.regexp_replace(non_null_text, r"[ \t\r\n\xA0]+", " ")))


def find_product_aliases(activity: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Match unlisted products to listed ones by normalized name and return each match with its hit count.

    If several listed products share a normalized name, the first one in the product master is used.
    Hits are aggregated per product first, so only distinct names are compared.
    """
    normalized_name = normalize_text(F.col("product")).alias("spelling")
    master = (
        build_product_master(product_lines)
        .select("*", normalized_name)
        .groupBy("spelling")
        .agg(F.min_by("product", "first_line_no").alias("listed_product"))
    )
    unlisted = find_coverage_gaps(activity, product_lines).filter(
        F.col("status") == "unlisted"
    )
    return (
        unlisted.select("*", normalized_name)
        .join(master, "spelling")
        .select("product", "listed_product", "hits")
    )


def product_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product name variants in the traffic to the product master so their hits can be attributed."""
    return find_product_aliases(
        read_table(spark, data_dir, "stored_activity"),
        read_table(spark, data_dir, "product_lines"),
    )


def _normalize_text_sql(text: str) -> str:
    return rf"lower(trim(regexp_replace(nfc_normalize({text}), '[ \t\r\n\xA0]+', ' ', 'g'), ' '))"


PRODUCT_ALIASES_SQL = f"""
SELECT product, arg_min(line, line_no) AS listed_product, hits
FROM ({CATALOG_COVERAGE_SQL}) JOIN product_lines ON {_normalize_text_sql("product")} = {_normalize_text_sql("line")}
WHERE status = 'unlisted' AND line <> '' GROUP BY ALL
"""
