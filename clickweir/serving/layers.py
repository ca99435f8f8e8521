"""Queries that combine the speed view with the batch views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import utc_date
from clickweir.functions.hits import sum_columns
from clickweir.functions.sql import utc_date_sql
from clickweir.operators.joins import many_to_many_join
from clickweir.schemas import COUNT_COLUMN_NAMES, PRODUCT_HOUR_KEY
from clickweir.sources.datasets import read_table
from clickweir.storage.serving import BATCH_ACTIVITY, BATCH_VISITORS, SPEED_ACTIVITY

_BEST_LAYER_SQL = """(
    SELECT *, 'batch' AS layer FROM batch_activity_by_product
    UNION ALL BY NAME
    SELECT *, 'speed' AS layer
    FROM stream_activity_by_product ANTI JOIN batch_activity_by_product USING (product, timestamp_hour))"""


def _read_saved_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SPEED_ACTIVITY.name), read_table(
        spark, data_dir, BATCH_ACTIVITY.name
    )


def join_layers_by_product(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Join each speed row to all batch rows for its product, to compare a live hour with the full history."""

    def prefix_columns(df: DataFrame, layer: str) -> DataFrame:
        renames = {
            "timestamp_hour": f"{layer}_hour",
            **{name: f"{layer}_{name}" for name in COUNT_COLUMN_NAMES},
        }
        return df.withColumnsRenamed(renames)

    return many_to_many_join(
        prefix_columns(speed, "speed"), prefix_columns(batch, "batch"), ["product"]
    )


def serving_speed_batch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the speed and batch views on product (many-to-many)."""
    return join_layers_by_product(*_read_saved_layers(spark, data_dir))


SERVING_SPEED_BATCH_JOIN_SQL = """
SELECT product, s.timestamp_hour AS speed_hour, s.purchase_count AS speed_purchase_count,
       s.add_to_cart_count AS speed_add_to_cart_count, s.page_view_count AS speed_page_view_count,
       b.timestamp_hour AS batch_hour, b.purchase_count AS batch_purchase_count,
       b.add_to_cart_count AS batch_add_to_cart_count, b.page_view_count AS batch_page_view_count
FROM stream_activity_by_product s JOIN batch_activity_by_product b USING (product)
"""


def _union_layers(speed: DataFrame, batch: DataFrame) -> DataFrame:
    return speed.withColumn("is_batch", F.lit(False)).unionByName(
        batch.withColumn("is_batch", F.lit(True))
    )


def _prefer_batch_aggs() -> list[Column]:
    layer = F.when(F.max("is_batch"), "batch").when(~F.max("is_batch"), "speed")
    return [
        *(F.max_by(name, "is_batch").alias(name) for name in COUNT_COLUMN_NAMES),
        layer.alias("layer"),
    ]


def merge_layer_counts(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each key's counts and source `layer`, preferring the batch view and falling back to the speed view."""
    return (
        _union_layers(speed, batch)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(*_prefer_batch_aggs())
    )


def build_merged_view(
    speed: DataFrame, batch: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Build the full hourly view, preferring batch counts and adding unique visitors where the batch layer has them.

    The three tables are unioned into a single aggregation, so each row is shuffled once and no sort is needed.
    """
    return (
        _union_layers(speed, batch)
        .unionByName(visitors, allowMissingColumns=True)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(*_prefer_batch_aggs(), F.max("unique_visitors").alias("unique_visitors"))
        .filter(F.col("layer").isNotNull())
        .select(*PRODUCT_HOUR_KEY, *COUNT_COLUMN_NAMES, "unique_visitors", "layer")
    )


def serving_merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity from the batch layer where available, otherwise from the speed layer."""
    return build_merged_view(
        *_read_saved_layers(spark, data_dir),
        read_table(spark, data_dir, BATCH_VISITORS.name),
    )


SERVING_MERGED_VIEW_SQL = f"""
SELECT * EXCLUDE (layer), layer
FROM {_BEST_LAYER_SQL} LEFT JOIN batch_visitors_by_product USING (product, timestamp_hour)
"""


def _pivot_by_layer(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row per key with a struct of counts for each layer, null if the key is missing from that layer."""

    def nest_counts(df: DataFrame, layer: str) -> DataFrame:
        return df.select(*PRODUCT_HOUR_KEY, F.struct(*COUNT_COLUMN_NAMES).alias(layer))

    return nest_counts(speed, "speed").join(
        nest_counts(batch, "batch"), list(PRODUCT_HOUR_KEY), "full"
    )


def find_layer_mismatches(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return keys whose counts differ or that are missing from one layer, with speed minus batch for each count."""
    status = (
        F.when(F.col("batch").isNull(), "speed_only")
        .when(F.col("speed").isNull(), "batch_only")
        .otherwise("differs")
    )
    diff_columns = [
        (F.zeroifnull(f"speed.{name}") - F.zeroifnull(f"batch.{name}")).alias(
            name.replace("_count", "_diff")
        )
        for name in COUNT_COLUMN_NAMES
    ]
    mismatches = _pivot_by_layer(speed, batch).filter(
        ~F.col("speed").eqNullSafe(F.col("batch"))
    )
    return mismatches.select(*PRODUCT_HOUR_KEY, status.alias("status"), *diff_columns)


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-hours where the speed and batch views do not match."""
    return find_layer_mismatches(*_read_saved_layers(spark, data_dir))


SPEED_BATCH_RECONCILIATION_SQL = """
SELECT product, timestamp_hour,
       CASE WHEN b.product IS NULL THEN 'speed_only' WHEN s.product IS NULL THEN 'batch_only' ELSE 'differs' END
           AS status,
       coalesce(s.purchase_count, 0) - coalesce(b.purchase_count, 0) AS purchase_diff,
       coalesce(s.add_to_cart_count, 0) - coalesce(b.add_to_cart_count, 0) AS add_to_cart_diff,
       coalesce(s.page_view_count, 0) - coalesce(b.page_view_count, 0) AS page_view_diff
FROM stream_activity_by_product s FULL JOIN batch_activity_by_product b USING (product, timestamp_hour)
WHERE status <> 'differs' OR s.purchase_count IS DISTINCT FROM b.purchase_count
   OR s.add_to_cart_count IS DISTINCT FROM b.add_to_cart_count OR s.page_view_count IS DISTINCT FROM b.page_view_count
"""


def compute_daily_conversion(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute totals, conversion rates per page view and the peak hour for each product and UTC day."""
    page_views = F.col("page_view_count")
    return (
        merge_layer_counts(speed, batch)
        .fillna(0, list(COUNT_COLUMN_NAMES))
        .groupBy("product", utc_date(F.col("timestamp_hour")).alias("activity_date"))
        .agg(
            *sum_columns(*COUNT_COLUMN_NAMES),
            F.count_if(F.col("layer") == "speed").alias("speed_hours"),
            F.try_divide(F.sum("add_to_cart_count"), F.sum(page_views)).alias(
                "cart_rate"
            ),
            F.try_divide(F.sum("purchase_count"), F.sum(page_views)).alias(
                "purchase_rate"
            ),
            F.min_by("timestamp_hour", F.struct(-page_views, "timestamp_hour")).alias(
                "peak_hour"
            ),
        )
    )


def product_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily totals, conversion rates and peak hour from the merged layers."""
    return compute_daily_conversion(*_read_saved_layers(spark, data_dir))


PRODUCT_DAILY_CONVERSION_SQL = f"""
SELECT product, {utc_date_sql("timestamp_hour")} AS activity_date, sum(p)::BIGINT AS purchase_count,
       sum(c)::BIGINT AS add_to_cart_count, sum(v)::BIGINT AS page_view_count,
       count(*) FILTER (layer = 'speed') AS speed_hours, sum(c) / nullif(sum(v), 0) AS cart_rate,
       sum(p) / nullif(sum(v), 0) AS purchase_rate, first(timestamp_hour ORDER BY v DESC, timestamp_hour) AS peak_hour
FROM (SELECT product, timestamp_hour, layer, coalesce(purchase_count, 0) AS p, coalesce(add_to_cart_count, 0) AS c,
             coalesce(page_view_count, 0) AS v
      FROM {_BEST_LAYER_SQL})
GROUP BY 1, 2
"""
