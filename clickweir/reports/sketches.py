"""Approximate reports built on mergeable sketches, whose size is bounded regardless of traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import utc_date
from clickweir.functions.hits import INTERNAL, all_non_empty, visitor_sketch
from clickweir.operators.counts import aggregate_all_grains, sketch_merge_salt
from clickweir.operators.joins import lookup_join
from clickweir.operators.ordering import with_global_row_number
from clickweir.runtime import materialize
from clickweir.schemas import BIGINT, BINARY, PRODUCT_HOUR_KEY, TEXT, build_schema
from clickweir.sources.datasets import read_table
from clickweir.sources.masters import listed
from clickweir.storage.keyed import KeyedTable, TableSpec

VISITOR_SKETCHES = TableSpec(
    "visitor_sketches",
    build_schema(product=TEXT, timestamp_hour=BIGINT, sketch=BINARY),
    PRODUCT_HOUR_KEY,
)

# A frequent-items sketch that tracks this many values has a maximum error of 0.03% of the row count.
_MAX_TRACKED_ITEMS = 10_000
# A theta sketch of 2**15 entries has a standard error of 0.6%.
_THETA_LG_NOM_ENTRIES = 15


def build_hourly_sketches(activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog (HLL) sketch of visitors per product and hour."""
    valid_activity = activity.filter(
        F.col("product").isNotNull() & F.col("visitor").isNotNull()
    )
    return valid_activity.groupBy(*PRODUCT_HOUR_KEY).agg(
        visitor_sketch().alias("sketch")
    )


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct visitors by product and day, by product, by day and overall."""
    daily = sketches.groupBy(
        "product", utc_date(F.col("timestamp_hour")).alias("activity_date")
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    return aggregate_all_grains(
        daily,
        "product",
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_visitors"),
    )


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visitor sketches per product and hour, and estimate all coarser grains from that table."""
    sketch_table = KeyedTable.scratch(spark, VISITOR_SKETCHES)
    sketch_table.upsert(
        build_hourly_sketches(read_table(spark, data_dir, "stored_activity")),
        unique=True,
    )
    return rollup_sketches(sketch_table.read())


def find_heavy_hitters(
    activity: DataFrame, min_share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find the products, visitors and pages with at least `min_share` of the hits in a single pass.

    The threshold is lowered by `margin`, which exceeds the sketch's error, so there are no false negatives.
    """
    threshold = min_share - margin
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("field_value"), F.lit(_MAX_TRACKED_ITEMS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_ITEMS)
    )
    most_frequent = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / threshold))
    )
    return (
        activity.unpivot(
            [], ["product", "visitor", "page"], "field_name", "field_value"
        )
        .filter(all_non_empty("field_value"))
        .select("*", sketch_merge_salt())
        .groupBy("field_name", "lane")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("field_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select(
            "field_name",
            "rows",
            F.inline(most_frequent).alias("field_value", "approx_hits"),
        )
        .filter(F.col("approx_hits") >= threshold * F.col("rows"))
        .drop("rows")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products, visitors and pages that dominate the traffic, using bounded memory."""
    return find_heavy_hitters(read_table(spark, data_dir, "stored_activity"))


def estimate_referrer_overlap(
    activity: DataFrame, referrer_lines: DataFrame
) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of listed external referrers.

    Hits are aggregated to one theta sketch per referrer. Only the sketches are self-joined, pairing
    each referrer with those that sort before it.
    """
    referrers = (
        listed(referrer_lines, "referrer")
        .filter(F.col("referrer") != INTERNAL)
        .select("referrer")
    )
    visits = lookup_join(
        activity.filter(all_non_empty("visitor")).select("referrer", "visitor"),
        referrers,
        ["referrer"],
    )
    referrer_sketches = (
        visits.unionByName(referrers, allowMissingColumns=True)
        .select("*", sketch_merge_salt())
        .groupBy("referrer", "lane")
        .agg(F.theta_sketch_agg("visitor", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("referrer")
        .agg(F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    numbered_sketches = with_global_row_number(
        materialize(referrer_sketches, "audiences"), ["referrer"]
    )
    left = numbered_sketches.toDF("referrer_a", "sketch_a", "place")
    right = (
        numbered_sketches.toDF("referrer_b", "sketch_b", "place")
        .filter(F.col("place") > 1)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)))
    )
    reach = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _THETA_LG_NOM_ENTRIES)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return left.join(right, "place").select(
        "referrer_a",
        "referrer_b",
        reach.alias("approx_reach"),
        F.least(overlap, reach).alias("approx_shared"),
    )


def approx_referrer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated visitor overlap and combined reach of each pair of referrers."""
    activity = read_table(spark, data_dir, "stored_activity")
    return estimate_referrer_overlap(
        activity, read_table(spark, data_dir, "referrer_lines")
    )
