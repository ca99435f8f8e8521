"""Test the skew-safe operators against reference results on inputs with a hot key."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweir.operators import joins
from clickweir.operators.ordering import lower_median, with_global_row_number
from clickweir.reports.attribution import PURCHASE_ATTRIBUTION_SQL, purchase_attribution
from clickweir.runtime import create_literal_df, settings
from clickweir.schemas import BIGINT, TEXT, build_schema
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def cluster_like(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs are partitioned like large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**conf, "spark.sql.shuffle.partitions": "16"}):
        yield


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_identical_hot_key_rows_and_matches_regular_join(
    spark, how
):
    join_key = (
        F.when(F.col("id") % 5 < 2, 0)
        .when(F.col("id") % 5 > 2, F.col("id") % 1000)
        .alias("key")
    )
    facts_df = spark.range(200_000, numPartitions=16).select(join_key)
    lookup_df = spark.range(0, 1000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = joins.skew_join(facts_df, lookup_df, ["key"], how)
    baseline_df = facts_df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        joined_df.groupBy(*joined_df.columns).count()
    ) == collect_sorted_rows(baseline_df.groupBy(*baseline_df.columns).count())
    assert (
        max_partition_fraction(joined_df)
        < 0.2
        < 0.4
        < max_partition_fraction(baseline_df)
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, monkeypatch
):
    facts_df = spark.range(10)
    lookup_df = spark.range(5).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts_df, lookup_df, ["id"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    shuffle_joined_df = joins.lookup_join(facts_df, lookup_df, ["id"])
    assert "Broadcast" not in get_physical_plan(shuffle_joined_df)
    assert shuffle_joined_df.count() == 5


def test_many_to_many_join_distributes_key_with_few_rows_but_high_fanout(spark):
    left_df = spark.range(2000).select(
        F.when(F.col("id") < 700, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    pairs_df = joins.many_to_many_join(left_df, left_df.toDF("key", "other"), ["key"])
    assert pairs_df.count() == pairs_df.distinct().count() == 700 * 700 + 1300
    assert max_partition_fraction(pairs_df) < 0.2


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 3000)
    numbered_df = with_global_row_number(
        create_literal_df(spark, zip(values), build_schema(value=BIGINT)),
        [F.desc("value")],
    )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "place", "value") == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_medians_are_exact_across_blocks(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "even": [1, 10**9],
        "ties": [0] * 50 + [7] * 50,
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(999)],
    }
    rows = [
        (name, *value_count)
        for name, values in groups.items()
        for value_count in Counter(values).items()
    ]
    medians_df = lower_median(
        create_literal_df(spark, rows, build_schema(name=TEXT, value=BIGINT, n=BIGINT)),
        ["name"],
        "value",
        "n",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median_low(values) for name, values in groups.items()
    }


def test_attribution_is_unchanged_when_visitors_are_split_into_ranges(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    attributed_df = purchase_attribution(spark, awkward_dir)
    assert any("blocks-" in path for path in attributed_df.inputFiles())
    assert_matches_sql(attributed_df, PURCHASE_ATTRIBUTION_SQL, awkward_dir)
