"""Visitor profiles: the four behavioural features used by the visitor models."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.clock import DAY_MS
from clickweir.functions.hits import action_counts, all_non_empty
from clickweir.functions.numbers import floor_div
from clickweir.operators.counts import deduplicate_hits
from clickweir.runtime import materialize
from clickweir.schemas import COUNT_COLUMN_NAMES

PROFILE_COLUMNS = (*COUNT_COLUMN_NAMES, "active_days")


def build_visitor_profiles(hits: DataFrame) -> DataFrame:
    """Return the three action counts and the number of active UTC days for each identified visitor."""
    return (
        deduplicate_hits(
            hits.filter(all_non_empty("visitor")), "visitor", "ts_ms", "action"
        )
        .groupBy("visitor")
        .agg(
            *action_counts(),
            F.count_distinct(floor_div(F.col("ts_ms"), DAY_MS)).alias("active_days")
        )
    )


def features() -> list[Column]:
    """Return the profile columns, log-scaled so that crawlers don't dominate."""
    return [F.log1p(name) for name in PROFILE_COLUMNS]


def with_features(profiles: DataFrame) -> DataFrame:
    """Add the `features` vector column."""
    return profiles.withColumn("features", array_to_vector(F.array(*features())))


def training_points(profiles: DataFrame, *label_cols: str) -> DataFrame:
    """Return the distinct profile and label combinations, each with its visitor count as `weight`.

    Most visitors share their profile with many others, so training iterates over far fewer rows
    than there are visitors while optimizing the same objective.
    """
    points = profiles.groupBy(*PROFILE_COLUMNS, *label_cols).agg(
        F.count("*").alias("weight")
    )
    return with_features(
        materialize(
            points.sortWithinPartitions(*PROFILE_COLUMNS, *label_cols),
            "training-points",
        )
    )
