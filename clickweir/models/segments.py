"""Visitor segmentation by browsing and purchase behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.models.profiles import (
    training_points,
    build_visitor_profiles,
    with_features,
)
from clickweir.runtime import cached, run_in_parallel, materialize
from clickweir.sources.datasets import read_table


def segment_visitors(
    hits: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each visitor's profile and k-means `segment`, using the lowest-cost model of several seeded runs."""
    profiles = materialize(build_visitor_profiles(hits), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    params = {
        "k": num_segments,
        "weightCol": "weight",
        "predictionCol": "segment",
        "maxIter": 100,
        "tol": 1e-3,
    }
    with cached(training_points(profiles)) as training_df:
        fit_jobs = (
            partial(KMeans(seed=seed, solver="row", **params).fit, training_df)
            for seed in range(num_runs)
        )
        models = run_in_parallel(hits.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(with_features(profiles)).drop("features")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments and return them with the profile counts used for clustering."""
    return segment_visitors(read_table(spark, data_dir, "site_hits"))
