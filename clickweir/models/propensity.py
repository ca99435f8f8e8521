"""Purchase propensity model: the probability that each known visitor buys in the near future."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import to_epoch_ms
from clickweir.functions.hits import PURCHASE, is_action
from clickweir.models.profiles import features, training_points, build_visitor_profiles
from clickweir.sources.datasets import HITS_AS_OF, read_table

HORIZON = timedelta(hours=72)


def build_labelled_profiles(
    hits: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build visitor profiles as of the cutoff, labelled with whether the visitor `bought` within the horizon."""
    event_ms = F.col("ts_ms")
    cutoff_ms = to_epoch_ms(cutoff)
    purchases = hits.filter(
        is_action(PURCHASE)
        & (event_ms >= cutoff_ms)
        & (event_ms < to_epoch_ms(cutoff + horizon))
    )
    buyers = purchases.select("visitor").distinct().withColumn("bought", F.lit(True))
    return (
        build_visitor_profiles(hits.filter(event_ms < cutoff_ms))
        .join(buyers, "visitor", "left")
        .fillna(False, ["bought"])
    )


def predict_propensity(
    hits: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each visitor's `probability` of buying within the horizon after the cutoff, and the actual outcome.

    A logistic regression is trained on profiles from one horizon earlier, whose labels are all known
    by the cutoff. Later hits therefore cannot leak into the prediction.
    """
    training_profiles = build_labelled_profiles(hits, cutoff - horizon, horizon)
    training_df = training_points(
        training_profiles.withColumn("label", F.col("bought").cast("double")), "label"
    )
    scoring_profiles = build_labelled_profiles(hits, cutoff, horizon)
    weight_by_label = dict(training_df.groupBy("label").sum("weight").collect())
    if len(weight_by_label) < 2:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate for all visitors.
        probability = F.lit(
            (weight_by_label.get(1.0, 0) + 1) / (sum(weight_by_label.values()) + 2)
        )
    else:
        model = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-4).fit(
            training_df
        )
        probability = _model_to_column(model)
    return scoring_profiles.select(
        "visitor", probability.alias("probability"), "bought"
    )


def _model_to_column(model: LogisticRegressionModel) -> Column:
    """Express the predicted probability as a native column, so tasks need neither ML vectors nor the model."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(
            model.coefficients.toArray(), features(), strict=True
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = HITS_AS_OF - HORIZON
) -> DataFrame:
    """Return each visitor's predicted purchase probability and actual outcome for the last three days of hits."""
    return predict_propensity(read_table(spark, data_dir, "site_hits"), cutoff)
