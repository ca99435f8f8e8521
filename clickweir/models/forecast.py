"""Hourly page view forecasts per product.

Most products have too few views to estimate their own seasonality, so the forecast is top-down: the
product's recent share of all views multiplied by the shop-wide forecast for that hour.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR_MS, to_epoch_ms
from clickweir.functions.hits import PAGE_VIEW, all_non_empty, is_action
from clickweir.functions.numbers import floor_div
from clickweir.runtime import materialize
from clickweir.sources.datasets import HITS_AS_OF, read_table

HALF_LIFE = timedelta(days=14)


def forecast_daily_total(last_week: np.ndarray, weekday: int) -> float | None:
    """Forecast shop-wide views for `weekday` (Monday is 0) as the median for that day type over the last seven days.

    The day types are weekend and working day. Days without views are ignored; returns None if no days remain.
    """
    is_same_day_type = ((weekday + np.arange(7)) % 7 >= 5) == (weekday >= 5)
    totals = last_week[is_same_day_type & (last_week > 0)]
    return float(np.median(totals)) if len(totals) else None


def _forecast_shop_views(history: DataFrame, weekday: int) -> np.ndarray:
    """Forecast shop-wide views for 24 hours by applying the historical hour-of-day distribution to a daily total.

    The total comes from `forecast_daily_total`, falling back to the historical daily mean.
    """
    daily_views = history.groupBy(floor_div(F.col("hour"), 24).alias("day")).agg(
        F.sum("views").alias("views")
    )
    last_week = dict(daily_views.filter("day >= -7").collect())
    total = forecast_daily_total(
        np.array([last_week.get(day, 0) for day in range(-7, 0)]), weekday
    )
    views_by_hour = dict(
        history.groupBy(F.pmod("hour", F.lit(24))).sum("views").collect()
    )
    hourly_shares = np.array([views_by_hour.get(hour, 0) for hour in range(24)]) / max(
        1, sum(views_by_hour.values())
    )
    return hourly_shares * (total or daily_views.agg(F.avg("views")).first()[0] or 0)


def forecast_views(
    hits: DataFrame, day: datetime, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Return forecast and actual hourly views for the 24 hours from `day`, for each previously viewed product.

    A product's share is based on all earlier views, weighted by exponential decay with the given `half_life`.
    """
    first_hour = to_epoch_ms(day) // HOUR_MS
    hour = F.col("hour")
    hourly_views = (
        hits.filter(is_action(PAGE_VIEW) & all_non_empty("product"))
        .groupBy(
            "product", (floor_div(F.col("ts_ms"), HOUR_MS) - first_hour).alias("hour")
        )
        .agg(F.count_distinct("hit_id").alias("views"))
    )
    hourly_views = materialize(hourly_views, "hourly-views")

    history = hourly_views.filter(hour < 0)
    # Measure age from the latest view so the weights cannot all underflow.
    age = F.lit(history.agg(F.max("hour")).first()[0] or 0) - hour
    level = F.sum(F.col("views") * F.pow(0.5, age / (half_life / timedelta(hours=1))))
    hourly_factors = _forecast_shop_views(history, day.weekday()) / (
        history.agg(level).first()[0] or 1
    )
    return (
        history.groupBy("product")
        .agg(level.alias("level"))
        .select(
            "*", F.posexplode(F.lit(hourly_factors.tolist())).alias("hour", "per_level")
        )
        .join(hourly_views.filter(hour.between(0, 23)), ["product", "hour"], "left")
        .select(
            "product",
            ((hour.cast("bigint") + first_hour) * HOUR_MS).alias("timestamp_hour"),
            (F.col("level") * F.col("per_level")).alias("forecast_views"),
            F.zeroifnull("views").alias("actual_views"),
        )
    )


def hourly_view_forecast(
    spark: SparkSession, data_dir: str, day: datetime = HITS_AS_OF - timedelta(days=1)
) -> DataFrame:
    """Return forecast and actual hourly page views per product for `day`, by default the dataset's last day."""
    return forecast_views(read_table(spark, data_dir, "site_hits"), day)
