"""Visitor behavior reports: landing pages, concurrent sessions and cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR_MS, MINUTE_MS, SESSION_GAP, millis, utc_date
from clickweir.functions.hits import PURCHASE, all_non_empty, is_action, sum_columns
from clickweir.functions.numbers import floor_div
from clickweir.functions.sql import floor_sql, utc_date_sql
from clickweir.operators.ordering import lower_median
from clickweir.operators.windows import group_into_sessions, window_by_key
from clickweir.runtime import materialize
from clickweir.sources.datasets import read_table

VISITS_SQL = "(SELECT DISTINCT * FROM site_hits WHERE visitor <> '')"


def sessions(hits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize hits into one row per session, with `landing_page`, `start_ms`, `duration_ms`, `bounced` and `bought`.

    Duplicate hits do not affect any of these aggregates, so the input does not need to be deduplicated.
    """
    time_buckets = (
        hits.filter(all_non_empty("visitor"))
        .groupBy("visitor", floor_div(F.col("ts_ms"), millis(gap)).alias("slot"))
        .agg(
            F.min(F.struct("ts_ms", "hit_id", "page")).alias("entry"),
            F.max(F.struct("ts_ms", "hit_id")).alias("exit"),
            F.bool_or(is_action(PURCHASE)).alias("bought"),
        )
    )
    return (
        group_into_sessions(
            time_buckets,
            ["visitor"],
            F.col("entry.ts_ms"),
            F.col("exit.ts_ms"),
            millis(gap),
        )
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            F.bool_or("bought").alias("bought"),
        )
        .select(
            "visitor",
            F.coalesce("entry.page", F.lit("")).alias("landing_page"),
            F.col("entry.ts_ms").alias("start_ms"),
            (F.col("exit.ts_ms") - F.col("entry.ts_ms")).alias("duration_ms"),
            (F.col("exit.hit_id") == F.col("entry.hit_id")).alias("bounced"),
            F.col("bought").eqNullSafe(True).alias("bought"),
        )
    )


def compute_landing_page_metrics(hits: DataFrame) -> DataFrame:
    """Compute session metrics per landing page, deriving the exact median from a histogram of durations."""
    histogram = (
        sessions(hits)
        .groupBy("landing_page", "duration_ms")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bounced").alias("bounces"),
            F.count_if("bought").alias("buying_sessions"),
        )
    )
    histogram = materialize(histogram, "durations")
    medians = lower_median(histogram, ["landing_page"], "duration_ms", "sessions")
    totals = histogram.groupBy("landing_page").agg(
        *sum_columns("sessions", "bounces", "buying_sessions")
    )
    return totals.join(
        medians.withColumnRenamed("duration_ms", "median_duration_ms"), "landing_page"
    )


def landing_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, bounces, sessions with a purchase and median duration by landing page."""
    return compute_landing_page_metrics(read_table(spark, data_dir, "site_hits"))


_SESSIONS_SQL = f"""(
    WITH gaps AS (
        SELECT *, ts_ms::HUGEINT - lag(ts_ms) OVER (PARTITION BY visitor ORDER BY ts_ms) AS gap FROM {VISITS_SQL}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY visitor ORDER BY ts_ms) AS visit FROM gaps)
    SELECT first(coalesce(page, '') ORDER BY ts_ms, hit_id) AS landing_page, count(*) AS hits,
           bool_or(action = 'purchase') AS bought, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
           end_ms - start_ms AS duration
    FROM numbered GROUP BY visitor, visit)"""

LANDING_PAGE_SESSIONS_SQL = f"""
SELECT landing_page, count(*) AS sessions, count(*) FILTER (hits = 1) AS bounces,
       count(*) FILTER (bought) AS buying_sessions,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_duration_ms
FROM {_SESSIONS_SQL} GROUP BY landing_page
"""


def compute_session_concurrency(hits: DataFrame) -> DataFrame:
    """Compute sessions started, total session minutes and peak per-minute concurrency for each hour.

    A session is open in every clock minute from its first hit through its last. Sessions with the
    same first and last minute are pre-aggregated before being exploded into one row per minute.
    """
    first_minute = floor_div(F.col("start_ms"), MINUTE_MS).alias("first")
    last_minute = floor_div(F.col("start_ms") + F.col("duration_ms"), MINUTE_MS).alias(
        "last"
    )
    minute = F.col("minute")
    open_sessions = F.col("open")
    return (
        sessions(hits)
        .groupBy(first_minute, last_minute)
        .agg(F.count("*").alias("open"))
        .withColumn("minute", F.explode(F.sequence("first", "last")))
        .groupBy("minute")
        .agg(
            *sum_columns("open"),
            F.sum(F.when(minute == F.col("first"), open_sessions).otherwise(0)).alias(
                "started"
            ),
        )
        .groupBy(
            F.try_multiply(floor_div(minute, 60), F.lit(HOUR_MS)).alias(
                "timestamp_hour"
            )
        )
        .agg(
            F.sum("started").alias("sessions_started"),
            F.sum("open").alias("session_minutes"),
            F.max("open").alias("peak_sessions"),
            F.try_multiply(
                F.min_by(minute, F.struct(-open_sessions, minute)), F.lit(MINUTE_MS)
            ).alias("peak_minute"),
        )
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report concurrent sessions per hour for web tier capacity planning."""
    return compute_session_concurrency(read_table(spark, data_dir, "site_hits"))


CONCURRENT_SESSIONS_SQL = f"""
SELECT {floor_sql("ms", 3_600_000)} AS timestamp_hour, sum(started)::BIGINT AS sessions_started,
       sum(n)::BIGINT AS session_minutes, max(n) AS peak_sessions, first(ms ORDER BY n DESC, ms) AS peak_minute
FROM (SELECT ms, count(*) AS n, count(*) FILTER (ms <= start_ms) AS started
      FROM (SELECT start_ms, unnest(generate_series({floor_sql("start_ms", 60_000)}, end_ms, 60000)) AS ms
            FROM {_SESSIONS_SQL})
      GROUP BY ms)
GROUP BY 1
"""


def retention(hits: DataFrame) -> DataFrame:
    """Compute the count and share of active visitors in each cohort by days since their first visit."""
    visitor_days = (
        hits.filter(all_non_empty("visitor"))
        .select("visitor", utc_date(F.col("ts_ms")).alias("day"))
        .distinct()
    )
    return (
        visitor_days.filter(F.col("day").isNotNull())
        .withColumn("cohort_date", F.min("day").over(window_by_key("visitor")))
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
    )


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily retention for visitor cohorts defined by first visit date."""
    return retention(read_table(spark, data_dir, "site_hits"))


VISITOR_RETENTION_COHORTS_SQL = f"""
WITH days AS (SELECT DISTINCT visitor, {utc_date_sql("ts_ms")} AS day FROM site_hits WHERE visitor <> ''),
cohorts AS (
    SELECT visitor, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM days GROUP BY visitor)
SELECT cohort_date, (day - cohort_date)::INT AS days_since, count(*) AS active_visitors, cohort_size,
       count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (visitor) GROUP BY cohort_date, days_since, cohort_size
"""
