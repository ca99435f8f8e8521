"""Test that approximate results stay within their documented error bounds."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickweir.functions.sql import VALID_MESSAGES_SQL, utc_date_sql
from clickweir.reports import sketches
from clickweir.reports.delays import (
    QUANTILES,
    approx_delay_quantiles,
    estimate_delay_quantiles,
)
from clickweir.runtime import create_literal_df
from clickweir.schemas import MASTER_LINE_SCHEMA
from clickweir.streaming.distinct import stream_approx_visitors
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 4) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )
    assert min(estimated.values()) >= 1


def test_streaming_approx_visitor_counts(spark, data_dir):
    exact_sql = f"SELECT product, timestamp_hour, count(DISTINCT visitor) FROM {VALID_MESSAGES_SQL} GROUP BY ALL"
    assert_close_counts(
        collect_sorted_rows(stream_approx_visitors(spark, data_dir)),
        connect_duckdb(data_dir).execute(exact_sql).fetchall(),
    )


def test_visitor_sketch_rollup(spark, data_dir):
    exact_sql = f"""
        SELECT ['product_day', 'product', 'day', 'all'][1 + grouping(product, day)], product, day,
               count(DISTINCT visitor)
        FROM (SELECT *, {utc_date_sql("timestamp_hour")} AS day FROM stored_activity)
        WHERE product IS NOT NULL AND visitor IS NOT NULL GROUP BY CUBE (product, day)"""
    assert_close_counts(
        collect_sorted_rows(sketches.visitor_sketch_rollup(spark, data_dir)),
        connect_duckdb(data_dir).execute(exact_sql).fetchall(),
    )


def assert_heavy_hitters(estimated, exact):
    total = sum(exact.values())
    assert {
        value for value, hits in exact.items() if hits >= 0.005 * total
    } <= estimated.keys()
    for value, estimate in estimated.items():
        assert exact[value] >= 0.004 * total
        assert abs(estimate - exact[value]) <= max(0.001 * total, 1)


def test_heavy_hitters(spark, data_dir):
    rows = collect_sorted_rows(sketches.approx_heavy_hitters(spark, data_dir))
    for field in ("product", "visitor", "page"):
        exact = connect_duckdb(data_dir).execute(
            f"SELECT {field}, count(*) FROM stored_activity WHERE {field} <> '' GROUP BY 1"
        )
        assert_heavy_hitters(
            {value: hits for name, value, hits in rows if name == field},
            dict(exact.fetchall()),
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    value = (
        F.when(bucket < 3000, "hot")
        .when(bucket < 3050, "enough")
        .when(bucket < 3089, "too few")
    )
    activity_df = spark.range(600_000).select(
        F.coalesce(value, F.col("id").cast("string")).alias("visitor"),
        F.lit("").alias("product"),
        F.lit("").alias("page"),
    )
    estimated = dict(
        collect_sorted_rows(
            sketches.find_heavy_hitters(activity_df), "field_value", "approx_hits"
        )
    )
    assert estimated == pytest.approx({"hot": 180_000, "enough": 3000}, abs=600)


def assert_quantiles(row, delays):
    count, *estimates = row
    assert count == len(delays)
    assert estimates == sorted(estimates)
    for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
        within_tolerance = [
            delay
            for rank, delay in enumerate(delays, 1)
            if abs(rank - quantile * count) <= 0.002 * count + 1
        ]
        assert estimate in within_tolerance


def test_delay_quantiles(spark, data_dir):
    exact_sql = f"""SELECT topic, log_partition, list_sort(list(epoch_us(arrived_at) // 1000 - ts_ms))
                FROM {VALID_MESSAGES_SQL} GROUP BY ALL ORDER BY 1, 2"""
    rows = collect_sorted_rows(approx_delay_quantiles(spark, data_dir))
    for row, (*partition, delays) in zip(
        rows, connect_duckdb(data_dir).execute(exact_sql).fetchall(), strict=True
    ):
        assert list(row[:2]) == partition
        assert_quantiles(row[2:], delays)


def test_delay_quantiles_preserve_precision_of_large_values(spark):
    min_delay = 2**60 + 1
    messages_df = spark.range(300_000).selectExpr(
        "'web' AS topic",
        "0L AS log_partition",
        "timestamp_millis(0) AS arrived_at",
        f"concat(-{min_delay} - 2 * id, repeat('\\tx', 6)) AS line",
    )
    (row,) = collect_sorted_rows(estimate_delay_quantiles(messages_df))
    assert_quantiles(row[2:], range(min_delay, min_delay + 600_000, 2))


def assert_overlaps(rows, audiences):
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, reach, overlap in rows:
        exact_reach = len(audiences[a] | audiences[b])
        exact = (exact_reach, len(audiences[a] & audiences[b]))
        assert (reach, overlap) == pytest.approx(exact, abs=max(0.05 * exact_reach, 2))
        assert 0 <= overlap <= reach


def test_referrer_overlap(spark, data_dir):
    exact_sql = """SELECT line, list(visitor) FROM referrer_lines LEFT JOIN stored_activity ON referrer = line
               WHERE line NOT IN ('', 'Internal') GROUP BY ALL"""
    audiences = {
        referrer: set(visitors) - {"", None}
        for referrer, visitors in connect_duckdb(data_dir).execute(exact_sql).fetchall()
    }
    assert_overlaps(
        collect_sorted_rows(sketches.approx_referrer_overlap(spark, data_dir)),
        audiences,
    )


def test_referrer_overlap_when_audiences_exceed_sketch_capacity(spark):
    id_ranges = {"a": (0, 400_000), "b": (300_000, 500_000), "c": (10, 15)}
    activity_df = spark.range(500_000).select(
        F.col("id").cast("string").alias("visitor"),
        F.explode(
            F.array(
                *(
                    F.when(F.col("id").between(start, end - 1), name)
                    for name, (start, end) in id_ranges.items()
                )
            )
        ).alias("referrer"),
    )
    rows = collect_sorted_rows(
        sketches.estimate_referrer_overlap(
            activity_df,
            create_literal_df(spark, enumerate(id_ranges), MASTER_LINE_SCHEMA),
        )
    )
    assert_overlaps(
        rows, {name: set(range(*bounds)) for name, bounds in id_ranges.items()}
    )
