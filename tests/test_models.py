"""Test the ML models on held-out hits and on inputs too small to train on."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweir.functions.sql import ACTION_COUNTS_SQL
from clickweir.models.forecast import (
    forecast_daily_total,
    forecast_views,
    hourly_view_forecast,
)
from clickweir.models.profiles import PROFILE_COLUMNS
from clickweir.models.propensity import predict_propensity, purchase_propensity
from clickweir.models.recommendations import (
    LinkModelConfig,
    compute_product_links,
    product_recommendations,
    recommend,
)
from clickweir.models.segments import segment_visitors, visitor_segments
from clickweir.runtime import settings
from clickweir.sources.datasets import read_table
from tests.support import (
    DAY,
    HOUR,
    assert_matches_sql,
    at,
    connect_duckdb,
    hit,
    create_hits_df,
    collect_sorted_rows,
)

FEBRUARY_27 = 1677456000000
MARCH_1 = FEBRUARY_27 + 2 * DAY


@pytest.mark.parametrize(
    ("tables", "least_area"), [("small_dir", 0.55), ("large_dir", 0.63)]
)
def test_propensity_meets_minimum_auc_on_holdout(spark, request, tables, least_area):
    data_dir = request.getfixturevalue(tables)
    scored_df = purchase_propensity(spark, data_dir)
    labels_sql = f"""
        SELECT visitor, count(*) FILTER (action = 'purchase' AND ts_ms - {FEBRUARY_27} BETWEEN 0 AND {3 * DAY - 1}) > 0
                        AS bought
        FROM site_hits WHERE visitor <> '' GROUP BY visitor HAVING min(ts_ms) < {FEBRUARY_27}"""
    assert_matches_sql(scored_df.drop("probability"), labels_sql, data_dir)
    scored_pdf = scored_df.toArrow().to_pandas()
    num_pos = scored_pdf.bought.sum()
    num_neg = (~scored_pdf.bought).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.bought].sum()
        - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)
    assert scored_pdf.probability.between(0, 1).all()
    assert auc >= least_area


def test_propensity_ignores_hits_at_or_after_cutoff(spark, tiny_dir):
    hits_df = read_table(spark, tiny_dir, "site_hits")
    full_scores, pre_cutoff_scores = (
        dict(
            collect_sorted_rows(
                predict_propensity(df, at(FEBRUARY_27)), "visitor", "probability"
            )
        )
        for df in (hits_df, hits_df.where(F.col("ts_ms") < FEBRUARY_27))
    )
    assert len(set(pre_cutoff_scores.values())) > 1
    assert full_scores == pytest.approx(pre_cutoff_scores, abs=1e-9)


def test_propensity_defaults_to_half_without_training_data(spark):
    hits_df = create_hits_df(
        spark,
        [
            hit(1, -1),
            hit(2, 0, "purchase"),
            hit(3, 0, visitor="new"),
            hit(4, -1, visitor=None),
        ],
    )
    assert collect_sorted_rows(predict_propensity(hits_df, at(0))) == [
        ("Visitor-1", 0.5, True)
    ]


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir", "large_dir"])
def test_segments_are_compact_and_non_empty(spark, request, tables):
    segments_pdf = (
        visitor_segments(spark, request.getfixturevalue(tables)).toArrow().to_pandas()
    )
    features = np.log1p(segments_pdf[list(PROFILE_COLUMNS)].to_numpy())
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert segments_pdf.groupby(list(PROFILE_COLUMNS)).segment.nunique().max() == 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segment_profiles_deduplicate_hits(spark, awkward_dir):
    profiles_sql = f"""
        SELECT visitor, {ACTION_COUNTS_SQL}, count(DISTINCT floor(ts_ms / {DAY})) AS active_days
        FROM (SELECT DISTINCT * FROM site_hits WHERE visitor <> '') GROUP BY visitor"""
    assert_matches_sql(
        visitor_segments(spark, awkward_dir).drop("segment"), profiles_sql, awkward_dir
    )


def test_segmentation_handles_fewer_visitors_than_clusters(spark):
    assert (
        collect_sorted_rows(
            segment_visitors(create_hits_df(spark, [hit(1, visitor="")]))
        )
        == []
    )
    segments_df = segment_visitors(
        create_hits_df(spark, [hit(1, visitor="a"), hit(2, visitor="b")])
    )
    assert collect_sorted_rows(segments_df, "visitor", "segment") == [
        ("a", 0),
        ("b", 0),
    ]


def get_products_by_visitor(data_dir, condition):
    sql = f"""SELECT visitor, list(product) FROM site_hits
              WHERE visitor <> '' AND product <> '' AND {condition} GROUP BY 1"""
    return {
        visitor: set(products)
        for visitor, products in connect_duckdb(data_dir).execute(sql).fetchall()
    }


def validate_recommendations(recommendations_df, seen_by_visitor):
    catalog = set().union(*seen_by_visitor.values())
    recs_by_visitor = defaultdict(list)
    for visitor, *rec in collect_sorted_rows(recommendations_df):
        recs_by_visitor[visitor].append(rec)
    assert recs_by_visitor.keys() <= seen_by_visitor.keys()
    for visitor, seen in seen_by_visitor.items():
        ranks, products, scores = (
            [rec[col_idx] for rec in recs_by_visitor[visitor]] for col_idx in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalog) - len(seen)) + 1))
        assert len((set(products) & catalog) - seen) == len(ranks)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {
        visitor: {product for _, product, _ in recs}
        for visitor, recs in recs_by_visitor.items()
    }


@pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
def test_recommendations_outperform_popularity_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train, holdout = (
        get_products_by_visitor(data_dir, f"ts_ms {op} {FEBRUARY_27}")
        for op in ("<", ">=")
    )
    recommended = validate_recommendations(
        product_recommendations(spark, data_dir), train
    )
    visitor_counts = Counter(product for seen in train.values() for product in seen)
    popular_products = sorted(
        visitor_counts, key=lambda product: (-visitor_counts[product], product)
    )
    model_matches = baseline_matches = 0
    for visitor in train.keys() & holdout.keys():
        model_matches += len(holdout[visitor] & recommended[visitor])
        baseline_matches += len(
            holdout[visitor]
            & set(
                islice(
                    (
                        product
                        for product in popular_products
                        if product not in train[visitor]
                    ),
                    10,
                )
            )
        )
    assert model_matches > 1.2 * baseline_matches


def test_recommends_all_unseen_products_when_fewer_than_ten_remain(spark):
    catalog = [f"product {i}" for i in range(40)]
    seen_by_visitor = {
        "all": set(catalog),
        "most": set(catalog[3:]),
        "some": set(catalog[10:]),
        "one": {catalog[0]},
    }
    rows = [
        hit(0, visitor=visitor, product=product)
        for visitor, seen in seen_by_visitor.items()
        for product in [*seen, "", None]
    ]
    assert validate_recommendations(
        recommend(create_hits_df(spark, rows)), seen_by_visitor
    )["most"] == set(catalog[:3])


def test_recommendations_are_independent_of_shuffle_partition_count(spark):
    crawler_df = spark.range(40_000).selectExpr(
        "'crawler' AS visitor", "string(id) AS product", "id AS ts_ms"
    )
    other_visitors_df = spark.range(900).selectExpr(
        "string(id div 3)", "string(id div 6 * 211 + id % 3 + id div 3 % 2)", "id"
    )
    hits_df = crawler_df.union(other_visitors_df).withColumn(
        "action", F.lit("page_view")
    )
    results = []
    for num_partitions in ("4", "7"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(collect_sorted_rows(recommend(hits_df)))
    assert results[0] == results[1]


def test_product_links_match_context_window_for_long_history(spark):
    history_df = spark.range(40_000).selectExpr(
        "'crawler' AS visitor", "id AS first_ms", "id AS item", "1 AS audience"
    )
    links_df = compute_product_links(
        history_df, LinkModelConfig(context=2, min_together=1, prior_visitors=0)
    )
    assert collect_sorted_rows(
        links_df.groupBy(F.expr("candidate - item"), "strength").count()
    ) == [(offset, 1.0, 40_000 - abs(offset)) for offset in (-2, -1, 1, 2)]


@pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
def test_forecast_outperforms_zero_and_previous_day_baselines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT product, floor(ts_ms / {HOUR})::BIGINT * {HOUR}, count(DISTINCT hit_id) FROM site_hits
              WHERE action = 'page_view' AND product <> '' GROUP BY ALL"""
    view_counts = Counter(
        {
            (product, hour): count
            for product, hour, count in connect_duckdb(data_dir).execute(sql).fetchall()
        }
    )
    rows = collect_sorted_rows(hourly_view_forecast(spark, data_dir))
    products = sorted({product for product, hour in view_counts if hour < MARCH_1})
    keys = [
        (product, hour)
        for product in products
        for hour in range(MARCH_1, MARCH_1 + DAY, HOUR)
    ]
    assert [(row[:2], row[3]) for row in rows] == [
        (key, view_counts[key]) for key in keys
    ]
    forecast, actual = np.array([row[2:] for row in rows]).T
    previous_day_views = np.array(
        [view_counts[product, hour - DAY] for product, hour in keys]
    )
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < min(
        (actual**2).sum(), ((previous_day_views - actual) ** 2).sum()
    )


def test_daily_total_forecast_distinguishes_weekends_from_weekdays():
    saturday_to_friday = np.array([9, 9, 2, 2, 2, 2, 50])
    assert forecast_daily_total(saturday_to_friday, weekday=5) == 9
    assert forecast_daily_total(np.roll(saturday_to_friday, -2), weekday=0) == 2


def test_forecast_uses_old_views_when_no_recent_views_exist(spark):
    hits_df = create_hits_df(
        spark,
        [
            hit(1, -5),
            *[hit(2, MARCH_1)] * 2,
            hit(3, MARCH_1, product="new"),
            hit(4, 0, product=None),
        ],
    )
    expected = [
        ("tea", MARCH_1 + hour * HOUR, float(hour == 23), int(hour == 0))
        for hour in range(24)
    ]
    assert collect_sorted_rows(forecast_views(hits_df, at(MARCH_1))) == expected


def test_forecast_applies_time_decay_to_views(spark):
    hits_df = create_hits_df(
        spark, [hit(1, MARCH_1 - DAY), hit(2, MARCH_1 - 43 * DAY, product="jam")]
    )
    first_hour_df = forecast_views(hits_df, at(MARCH_1)).where(
        F.col("timestamp_hour") == MARCH_1
    )
    assert dict(
        collect_sorted_rows(first_hour_df, "product", "forecast_views")
    ) == pytest.approx({"tea": 8 / 9, "jam": 1 / 9})
