"""Test reports over time-ordered visitor hits, using inputs small enough to verify by hand."""

import pytest

from clickweir import catalog
from clickweir.operators import joins
from clickweir.reports.attribution import (
    multi_touch_attribution,
    compute_referrer_attribution,
)
from clickweir.reports.crawlers import count_actions_excluding_visitors, detect_crawlers
from clickweir.reports.pages import page_paths, count_three_page_paths
from clickweir.reports.shopping import funnel
from clickweir.reports.visitors import compute_session_concurrency
from clickweir.runtime import settings
from tests.support import (
    HOUR,
    MINUTE,
    assert_matches_sql,
    hit,
    create_hits_df,
    collect_sorted_rows,
)


def test_funnel_finds_in_order_cart_event_among_out_of_order_events(spark):
    actions = {"v": "page_view", "c": "add_to_cart", "p": "purchase"}
    cases = {
        "vcp": (1, 1, 1),
        "cvcpc": (1, 1, 1),
        "cvpc": (1, 1, 0),
        "cvp": (1, 0, 0),
        "pvc": (1, 1, 0),
        "cp": None,
    }
    rows = [
        hit(0, ms, actions[step], product=sequence)
        for sequence in cases
        for ms, step in enumerate(sequence)
    ]
    expected = sorted(
        (sequence, *counts) for sequence, counts in cases.items() if counts
    )
    assert collect_sorted_rows(funnel(create_hits_df(spark, rows * 2))) == expected


def test_each_attribution_model_credits_one_purchase_per_journey(spark):
    referrers = [
        "Mail",
        "Search",
        "Internal",
        "Search",
        "Internal",
        "Internal",
        "Mail",
        "Ad",
    ]
    purchase_indices = {4, 5, 6}
    rows = [
        hit(n, n, "purchase" if n in purchase_indices else None, referrer=name)
        for n, name in enumerate(referrers)
    ]
    assert collect_sorted_rows(
        compute_referrer_attribution(create_hits_df(spark, rows * 2))
    ) == [
        ("Mail", 2, 2, 1, pytest.approx(4 / 3)),
        ("Search", 1, 0, 1, pytest.approx(2 / 3)),
    ]


def test_page_paths_require_connected_transitions_within_session(spark):
    transitions = [(0, "ab"), (1, "bc"), (31, "cd"), (62, "de"), (63, "xy")]
    rows = [
        hit(minute, minute * MINUTE, move=transition)
        for minute, transition in transitions
    ]
    assert collect_sorted_rows(
        count_three_page_paths(create_hits_df(spark, rows * 2))
    ) == [("a", "b", "c", 1, 1), ("b", "c", "d", 1, 1)]


def test_concurrency_counts_sessions_as_active_between_hits(spark):
    minutes_by_visitor = {"long": [58, 62], "short": [61], "": [61]}
    rows = [
        hit(minute, minute * MINUTE, visitor=visitor)
        for visitor, minutes in minutes_by_visitor.items()
        for minute in minutes
    ]
    assert collect_sorted_rows(
        compute_session_concurrency(create_hits_df(spark, rows))
    ) == [(0, 1, 2, 1, 58 * MINUTE), (HOUR, 1, 4, 2, 61 * MINUTE)]


def test_crawler_burst_across_minute_boundary_is_detected_and_excluded(spark):
    burst_hits = [hit(n, 30_000 + 2000 * n, visitor="scraper") for n in range(30)]
    hits_df = create_hits_df(
        spark,
        [
            *burst_hits,
            *[hit(30, visitor="echo")] * 40,
            hit(31, action="purchase", visitor=None),
        ],
    )
    assert collect_sorted_rows(
        detect_crawlers(hits_df), "visitor", "peak_minute_hits"
    ) == [("scraper", 30)]
    assert collect_sorted_rows(
        count_actions_excluding_visitors(hits_df, detect_crawlers(hits_df))
    ) == [("tea", 0, 1, 0, 40, 30)]


@pytest.mark.parametrize("query", [page_paths, multi_touch_attribution])
def test_splitting_skewed_visitor_keys_preserves_results(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        assert_matches_sql(
            query(spark, awkward_dir), catalog.get_reference_sql(query), awkward_dir
        )
