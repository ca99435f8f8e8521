"""Test report boundary conditions against hand-computed expected rows."""

from datetime import date

import pytest

from clickweir import catalog
from tests.support import (
    DAY,
    HOUR,
    at,
    hit,
    line,
    make_message,
    stored,
    collect_sorted_rows,
    write_tables,
)

FIRST_DAY = date(1970, 1, 1)
DAY_BEFORE = date(1969, 12, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, leaving all other tables empty."""
    return lambda query_name, columns, **rows_by_table: collect_sorted_rows(
        catalog.queries()[query_name](spark, write_tables(tmp_path, **rows_by_table)),
        *columns.split()
    )


def row(
    hour=0,
    action="page_view",
    product="tea",
    visitor="Visitor-1",
    referrer="Mail",
    prev_page="",
):
    return (
        hour,
        referrer,
        action,
        prev_page,
        "Page-1",
        visitor,
        product,
        "web",
        0,
        "0",
        "1",
    )


def test_top_products_break_ties_by_views_then_name_and_limit_to_ten(run):
    purchases = [
        row(0, "purchase", product) for product in [*"abcdefghijkZk", "", None]
    ]
    rows = [*purchases, row(product="j"), row(product="unsold"), row(HOUR)]
    assert run(
        "top_products_per_hour",
        "place product purchase_count page_view_count",
        stored_activity=rows,
    ) == [
        (1, "k", 2, 0),
        (2, "j", 1, 1),
        *((rank, product, 1, 0) for rank, product in enumerate("Zabcdefg", start=3)),
    ]


def test_trending_requires_five_views_and_lift_above_three(run):
    view_counts = [
        ("few", 25, 4),
        ("new", 0, 4),
        ("new", 25, 5),
        ("over", 1, 39),
        ("over", 25, 5),
    ]
    view_counts += [("level", 1, 40), ("level", 25, 5)]
    rows = [
        row(hour * HOUR, product=product)
        for product, hour, count in view_counts
        for _ in range(count)
    ]
    assert run(
        "trending_products",
        "product timestamp_hour prior_views lift",
        stored_activity=rows,
    ) == [
        ("level", HOUR, 0, None),
        ("new", 25 * HOUR, 0, None),
        ("over", HOUR, 0, None),
        ("over", 25 * HOUR, 39, pytest.approx(120 / 39)),
    ]


def test_rolling_visitor_window_covers_current_and_previous_23_hours(run):
    visits = [(0, "a"), (0, "a"), (0, ""), (23, ""), (24, "b"), (48, None)]
    rows = [row(hour * HOUR, visitor=visitor) for hour, visitor in visits]
    assert run(
        "rolling_day_visitors",
        "timestamp_hour hour_visitors day_visitors",
        stored_activity=rows,
    ) == [
        (0, 2, 2),
        (23 * HOUR, 1, 2),
        (24 * HOUR, 1, 2),
        (48 * HOUR, 0, 0),
    ]


def test_brand_visitors_are_distinct_at_each_grain(run):
    rows = [
        row(-HOUR, product="A,x"),
        row(0, product="A,y"),
        row(0, product="A,unlisted", visitor=""),
        row(),
    ]
    product_lines = list(enumerate(["A,x", "A,x", "A,y", "tea"]))
    columns = "grain brand activity_date page_view_count unique_visitors"
    assert run(
        "brand_daily_rollup", columns, stored_activity=rows, product_lines=product_lines
    ) == [
        ("all", None, None, 4, 2),
        ("brand", "(unknown)", None, 2, 2),
        ("brand", "A", None, 2, 1),
        ("brand_day", "(unknown)", FIRST_DAY, 2, 2),
        ("brand_day", "A", DAY_BEFORE, 1, 1),
        ("brand_day", "A", FIRST_DAY, 1, 1),
        ("day", None, DAY_BEFORE, 1, 1),
        ("day", None, FIRST_DAY, 3, 2),
    ]


def test_catalog_coverage_reports_unmatched_products_from_both_sides(run):
    rows = [
        row(),
        row(product=""),
        row(product=None),
        *[row(HOUR, product="tea ")] * 2,
        row(-HOUR, None, "tea "),
    ]
    product_lines = list(enumerate(["tea", "", "jam", "jam"]))
    columns = "product status hits first_hour last_hour"
    assert run(
        "catalog_coverage", columns, stored_activity=rows, product_lines=product_lines
    ) == [
        ("jam", "no_traffic", 0, None, None),
        ("tea ", "unlisted", 3, -HOUR, HOUR),
    ]


def test_referrer_totals_reconcile_with_archive(run):
    rows = [
        row(),
        row(action="purchase", visitor=""),
        row(referrer=""),
        row(referrer=None, visitor=None),
    ]
    referrer_lines = list(enumerate(["Mail", "Mail", "", "Unused"]))
    columns = "status referrer hits purchase_count unique_visitors"
    assert run(
        "referrer_traffic", columns, stored_activity=rows, referrer_lines=referrer_lines
    ) == [
        ("listed", "Mail", 2, 1, 2),
        ("listed", "Unused", 0, 0, 0),
        ("missing", "", 2, 0, 1),
        ("unlisted", "", 0, 0, 0),
    ]


def test_quality_report_counts_row_with_multiple_violations_once(run):
    rows = [
        row(referrer="Internal", prev_page="Page-0"),
        row(0, None, "", None, None, "Page-0"),
        row(product="Tea"),
    ]
    columns = "row_count unknown_action missing_visitor missing_product unlisted_product stray_prev_page bad_rows"
    report = run(
        "archive_quality_report",
        columns,
        stored_activity=rows,
        product_lines=[(1, "tea"), (2, "tea")],
    )
    assert report == [(3, 1, 1, 1, 1, 1, 2)]


def test_daily_conversion_prefers_batch_rows_and_earliest_peak_hour(run):
    rows_by_view = {
        "batch_activity_by_product": [
            ("tea", 2 * HOUR, None, 1, 4),
            ("tea", -HOUR, 1, 0, None),
        ],
        "stream_activity_by_product": [
            ("tea", 2 * HOUR, 9, 9, 9),
            ("tea", HOUR, 1, 1, 4),
        ],
    }
    columns = "activity_date purchase_count page_view_count speed_hours cart_rate purchase_rate peak_hour"
    assert run("product_daily_conversion", columns, **rows_by_view) == [
        (DAY_BEFORE, 1, 0, 0, None, None, -HOUR),
        (FIRST_DAY, 1, 8, 1, 0.25, 0.125, HOUR),
    ]


def test_purchase_closes_carts_added_at_or_before_purchase_time(run):
    cutoff_ms = 1677708000000
    cart_events = [
        ("a", 5),
        ("a", 6),
        ("a", cutoff_ms),
        ("bought", 5),
        ("recent", 5),
        ("recent", cutoff_ms + 1),
        ("", 5),
    ]
    hits = [
        hit(hit_id, ts_ms, "add_to_cart", visitor)
        for hit_id, (visitor, ts_ms) in enumerate(cart_events)
    ] * 2
    hits += [
        hit(-1, 5, "purchase", "a"),
        hit(-2, 5, "purchase", "bought"),
        hit(-3, cutoff_ms, "purchase", "a", "jam"),
    ]
    columns = "visitor open_carts first_cart_ms last_cart_ms"
    assert run("abandoned_carts", columns, site_hits=hits) == [("a", 2, 6, cutoff_ms)]


def test_page_transitions_count_self_loops_and_anonymous_hits_once(run):
    transitions = [("ab", "x"), ("ab", "x"), ("ab", ""), ("aa", None), (("a", ""), "x")]
    hits = [
        hit(hit_id, visitor=visitor, move=transition)
        for hit_id, (transition, visitor) in enumerate(transitions)
    ] * 2
    hits.append(hit(9, referrer="Mail", move="ab"))
    assert run(
        "page_transitions", "prev_page page moves visitors share", site_hits=hits
    ) == [
        ("a", "a", 1, 0, 0.25),
        ("a", "b", 3, 1, 0.75),
    ]


def test_retention_cohorts_use_midnight_boundaries(run):
    visits = [
        ("a", 0),
        ("a", DAY - 1),
        ("a", 2 * DAY),
        ("b", DAY - 1),
        ("c", -1),
        ("c", 0),
        ("", 0),
    ]
    hits = [
        hit(hit_id, ts_ms, visitor=visitor)
        for hit_id, (visitor, ts_ms) in enumerate(visits)
    ]
    columns = "cohort_date days_since active_visitors cohort_size retention"
    assert run("visitor_retention_cohorts", columns, site_hits=hits) == [
        (DAY_BEFORE, 0, 1, 1, 1.0),
        (DAY_BEFORE, 1, 1, 1, 1.0),
        (FIRST_DAY, 0, 2, 2, 1.0),
        (FIRST_DAY, 2, 1, 2, 0.5),
    ]


def test_arrival_delay_buckets_have_inclusive_upper_bounds(run):
    delays = [-1, 0, 0, 4000, 4001, 2 * HOUR, 2 * HOUR + 1, 6 * HOUR, 6 * HOUR + 1]
    messages = [
        make_message(delay, line(DAY - delay), arrived_ms=DAY) for delay in delays
    ] + [make_message(7, None)]
    columns = (
        "arrival_hour early within_batch within_timeout within_lookback beyond_lookback"
    )
    assert run("arrival_delay_profile", columns, weblog_messages=messages) == [
        (DAY, 1, 3, 2, 2, 1)
    ]


def test_message_arriving_at_or_after_hour_end_is_late_unless_archived(run):
    messages = [
        make_message(9, line(product="archived"), arrived_ms=DAY),
        make_message(10, line(0, "purchase", visitor=""), arrived_ms=HOUR),
        make_message(11, arrived_ms=HOUR - 1),
        make_message(12, line(product="in time"), arrived_ms=HOUR - 1),
    ]
    columns = "product late_rows purchase_count page_view_count unique_visitors"
    recomputed_rows = run(
        "late_hours_recompute",
        columns,
        stored_activity=[stored(8, 9), stored(9, 10)],
        weblog_messages=messages,
    )
    assert recomputed_rows == [("tea", 1, 1, 3, 2)]


def test_message_on_batch_boundary_belongs_to_next_batch(run):
    messages = [
        make_message(4, None, -1),
        *[make_message(63, arrived_ms=0)] * 2,
        make_message(66, "", 3999),
        make_message(67, None, 4000),
    ]
    columns = "batch_time from_offset until_offset messages deliveries"
    assert run("microbatch_offset_ranges", columns, weblog_messages=messages) == [
        (at(0), 4, 5, 1, 1),
        (at(4000), 63, 67, 2, 3),
        (at(8000), 67, 68, 1, 1),
    ]
