"""Tests for input validation and repair. Log lines are synthetic; some are intentionally malformed."""

from clickweir.plans.input_checks import audit_log_files, reconcile_with_log
from clickweir.plans.log_replay import find_resent_messages
from clickweir.plans.quarantine import find_rejected_messages, repair_rejected_messages
from clickweir.reports.masters import find_product_aliases
from clickweir.runtime import create_literal_df
from clickweir.schemas import (
    HOURLY_COUNTS_SCHEMA,
    LOG_FILE_SCHEMA,
    MASTER_LINE_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from clickweir.serving.snapshots import compute_totals_across_resets
from tests.support import (
    create_activity_df,
    at,
    line,
    make_message,
    create_messages_df,
    stored,
    collect_sorted_rows,
)


def test_repair_recovers_only_hits_with_unambiguous_fields(spark):
    concatenated_lines = line(1, product="a") + line(2, product="b")
    extra_field_line = line(3).replace("\n", "\tbeta\r\n")
    lines = [
        line(),
        concatenated_lines,
        extra_field_line,
        line(" 4.9 "),
        line("n/a"),
        "5\tMail\tpage_",
        None,
    ]
    lines += [
        line(6).rstrip() + line(1677628800001),
        line(7).replace("Mail", "Ma\til"),
        line(8, product="te\ta"),
    ]
    messages_df = create_messages_df(
        spark,
        [make_message(offset, text, arrived_ms=77) for offset, text in enumerate(lines)]
        * 2,
    )
    recovered_df = repair_rejected_messages(
        find_rejected_messages(messages_df),
        create_literal_df(spark, enumerate(["a", "b", "tea"]), MASTER_LINE_SCHEMA),
    )
    assert collect_sorted_rows(
        recovered_df, "log_offset", "part", "ts_ms", "product", "time_estimated"
    ) == [
        (1, 0, 1, "a", False),
        (1, 1, 2, "b", False),
        (2, 0, 3, "tea", False),
        (3, 0, 4, "tea", False),
        (4, 0, 77, "tea", True),
    ]


def test_resend_detection_flags_duplicates_at_new_offsets_and_ignores_redeliveries(
    spark,
):
    redelivered = [make_message(0, line(1))] * 2
    malformed = [make_message(1, "junk"), make_message(2, "junk")]
    resent = [
        make_message(9, arrived_ms=5, partition=1),
        make_message(3, arrived_ms=7),
        make_message(4, arrived_ms=9),
    ]
    assert collect_sorted_rows(
        find_resent_messages(
            create_messages_df(spark, [*redelivered, *malformed, *resent * 2])
        )
    ) == [
        ("web", 0, 3, "web", 1, 9, 2),
        ("web", 0, 4, "web", 1, 9, 4),
    ]


def test_reconciliation_compares_only_offset_range_shared_by_archive_and_log(spark):
    expired = stored(8, 11, product="old")
    matched = stored(11, 12)
    duplicates = [stored(13, 14, product="jam")] * 2
    products = {10: "old", 11: "tea", 12: "lost", 13: "jam", 14: "pending"}
    messages_df = create_messages_df(
        spark,
        [make_message(offset, line(product=name)) for offset, name in products.items()],
    )
    archived_df = create_activity_df(
        spark, [expired, matched, *duplicates, stored(0, 1, partition=5)]
    )
    assert collect_sorted_rows(reconcile_with_log(archived_df, messages_df)) == [
        ("web", 0, 0, 3, 3, 1, 1)
    ]


def test_reconciliation_deduplicates_redelivered_messages(spark):
    messages_df = create_messages_df(
        spark, [make_message(0), make_message(0), make_message(1)]
    )
    report_dfs = [
        reconcile_with_log(
            create_activity_df(spark, [stored(0, 2)] * copies), messages_df
        )
        for copies in (1, 2, 3)
    ]
    assert [
        collect_sorted_rows(report_df, "missing_rows", "surplus_rows")
        for report_df in report_dfs
    ] == [[(1, 0)], [(0, 0)], [(0, 1)]]


def test_audit_detects_malformed_lines_and_truncated_or_duplicate_files(spark):
    contents = {
        "z": line() + "\n\n",
        "copy": line() + "\n\n",
        "cut": line() + "1\tMail",
        "empty": "",
        "empty too": "",
    }
    files_df = create_literal_df(
        spark,
        [
            (name, at(ms), content)
            for ms, (name, content) in enumerate(contents.items())
        ],
        LOG_FILE_SCHEMA,
    )
    assert collect_sorted_rows(audit_log_files(files_df)) == [
        ("copy", 1, 1, False, "z"),
        ("cut", 2, 1, True, None),
        ("empty", 0, 0, False, None),
        ("empty too", 0, 0, False, None),
        ("z", 1, 1, False, None),
    ]


def test_aliases_differ_in_case_spacing_or_unicode_form_only(spark):
    master_names = ["A,Café noir", "a,café noir", "", "B,tea"]
    variants = ["A,CAFÉ NOIR", " A,Café  noir\n", "A,Café noir"]
    activity_df = create_activity_df(
        spark,
        [
            stored(0, 1, product=name)
            for name in [*variants, *master_names, "A,Cafe noir", None]
        ],
    )
    aliases_df = find_product_aliases(
        activity_df,
        create_literal_df(spark, enumerate(master_names), MASTER_LINE_SCHEMA),
    )
    assert collect_sorted_rows(aliases_df) == sorted(
        (name, "A,Café noir", 1) for name in variants
    )


def run_page_view_repair(spark, page_views, stored_page_views=()):
    """Correct per-batch page view totals for state resets. None marks a batch where a product had no traffic."""
    rows = [
        (at(4000 * batch), product, 0, 0, 0, total)
        for product in page_views
        for batch, total in enumerate(page_views[product])
        if total
    ]
    stored_df = create_literal_df(
        spark,
        [(product, 0, None, 0, total) for product, total in stored_page_views],
        HOURLY_COUNTS_SCHEMA,
    )
    repaired_df = compute_totals_across_resets(
        create_literal_df(spark, rows * 2, SNAPSHOT_SCHEMA), stored_df
    )
    return collect_sorted_rows(repaired_df, "product", "resets", "page_view_count")


def test_totals_are_summed_across_resets(spark):
    assert run_page_view_repair(
        spark, {"twice": [3, 5, 1, 4, 2], "steady": [1, 6], "single": [9]}
    ) == [("twice", 2, 11)]


def test_reset_detected_on_one_key_is_applied_to_all_keys(spark):
    page_views = {
        "fell": [5, 1],
        "level": [1, 1],
        "rose": [1, None, 4],
        "stored": [None, 2],
        "new": [None, 1, 2],
    }
    assert run_page_view_repair(
        spark, page_views, [("stored", 2), ("fell", 7), ("idle", 3)]
    ) == [
        ("fell", 1, 6),
        ("level", 1, 2),
        ("rose", 1, 5),
        ("stored", 1, 4),
    ]


def test_drop_after_idle_period_is_not_a_second_reset_and_ambiguous_keys_are_skipped(
    spark,
):
    page_views = {
        "first": [5, None, 1, 2, 3],
        "later": [5, None, None, None, 1],
        "in doubt": [None, 1, 2],
    }
    assert run_page_view_repair(spark, page_views) == [("first", 1, 8), ("later", 1, 6)]
