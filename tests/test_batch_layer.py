from datetime import UTC, date, datetime, timedelta

import pytest

from clickweir.functions.clock import to_epoch_ms
from clickweir.plans.backfill import backfill
from clickweir.plans.batch_layer import (
    DAILY_VIEWS,
    TableNotEmptyError,
    recent,
    get_lookback_range,
    refresh_hourly_views,
    run_daily_batch,
    join_counts_and_visitors,
)
from clickweir.plans.two_layer import LayerMismatchError, run_both_layers
from clickweir.runtime import create_literal_df
from clickweir.schemas import HOURLY_COUNTS_SCHEMA
from clickweir.storage.keyed import KeyedTable
from clickweir.storage.partitioned import open_activity_archive
from clickweir.storage.serving import BATCH_ACTIVITY, BATCH_VISITORS
from tests.support import (
    HOUR,
    InjectedFailure,
    create_activity_df,
    at,
    inject_rename_failure,
    list_data_files,
    hit,
    create_hits_df,
    stored,
    collect_sorted_rows,
)


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable.inside(spark, str(tmp_path), BATCH_ACTIVITY)


def test_lookback_includes_boundary_and_future_hours_and_prunes_older_files(
    spark, tmp_path
):
    archive = open_activity_archive(spark, str(tmp_path))
    archive.append(
        create_activity_df(
            spark, [stored(0, 3, hour=hours * HOUR) for hours in (0, 1, 99)]
        )
    )
    (tmp_path / list_data_files(tmp_path)[0]).write_text(
        "corrupted on purpose: reading this file would fail"
    )
    assert collect_sorted_rows(
        recent(archive.read(), as_of=at(7 * HOUR)), "timestamp_hour"
    ) == [(HOUR,), (99 * HOUR,)]
    pruned_df = archive.read(get_lookback_range(as_of=at(7 * HOUR)))
    assert len(pruned_df.inputFiles()) == 2
    assert collect_sorted_rows(pruned_df) == [
        stored(0, 3, hour=HOUR),
        stored(0, 3, hour=99 * HOUR),
    ]


def test_lookback_is_relative_to_current_time_by_default(spark):
    now_ms = to_epoch_ms(datetime.now(UTC))
    activity_df = create_activity_df(
        spark,
        [stored(0, 1, hour=now_ms - 7 * HOUR), stored(1, 2, hour=now_ms - 5 * HOUR)],
    )
    assert collect_sorted_rows(recent(activity_df), "from_offset") == [("1",)]
    assert recent(activity_df, look_back=timedelta(hours=8)).count() == 2


def test_daily_batch_rejects_non_empty_tables_unless_upsert_is_enabled(spark, tmp_path):
    activity_df = create_activity_df(
        spark,
        [
            stored(0, 4),
            *[stored(0, 4, action="add_to_cart")] * 2,
            stored(0, 4, product=None),
        ],
    )
    expected = [("tea", date(1970, 2, 1), 1, 0, 2, 1, 2)]
    outputs = [
        *(KeyedTable.inside(spark, str(tmp_path), spec) for spec in DAILY_VIEWS),
        f"{tmp_path}/activity_history",
    ]
    assert (
        collect_sorted_rows(run_daily_batch(activity_df, *outputs, at(0))) == expected
    )
    with pytest.raises(TableNotEmptyError):
        run_daily_batch(activity_df, *outputs, at(0))
    assert (
        collect_sorted_rows(run_daily_batch(activity_df, *outputs, at(0), upsert=True))
        == expected
    )
    assert [
        name.split("/")[0] for name in list_data_files(tmp_path / "activity_history")
    ] == ["shifted_date=1970-02-01"] * 2


def test_rerun_completes_refresh_that_failed_between_writes(
    spark, counts, tmp_path, monkeypatch
):
    visitors = KeyedTable.inside(spark, str(tmp_path), BATCH_VISITORS)
    activity_df = create_activity_df(spark, [stored(0, 1)])
    inject_rename_failure(monkeypatch, 2)
    with pytest.raises(InjectedFailure):
        refresh_hourly_views(activity_df, counts, visitors, at(0))
    assert collect_sorted_rows(join_counts_and_visitors(counts, visitors)) == [
        ("tea", 0, 0, 0, 1, None)
    ]
    refresh_hourly_views(activity_df, counts, visitors, at(0))
    assert collect_sorted_rows(join_counts_and_visitors(counts, visitors)) == [
        ("tea", 0, 0, 0, 1, 1)
    ]


@pytest.mark.parametrize("rename", [1, 2, 3, 5])
def test_interrupted_backfill_resumes_and_returns_same_report(
    spark, counts, tmp_path, monkeypatch, rename
):
    counts.upsert(
        create_literal_df(
            spark, [("tea", 0, 9, 9, 9), ("old", 0, None, 9, 9)], HOURLY_COUNTS_SCHEMA
        )
    )
    rows = [
        stored(0, 9),
        stored(0, 9, product="jam"),
        stored(0, 9, hour=12 * HOUR),
        stored(0, 9, hour=13 * HOUR),
    ]

    def run_backfill(activity_rows):
        return backfill(
            create_activity_df(spark, activity_rows),
            counts,
            str(tmp_path / "ledger"),
            at(0),
            at(13 * HOUR),
            concurrency=1,
        )

    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        run_backfill(rows)
    expected_report = [
        (0, 2, 1, 1, 0, 0, 2),
        (6 * HOUR, 0, 0, 0, 0, 0, 0),
        (12 * HOUR, 1, 1, 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(run_backfill(rows)) == expected_report
    # Completed slices are not recomputed, so changing the input has no effect.
    assert collect_sorted_rows(run_backfill(rows * 2)) == expected_report
    assert collect_sorted_rows(counts.read()) == [
        ("jam", 0, 0, 0, 1),
        ("old", 0, None, 9, 9),
        ("tea", 0, 0, 0, 1),
        ("tea", 12 * HOUR, 0, 0, 1),
    ]


def test_two_layer_pipeline_is_idempotent_and_detects_layer_mismatch(spark, tmp_path):
    hits_df = create_hits_df(
        spark, [hit(1, 0), hit(2, 9 * HOUR, product=None, visitor=None)]
    )
    for _ in range(2):
        view_df = run_both_layers(hits_df, str(tmp_path), as_of=at(10 * HOUR))
        assert collect_sorted_rows(view_df) == [
            ("", 9 * HOUR, 0, 0, 1, 1, "batch"),
            ("tea", 0, 0, 0, 1, None, "speed"),
        ]
    open_activity_archive(spark, str(tmp_path / "archive")).append(
        create_activity_df(spark, [stored(0, 1, 9 * HOUR, product="")])
    )
    with pytest.raises(LayerMismatchError):
        run_both_layers(hits_df, str(tmp_path), as_of=at(10 * HOUR))
