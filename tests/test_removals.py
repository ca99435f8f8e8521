"""Test the jobs that delete data: visitor erasure, retention and the speed-to-batch view handover."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clickweir.functions.clock import ALL_TIME
from clickweir.plans.compaction import compact
from clickweir.plans.erasure import erase_visitors
from clickweir.plans.retention import expire, history, open_summary_table
from clickweir.runtime import create_literal_df, settings
from clickweir.schemas import ERASURE_REQUEST_SCHEMA
from clickweir.serving.handover import hand_over
from clickweir.sources.offsets import get_archive_offsets
from clickweir.storage.keyed import KeyedTable
from clickweir.storage.partitioned import open_activity_archive
from clickweir.storage.serving import VIEWS
from tests.support import (
    DAY,
    HOUR,
    InjectedFailure,
    create_activity_df,
    at,
    inject_rename_failure,
    list_data_files,
    shuffles,
    capture_staged_plans,
    stored,
    collect_sorted_rows,
)


@pytest.fixture
def archive(spark, tmp_path):
    return open_activity_archive(spark, str(tmp_path / "archive"))


def create_views_with_keys(spark, tmp_path, *keys_per_view):
    views = [KeyedTable.inside(spark, str(tmp_path), spec) for spec in VIEWS]
    for view, keys in zip(views, keys_per_view, strict=False):
        view.upsert(
            create_literal_df(
                spark,
                [(*key, *[9] * len(view.spec.values)) for key in keys],
                view.spec.schema,
            )
        )
    return views


@pytest.mark.parametrize("rename", [2, 5, 8, 11, 14])
def test_erasure_retry_completes_in_archive_and_all_views(
    spark, archive, tmp_path, monkeypatch, rename
):
    retained_rows = [
        stored(0, 5, visitor="Visitor-2"),
        stored(0, 5, hour=2 * HOUR, visitor=None),
    ]
    swapped_columns_row = (
        0,
        "Mail",
        "purchase",
        "",
        "Visitor-1",
        "Page-1",
        "tea",
        "web",
        0,
        "0",
        "5",
    )
    for _ in range(2):
        archive.append(
            create_activity_df(
                spark, [*retained_rows, swapped_columns_row, stored(5, 6, hour=HOUR)]
            )
        )
    compact(archive, ALL_TIME)
    unaffected_file = list_data_files(tmp_path / "archive")[-1]
    views = create_views_with_keys(
        spark, tmp_path, *[[("tea", hour * HOUR) for hour in range(3)]] * 3
    )
    requests_df = create_literal_df(
        spark, [(1, "Visitor-1", at(0)), (2, None, at(0))] * 2, ERASURE_REQUEST_SCHEMA
    )

    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        erase_visitors(requests_df, archive, views, str(tmp_path))
    assert collect_sorted_rows(
        erase_visitors(requests_df, archive, views, str(tmp_path))
    ) == [("tea", 0, 2), ("tea", HOUR, 2)]

    assert collect_sorted_rows(archive.read()) == sorted(retained_rows * 2)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "archive").rglob("*.parquet")
        )
        == 4
    )
    assert unaffected_file in list_data_files(tmp_path / "archive")
    assert get_archive_offsets(archive) == {"web": {"0": 6}}
    assert [collect_sorted_rows(view.read()) for view in views] == [
        [("tea", 2 * HOUR, 9, 9, 9)],
        [("tea", 0, 0, 0, 2), ("tea", 2 * HOUR, 9, 9, 9)],
        [("tea", 0, 1), ("tea", 2 * HOUR, 9)],
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_erasure_shuffles_retained_rows_only_without_broadcast_join(
    spark, archive, tmp_path, monkeypatch, broadcast
):
    rows = [
        stored(0, 9, hour=hour, visitor=f"Visitor-{i}")
        for i in range(9)
        for hour in (0, HOUR)
    ]
    archive.append(create_activity_df(spark, rows))
    requests_df = create_literal_df(
        spark, [(1, "Visitor-0", at(0))], ERASURE_REQUEST_SCHEMA
    )
    plans = capture_staged_plans(monkeypatch)
    with settings(
        spark, {} if broadcast else {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        erase_visitors(
            requests_df, archive, create_views_with_keys(spark, tmp_path), str(tmp_path)
        )
    assert [bool(shuffles(plan)) for plan in plans] == [not broadcast]
    assert (
        collect_sorted_rows(archive.read()) == sorted(rows[2:])
        and len(list_data_files(tmp_path / "archive")) == 2
    )


@pytest.mark.parametrize("rename", range(1, 9))
def test_expiry_retry_with_late_rows_has_no_data_loss_or_duplicates(
    spark, archive, tmp_path, monkeypatch, rename
):
    summary_table = open_summary_table(spark, str(tmp_path / "summary"))
    as_of = at(4 * DAY - 1)
    archive.append(
        create_activity_df(
            spark,
            [
                stored(0, 1, hour=DAY),
                stored(1, 9),
                stored(1, 9, DAY - HOUR, product=None),
            ],
        )
    )
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        expire(archive, summary_table, as_of)
    archive.append(create_activity_df(spark, [stored(9, 10, action="purchase")]))
    expire(archive, summary_table, as_of)

    assert expire(archive, summary_table, as_of) == 0
    assert collect_sorted_rows(archive.read()) == [stored(0, 1, hour=DAY)]
    assert get_archive_offsets(archive) == {"web": {"0": 10}}
    assert collect_sorted_rows(history(archive, summary_table)) == [
        (None, date(1970, 1, 1), "summary", 1, 0, 0, 1),
        ("tea", date(1970, 1, 1), "summary", 2, 1, 0, 1),
        ("tea", date(1970, 1, 2), "archive", 1, 0, 0, 1),
    ]


def test_compaction_rejects_files_summarized_by_interrupted_expiry(
    spark, archive, tmp_path, monkeypatch
):
    for _ in range(2):
        archive.append(create_activity_df(spark, [stored(0, 1)]))
    inject_rename_failure(monkeypatch, 6)
    with pytest.raises(InjectedFailure):
        expire(
            archive, open_summary_table(spark, str(tmp_path / "summary")), at(9 * DAY)
        )
    with pytest.raises(RuntimeError, match="finish the expiry"):
        compact(archive, ALL_TIME)


@pytest.mark.parametrize("rename", [1, 2])
def test_handover_removes_only_closed_hours_present_in_batch_view(
    spark, tmp_path, monkeypatch, rename
):
    speed_view, batch_view, _ = create_views_with_keys(
        spark,
        tmp_path,
        [("tea", 0), ("tea", HOUR), ("jam", 0)],
        [("tea", 0), ("tea", HOUR)],
    )
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        hand_over(speed_view, batch_view, at(HOUR))
    hand_over(speed_view, batch_view, at(HOUR))
    assert collect_sorted_rows(speed_view.read()) == [
        ("jam", 0, 9, 9, 9),
        ("tea", HOUR, 9, 9, 9),
    ]
    assert batch_view.read().count() == 2
