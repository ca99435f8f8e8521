"""Tests for partitioned table crash recovery and the jobs that rewrite the archive."""

import pytest
from pyspark.sql import functions as F

from clickweir.functions.clock import ALL_TIME
from clickweir.plans.archive_batches import (
    OffsetsChangedError,
    audit_offsets,
    remove_replays,
)
from clickweir.plans.archive_quality import repair_archive
from clickweir.plans.compaction import (
    RowCountMismatchError,
    archive_compaction,
    closed_hours,
    compact,
    restore_archive,
)
from clickweir.plans.hourly import write_hourly_partitions
from clickweir.runtime import settings
from clickweir.sources.offsets import collect_resume_offsets
from clickweir.storage.partitioned import (
    PartitionedTable,
    SwapInProgressError,
    open_activity_archive,
)
from clickweir.storage.paths import Location
from tests.support import (
    HOUR,
    InjectedFailure,
    create_activity_df,
    assert_matches_sql,
    at,
    inject_rename_failure,
    list_data_files,
    shuffles,
    capture_staged_plans,
    stored,
    collect_sorted_rows,
)

SPECIAL_CHARS_TOPIC = "a/b=c %41+:"
BATCH = [
    stored(0, 2),
    stored(0, 2, hour=HOUR),
    stored(0, 1, topic=SPECIAL_CHARS_TOPIC),
    stored(0, 1, hour=9 * HOUR, topic=""),
]


@pytest.fixture
def archive(spark, tmp_path):
    return open_activity_archive(spark, str(tmp_path))


@pytest.fixture
def fragmented(spark, archive):
    for _ in range(2):
        archive.append(create_activity_df(spark, BATCH))
    return archive


def closed():
    return closed_hours(as_of=at(10 * HOUR))


def test_missing_archive_has_no_rows_or_offsets(spark, tmp_path):
    missing_archive = open_activity_archive(spark, str(tmp_path / "missing"))
    assert collect_resume_offsets(missing_archive.read()) == {}
    assert compact(missing_archive, closed()) == 0


def test_offsets_are_compared_numerically(spark):
    rows = [
        stored(98, 99),
        stored(99, 100),
        stored(0, "later"),
        stored(0, "x", partition=1),
    ]
    assert collect_resume_offsets(create_activity_df(spark, rows)) == {
        "web": {"0": 100}
    }


@pytest.mark.parametrize("rename", range(1, 7))
def test_append_retry_after_crash_is_idempotent(spark, archive, monkeypatch, rename):
    archive.append(create_activity_df(spark, BATCH), "first")
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        archive.append(create_activity_df(spark, BATCH), "second")
    for _ in range(2):
        archive.append(create_activity_df(spark, BATCH), "second")
    assert collect_sorted_rows(archive.read()) == sorted(BATCH * 2)


def test_hourly_overwrite_preserves_other_partitions(spark, tmp_path):
    write_hourly_partitions(
        create_activity_df(spark, [stored(0, 1), stored(1, 2, hour=HOUR)]),
        str(tmp_path),
    )
    first_hour_file = list_data_files(tmp_path)[0]
    for _ in range(2):
        counts_df = write_hourly_partitions(
            create_activity_df(spark, [stored(1, 2, hour=HOUR, product=None)]),
            str(tmp_path),
        )
    assert collect_sorted_rows(counts_df) == [
        (None, HOUR, 0, 0, 1),
        ("tea", 0, 0, 0, 1),
    ]
    assert list_data_files(tmp_path)[0] == first_hour_file


def test_compaction_rewrites_only_closed_partitions(fragmented, tmp_path):
    open_partition_files = [
        name for name in list_data_files(tmp_path) if f"={9 * HOUR}/" in name
    ]
    assert compact(fragmented, closed()) == 3
    assert len(list_data_files(tmp_path)) == 3 + 2 and set(open_partition_files) < set(
        list_data_files(tmp_path)
    )
    assert collect_sorted_rows(fragmented.read()) == sorted(BATCH * 2)
    assert compact(fragmented, closed()) == 0


@pytest.mark.parametrize("rename", range(1, 9))
def test_compaction_retry_after_crash_does_not_lose_or_duplicate_rows(
    fragmented, tmp_path, monkeypatch, rename
):
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        compact(fragmented, closed())
    compact(fragmented, closed())
    assert collect_sorted_rows(fragmented.read()) == sorted(BATCH * 2)
    assert len(list_data_files(tmp_path)) == 3 + 2


@pytest.mark.parametrize("rename", [2, 3, 8])
def test_read_during_incomplete_swap_raises_instead_of_returning_partial_data(
    fragmented, monkeypatch, rename
):
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        compact(fragmented, closed())
    for time_range in (None, ALL_TIME):
        with pytest.raises(SwapInProgressError):
            fragmented.read(time_range)
    fragmented.finish_swaps()
    assert collect_sorted_rows(fragmented.read(ALL_TIME)) == sorted(BATCH * 2)


def test_small_files_compact_to_one_even_if_total_size_exceeds_target(
    spark, archive, tmp_path
):
    for _ in range(6):
        archive.append(create_activity_df(spark, BATCH[:1]))
    total_bytes = sum(
        (tmp_path / name).stat().st_size for name in list_data_files(tmp_path)
    )
    compact(archive, closed(), target_bytes=total_bytes // 2)
    assert len(list_data_files(tmp_path)) == 1
    assert collect_sorted_rows(archive.read()) == BATCH[:1] * 6


def test_late_append_during_compaction_is_preserved(spark, fragmented, monkeypatch):
    late_row = stored(7, 8, product="late")
    original_swap_in = PartitionedTable.swap_in

    def append_then_swap(self, staged, expected):
        self.append(create_activity_df(spark, [late_row]))
        original_swap_in(self, staged, expected)

    monkeypatch.setattr(PartitionedTable, "swap_in", append_then_swap)
    compact(fragmented, closed())
    assert collect_sorted_rows(fragmented.read()) == sorted([*BATCH * 2, late_row])


def test_append_between_swap_renames_is_preserved(spark, fragmented, monkeypatch):
    inject_rename_failure(monkeypatch, 3)
    with pytest.raises(InjectedFailure):
        compact(fragmented, closed())
    fragmented.append(create_activity_df(spark, BATCH))
    compact(fragmented, closed())
    assert collect_sorted_rows(fragmented.read()) == sorted(BATCH * 3)


def test_append_to_concurrently_created_partition_does_not_nest_directories(
    spark, archive, tmp_path, monkeypatch
):
    first_row = stored(0, 1)
    second_row = stored(1, 2, hour=HOUR)
    original_rename = Location.rename
    archive.append(create_activity_df(spark, [first_row]))

    def rename_into_existing_dir(self, target):
        if target.name == f"timestamp_hour={HOUR}":
            target.create_folder()
            target /= self.name
        original_rename(self, target)

    monkeypatch.setattr(Location, "rename", rename_into_existing_dir)
    archive.append(create_activity_df(spark, [second_row]))
    assert [name.count("/") for name in list_data_files(tmp_path)] == [3, 3]
    assert collect_sorted_rows(archive.read()) == [first_row, second_row]


def test_stream_retains_only_latest_commit_marker_per_run(spark, archive, tmp_path):
    for write_ids in (["0", "1"], ["1", "2", "3", "3"]):
        append_batch = archive.batch_appender()
        for write_id in write_ids:
            append_batch(create_activity_df(spark, BATCH[:1]), write_id)
    assert archive.read().count() == 4
    assert sorted(path.name for path in (tmp_path / "_appended").iterdir()) == [
        "1",
        "3",
    ]
    assert not list((tmp_path / "_appended").rglob("*.parquet"))


def test_append_and_compaction_preserve_rows_across_many_partitions(spark, archive):
    rows = [stored(0, 1, hour=i * HOUR) for i in range(40)]
    for _ in range(2):
        archive.append(create_activity_df(spark, rows))
    assert compact(archive, ALL_TIME, step=32) == 40
    assert collect_sorted_rows(archive.read()) == sorted(rows * 2)


def test_large_append_writes_one_file_per_small_partition(spark, archive, tmp_path):
    df = create_activity_df(
        spark, [stored(i, i + 1, hour=i % 24 * HOUR) for i in range(4800)]
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        archive.append(df.repartition(4))
    assert len(list_data_files(tmp_path)) == 24


def test_small_partitions_are_compacted_in_parallel_without_shuffle(
    spark, fragmented, tmp_path, monkeypatch
):
    plans = capture_staged_plans(monkeypatch)
    assert compact(fragmented, ALL_TIME) == 4
    assert list(map(shuffles, plans)) == [[]]
    task_ids = {name.rpartition("/part-")[2][:5] for name in list_data_files(tmp_path)}
    assert len(task_ids) == min(4, spark.sparkContext.defaultParallelism)
    assert collect_sorted_rows(fragmented.read()) == sorted(BATCH * 2)


def test_appends_from_one_task_to_same_partition_keep_all_files(
    spark, archive, tmp_path
):
    rows = [stored(i, i + 1) for i in range(40)]
    restore_archive(create_activity_df(spark, rows), archive, appends=40)
    assert (
        collect_sorted_rows(archive.read()) == sorted(rows)
        and len(list_data_files(tmp_path)) == 40
    )


@pytest.mark.parametrize("rename", [2, 5, 9])
def test_restore_retry_applies_only_missing_appends(
    spark, archive, tmp_path, monkeypatch, rename
):
    rows = [stored(0, 1), stored(0, 1), stored(8, 9)]
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        restore_archive(create_activity_df(spark, rows), archive)
    for _ in range(2):
        restore_archive(create_activity_df(spark, rows), archive)
    assert (
        collect_sorted_rows(archive.read()) == rows
        and len(list_data_files(tmp_path)) == 2
    )
    assert len(list((tmp_path / "_appended").iterdir())) == 3


def test_compaction_keeps_original_files_on_row_count_mismatch(
    fragmented, tmp_path, monkeypatch
):
    original_files = list_data_files(tmp_path)
    original_stage = PartitionedTable.stage
    monkeypatch.setattr(
        PartitionedTable, "stage", lambda self, df: original_stage(self, df.limit(5))
    )
    with pytest.raises(RowCountMismatchError):
        compact(fragmented, closed())
    assert list_data_files(tmp_path) == original_files


def test_large_partition_of_duplicate_rows_is_compacted_into_multiple_files(
    spark, archive, tmp_path
):
    for _ in range(4):
        archive.append(create_activity_df(spark, [stored(0, 500)] * 500))
    total_bytes = sum(
        (tmp_path / name).stat().st_size for name in list_data_files(tmp_path)
    )
    compact(archive, closed(), target_bytes=total_bytes // 3 + 1)
    assert len(list_data_files(tmp_path)) in (2, 3)
    assert archive.read().count() == 2000


def test_compacted_archive_matches_source_counts(spark, awkward_dir):
    inventory_df = archive_compaction(spark, awkward_dir)
    expected_sql = """SELECT topic, log_partition, timestamp_hour, timestamp_hour < 1677618000000 AS closed,
                         count(*) AS row_count, count(DISTINCT product) AS products
                  FROM stored_activity GROUP BY ALL"""
    assert_matches_sql(inventory_df.drop("file_count"), expected_sql, awkward_dir)
    assert collect_sorted_rows(
        inventory_df.groupBy("closed").agg(F.max("file_count"))
    ) == [(False, 3), (True, 1)]


def test_audit_detects_gaps_and_overlaps_across_large_offset_ranges(spark):
    large_offset = 10**12
    rows = [
        stored(0, large_offset),
        stored(large_offset // 2, large_offset // 2 + 1),
        stored(large_offset, large_offset + 1),
        *[stored(large_offset + 5, large_offset + 6)] * 3,
    ]
    assert collect_sorted_rows(
        audit_offsets(create_activity_df(spark, rows)),
        "from_offset",
        "missing_before",
        "overlapping",
        "surplus_rows",
    ) == [
        (large_offset // 2, 0, 1, 0),
        (large_offset + 5, 4, 0, 2),
    ]


def test_cleanup_removes_replays_but_keeps_legitimate_duplicates(spark, archive):
    identical_hits = [stored(0, 2)] * 2
    invalid_offset_rows = [stored("x", 1)] * 2
    replayed_row = stored(2, 3, visitor=None)
    superseded_row = stored(3, 4)
    covering_batch = [stored(3, 5), stored(3, 5, product="jam")]
    report_df = remove_replays(
        create_activity_df(
            spark,
            [
                *identical_hits,
                *invalid_offset_rows,
                replayed_row,
                replayed_row,
                superseded_row,
                *covering_batch,
            ],
        ),
        archive,
    )
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        create_activity_df(
            spark,
            [*identical_hits, *invalid_offset_rows, replayed_row, *covering_batch],
        )
    )
    assert collect_sorted_rows(report_df) == [("web", 0, 0, 7, 1, 1)]


def test_cleanup_fails_if_resume_offsets_change(spark, archive):
    archive.append(create_activity_df(spark, [stored(7, 8)]))
    with pytest.raises(OffsetsChangedError):
        remove_replays(create_activity_df(spark, [stored(0, 1)]), archive)


def test_archive_repair_is_idempotent(spark, archive):
    legacy_row = (
        0,
        "Mail",
        "page_view",
        "",
        "Visitor-1",
        "Page-1",
        "tea\n",
        "web",
        0,
        "0",
        "1",
    )
    for _ in range(2):
        report_df = repair_archive(
            create_activity_df(spark, [legacy_row, stored(1, 2)]), archive
        )
    assert collect_sorted_rows(archive.read()) == [stored(0, 1), stored(1, 2)]
    assert collect_sorted_rows(report_df) == [("tea", 0, 2, 1, 1, 1)]
