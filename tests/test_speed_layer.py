"""Test the speed layer across restarts, retries and checkpoint loss."""

import threading
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickweir.functions.sql import VALID_MESSAGES_SQL
from clickweir.sources.files import stream_lines
from clickweir.storage.keyed import COMPACTION_INTERVAL, KeyedTable
from clickweir.storage.partitioned import open_activity_archive
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming.inputs import union_line_streams
from clickweir.streaming.job import StreamJob
from clickweir.streaming.restarts import resume_speed_layer
from clickweir.streaming.speed_layer import (
    run_speed_layer,
    speed_layer_archive,
    start_hourly_counts,
)
from tests.support import (
    HOUR,
    create_activity_df,
    assert_matches_sql,
    at,
    inject_rename_failure,
    eventually,
    delete_last_commit,
    line,
    make_message,
    stored,
    collect_sorted_rows,
)


@pytest.fixture
def archive(spark, tmp_path):
    return open_activity_archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "totals"), SPEED_ACTIVITY)


def ranges(archive):
    return collect_sorted_rows(
        archive.read(), "log_partition", "from_offset", "until_offset"
    )


def test_archive_contains_all_valid_messages_with_offset_ranges(spark, awkward_dir):
    expected_sql = f"""
        SELECT * EXCLUDE (log_offset, arrived_at, ts_ms) FROM {VALID_MESSAGES_SQL}
        JOIN (SELECT topic, log_partition, min(log_offset)::TEXT AS from_offset,
                     (max(log_offset) + 1)::TEXT AS until_offset
              FROM weblog_messages GROUP BY ALL) USING (topic, log_partition)"""
    assert_matches_sql(
        speed_layer_archive(spark, awkward_dir), expected_sql, awkward_dir
    )


def test_restart_with_replayed_batch_has_no_data_loss_or_duplicates(
    feed, new_job, archive, totals, tmp_path
):
    feed.add(make_message(8, "made-up junk"), make_message(9), make_message(10, None))
    feed.add(make_message(11, line(HOUR, "purchase")))
    run_speed_layer(new_job(), feed.stream(), archive, totals)
    for query_name in ("archive", "totals"):
        delete_last_commit(tmp_path / "checkpoint" / query_name)

    feed.add(
        make_message(12, line(5, "add_to_cart")),
        make_message(0, line(HOUR, "wishlist", "jam"), partition=1),
    )
    run_speed_layer(new_job(), feed.stream(), archive, totals)
    assert ranges(archive) == [
        (0, "11", "12"),
        (0, "12", "13"),
        (0, "8", "11"),
        (1, "0", "1"),
    ]
    assert collect_sorted_rows(totals.read()) == [
        ("jam", HOUR, 0, 0, 0),
        ("tea", 0, 0, 1, 1),
        ("tea", HOUR, 1, 0, 0),
    ]


@pytest.mark.parametrize("rename", [2, 4, 7])
def test_job_stops_on_write_failure_and_recovers_on_restart(
    spark, feed, new_job, archive, totals, monkeypatch, rename
):
    feed.add(make_message(0))
    feed.add(make_message(1))
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(StreamingQueryException):
        run_speed_layer(new_job(), feed.stream(), archive, totals)
    assert not spark.streams.active
    run_speed_layer(new_job(), feed.stream(), archive, totals)
    assert ranges(archive) == [(0, "0", "1"), (0, "1", "2")]
    assert collect_sorted_rows(totals.read()) == [("tea", 0, 0, 0, 2)]


def test_recovers_offsets_and_totals_from_archive_without_checkpoint(
    spark, feed, new_job, archive, totals, tmp_path
):
    archive.append(
        create_activity_df(spark, [stored(98, 99, product="jam"), stored(99, 100)])
    )
    feed.add(make_message(99), make_message(100), make_message(0, partition=1))
    resume_speed_layer(new_job(), feed.log, archive, totals)
    assert collect_sorted_rows(totals.read()) == [("tea", 0, 0, 0, 3)]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "checkpoint" / "recovered_totals")
    )
    assert collect_sorted_rows(state_df, "key.product") == [("tea",)]

    feed.add(make_message(101))
    resume_speed_layer(new_job(), feed.log, archive, totals)
    assert collect_sorted_rows(totals.read()) == [("tea", 0, 0, 0, 4)]

    feed.add(make_message(102))
    resume_speed_layer(new_job("another checkpoint"), feed.log, archive, totals)
    assert collect_sorted_rows(totals.read()) == [("tea", 0, 0, 0, 5)]
    assert len(ranges(archive)) == len(set(ranges(archive))) == 6


def test_horizon_quarantines_early_and_late_hits_but_not_lagging_partitions(
    spark, feed, new_job, archive, totals, tmp_path
):
    archive.append(
        create_activity_df(
            spark, [stored(0, 1, hour=HOUR), stored(0, 1, hour=2**62, product="far")]
        )
    )
    feed.add(
        make_message(1, line(HOUR), arrived_ms=HOUR),
        make_message(2, line(900 * HOUR), arrived_ms=HOUR),
    )
    feed.add(make_message(3, line(2 * HOUR), arrived_ms=2 * HOUR))
    feed.add(
        make_message(4, line(HOUR), arrived_ms=3 * HOUR),
        make_message(5, line(HOUR), arrived_ms=3 * HOUR + 1),
    )
    feed.add(make_message(6, line(20 * HOUR), arrived_ms=20 * HOUR))
    feed.add(make_message(0, line(HOUR), arrived_ms=HOUR, partition=1))
    resume_speed_layer(new_job(), feed.log, archive, totals, horizon=timedelta(hours=2))
    assert collect_sorted_rows(totals.read(), "timestamp_hour", "page_view_count") == [
        (HOUR, 4),
        (2 * HOUR, 1),
        (20 * HOUR, 1),
    ]
    assert archive.read().count() == 9
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "checkpoint" / "untimely")), "log_offset"
    ) == [(2,), (5,)]
    with pytest.raises(ValueError, match="new checkpoint"):
        resume_speed_layer(new_job(), feed.log, archive, totals)


def test_backlog_is_skipped_on_first_start_but_not_on_restart(
    feed, new_job, archive, totals
):
    feed.add(make_message(0, arrived_ms=1), make_message(1, arrived_ms=2))
    resume_speed_layer(new_job(), feed.log, archive, totals, skip_before=at(10))
    assert ranges(archive) == []

    feed.add(
        make_message(2, arrived_ms=20), make_message(0, arrived_ms=20, partition=1)
    )
    resume_speed_layer(new_job(), feed.log, archive, totals, skip_before=at(30))
    assert ranges(archive) == [(0, "2", "3"), (1, "0", "1")]


def test_running_job_consumes_new_messages_until_stopped(spark, feed, totals, tmp_path):
    with StreamJob(
        spark, str(tmp_path / "checkpoint"), interval=timedelta(milliseconds=200)
    ) as job:
        start_hourly_counts(job, feed.stream(), totals)
        feed.add(make_message(0))
        eventually(
            lambda: collect_sorted_rows(totals.read(), "page_view_count") == [(1,)]
        )
        feed.add(make_message(1))
        eventually(
            lambda: collect_sorted_rows(totals.read(), "page_view_count") == [(2,)]
        )
        job.stop()
    assert not spark.streams.active


def test_compaction_runs_on_calling_thread_outside_microbatches(
    feed, new_job, totals, monkeypatch
):
    original_merge = KeyedTable._merge
    merge_threads = set()

    def record_thread_and_merge(self, commits):
        merge_threads.add(threading.current_thread())
        original_merge(self, commits)

    monkeypatch.setattr(KeyedTable, "_merge", record_thread_and_merge)
    monkeypatch.setattr("clickweir.streaming.job._UPKEEP_SECONDS", 0)
    for offset in range(COMPACTION_INTERVAL + 6):
        feed.add(make_message(offset))
    with new_job() as job:
        start_hourly_counts(job, feed.stream(), totals)
    assert merge_threads == {threading.current_thread()}
    assert collect_sorted_rows(totals.read()) == [
        ("tea", 0, 0, 0, COMPACTION_INTERVAL + 6)
    ]


def test_files_added_between_runs_are_counted_once_and_idle_source_does_not_block(
    spark, feed, new_job, totals, tmp_path
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    for i, content in enumerate(
        [line() + line().replace("\n", "\r\n"), line().rstrip()]
    ):
        (log_dir / f"{i}.tsv").write_bytes(content.encode())
        with new_job() as job:
            start_hourly_counts(
                job,
                union_line_streams(feed.stream(), stream_lines(spark, str(log_dir))),
                totals,
            )
    assert collect_sorted_rows(totals.read()) == [("tea", 0, 0, 0, 3)]
