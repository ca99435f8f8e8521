"""Test that streaming queries match their reference SQL regardless of batch boundaries and restarts."""

import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickweir import catalog, runtime
from clickweir.functions.sql import VALID_MESSAGES_SQL, hourly_counts_sql
from clickweir.operators import joins
from clickweir.runtime import settings
from clickweir.schemas import HIT_SCHEMA, MESSAGE_SCHEMA, SNAPSHOT_SCHEMA
from clickweir.sources.datasets import TABLE_SCHEMAS, read_table, table_path
from clickweir.storage import periods
from clickweir.storage.keyed import KeyedTable
from clickweir.storage.periods import PeriodTable
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming import (
    conversions,
    distinct,
    expiry,
    partitions,
    totals,
    windows,
)
from clickweir.streaming.job import StreamJob
from clickweir.streaming.speed_layer import speed_layer_bounded_state
from tests.awkward import write_edge_case_tables
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    create_activity_df,
    assert_matches_sql,
    at,
    inject_rename_failure,
    eventually,
    delete_last_commit,
    hit,
    create_hits_df,
    line,
    make_message,
    get_physical_plan,
    stored,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)

ARRIVAL_TIME_QUERIES = [
    totals.stream_running_totals_log,
    expiry.stream_idle_timeout_counts,
    distinct.stream_deduplicated_counts,
    speed_layer_bounded_state,
]


@pytest.fixture
def table_for(spark, tmp_path):
    return lambda spec: KeyedTable.inside(spark, str(tmp_path), spec)


@pytest.fixture
def periods_for(spark, tmp_path):
    return lambda spec: PeriodTable(spark, str(tmp_path), spec)


@pytest.fixture
def run_in_pieces(feed, new_job, awkward_dir, tmp_path):
    """Stream an unordered table in three micro-batches, restarting after the second and forcing its replay."""

    def run(table_name, start_query):
        rows = [
            tuple(row.values())
            for row in pq.read_table(table_path(awkward_dir, table_name)).to_pylist()
        ]
        batch_size = len(rows) // 3
        for batches in (
            [rows[:batch_size], rows[batch_size:-batch_size]],
            [rows[-batch_size:]],
        ):
            for commits_dir in (tmp_path / "checkpoint").glob("*/commits"):
                delete_last_commit(commits_dir.parent)
            for batch in batches:
                feed.add(*batch, schema=TABLE_SCHEMAS[table_name])
            with new_job() as job:
                start_query(job, feed.stream(TABLE_SCHEMAS[table_name]))

    return run


INCREMENTAL_AGG_CASES = {
    "stream_sliding_counts": (
        "site_hits",
        windows.sliding_counts,
        windows.product_windows,
    ),
    "stream_visitor_sessions": (
        "site_hits",
        windows.visitor_spans,
        windows.visitor_sessions,
    ),
    "snapshot_window_latest": (
        "state_snapshots",
        windows.latest_in_windows,
        windows.snapshot_windows,
    ),
}


def corrupt_files(files):
    assert files
    for file in files:
        file.write_text("corrupted on purpose: reading this file would fail")


@pytest.mark.parametrize("query", INCREMENTAL_AGG_CASES)
def test_incremental_aggregation_handles_out_of_order_rows(
    run_in_pieces, periods_for, awkward_dir, query
):
    table_name, aggregate, build_spec = INCREMENTAL_AGG_CASES[query]
    table = periods_for(build_spec())
    run_in_pieces(
        table_name, lambda job, stream_df: job.fold(stream_df, aggregate, table)
    )
    assert_matches_sql(
        table.read(), catalog.get_reference_sql(catalog.queries()[query]), awkward_dir
    )


def test_large_window_batch_keeps_rows_per_task_bounded(
    feed, new_job, periods_for, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    spec = windows.product_windows()
    partition_sizes = []

    def merge_spy(partial_agg_df):
        for df in (partial_agg_df, spec.merge(partial_agg_df)):
            partition_sizes.append(
                [
                    row["count"]
                    for row in df.groupBy(F.spark_partition_id()).count().collect()
                ]
            )
        return spec.merge(partial_agg_df)

    table = periods_for(replace(spec, merge=merge_spy))
    feed.add(*(hit(i, product=f"tea-{i}") for i in range(600)), schema=HIT_SCHEMA)
    with new_job() as job:
        job.fold(feed.stream(HIT_SCHEMA), windows.sliding_counts, table)
    assert (
        list(map(sum, partition_sizes)) == [600 * 7] * 2
        and table.read().count() == 600 * 7
    )
    assert max(map(max, partition_sizes)) <= 2 * 200


def test_deduplication_handles_out_of_order_duplicates_and_late_messages(
    run_in_pieces, table_for, awkward_dir
):
    table = table_for(SPEED_ACTIVITY)
    run_in_pieces(
        "weblog_messages",
        lambda job, stream_df: distinct.start_deduplicated_counts(
            job, stream_df, table
        ),
    )
    assert_matches_sql(
        table.read(), distinct.STREAM_DEDUPLICATED_COUNTS_SQL, awkward_dir
    )


def test_totals_log_handles_messages_delayed_by_hours(
    run_in_pieces, periods_for, awkward_dir
):
    log_table = periods_for(totals.totals_log())
    run_in_pieces(
        "weblog_messages",
        lambda job, stream_df: totals.start_totals_log(job, stream_df, log_table),
    )
    updates_df = log_table.read().select(*totals.TOTALS_UPDATE.names)
    assert_matches_sql(updates_df, totals.STREAM_RUNNING_TOTALS_LOG_SQL, awkward_dir)


def test_idle_timeout_counts_handle_messages_delayed_by_hours(
    run_in_pieces, periods_for, awkward_dir
):
    table = periods_for(expiry.build_key_session_spec())
    run_in_pieces(
        "weblog_messages",
        lambda job, stream_df: expiry.start_idle_timeout_counts(job, stream_df, table),
    )
    assert_matches_sql(
        expiry.with_expiry(table.read()),
        expiry.STREAM_IDLE_TIMEOUT_COUNTS_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("busy_from", [joins.HOT_PAIRS, 1])
def test_carts_and_purchases_match_regardless_of_arrival_order(
    spark, run_in_pieces, awkward_dir, tmp_path, monkeypatch, busy_from
):
    monkeypatch.setattr(joins, "HOT_PAIRS", busy_from)
    table = conversions.open_conversion_table(spark, str(tmp_path / "matches"))
    run_in_pieces(
        "site_hits",
        lambda job, hits_df: conversions.start_conversion_matching(job, hits_df, table),
    )
    assert_matches_sql(
        table.read(), conversions.STREAM_CART_PURCHASE_MATCH_SQL, awkward_dir
    )


def test_state_store_provider_can_be_overridden(spark, awkward_dir):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        ratios_df = totals.stream_under_exposed_ratio(spark, awkward_dir)
    assert_matches_sql(ratios_df, totals.STREAM_UNDER_EXPOSED_RATIO_SQL, awkward_dir)


@pytest.mark.parametrize("query", INCREMENTAL_AGG_CASES)
def test_batch_prunes_unrelated_period_partitions(
    feed, new_job, periods_for, tmp_path, query
):
    table_name, aggregate, build_spec = INCREMENTAL_AGG_CASES[query]
    table = periods_for(build_spec())
    for ms in (0, DAY):
        feed.add(
            (
                (at(ms), "tea", 0, 1, 1, 1)
                if TABLE_SCHEMAS[table_name] == SNAPSHOT_SCHEMA
                else hit(ms, ms)
            ),
            schema=TABLE_SCHEMAS[table_name],
        )
        with new_job() as job:
            job.fold(feed.stream(TABLE_SCHEMAS[table_name]), aggregate, table)
        corrupt_files(list((tmp_path / table.fold.name).rglob("*.parquet")))
    assert len(table.location.names()) == 2


def test_conversion_matching_reads_only_adjacent_periods_for_late_batch(
    spark, feed, new_job, tmp_path
):
    table = conversions.open_conversion_table(spark, str(tmp_path / "matches"))

    def run_batch(*hits):
        feed.add(*hits, schema=HIT_SCHEMA)
        with new_job() as job:
            conversions.start_conversion_matching(job, feed.stream(HIT_SCHEMA), table)

    run_batch(hit(1, 4 * HOUR, "add_to_cart"), hit(2, 9 * DAY, "add_to_cart"))
    corrupt_files(list((tmp_path / "checkpoint").rglob("period=108/*.parquet")))
    run_batch(hit(3, 6 * HOUR, "purchase"), hit(4, 6 * HOUR + 1, "purchase"))
    assert collect_sorted_rows(table.read()) == [(1, 3, "Visitor-1", "tea", 2 * HOUR)]
    assert not list((tmp_path / "checkpoint").rglob("state"))


def test_late_hits_extend_sessions_of_any_length_at_both_ends(
    feed, new_job, periods_for, tmp_path
):
    hit_counts = {"hours": 9, "days": 300, "months": 5000}
    hits = [
        hit(n, n * 30 * MINUTE, visitor=visitor)
        for visitor, count in hit_counts.items()
        for n in range(count)
    ]
    late_hits = [row for row in hits if row[0] in (0, 3, 8, 130, 299, 4999)]
    random.Random(0).shuffle(late_hits)
    for batch in (sorted(set(hits) - set(late_hits)), late_hits[::2], late_hits[1::2]):
        feed.add(*batch, schema=HIT_SCHEMA)
    table = periods_for(windows.visitor_sessions())
    with new_job() as job:
        job.fold(feed.stream(HIT_SCHEMA), windows.visitor_spans, table)
    assert table.read().count() == 3
    assert_matches_sql(
        table.read(),
        windows.STREAM_VISITOR_SESSIONS_SQL,
        write_tables(tmp_path, site_hits=hits),
    )


def test_period_table_deletes_superseded_files_and_rejects_new_checkpoint(
    spark, feed, new_job, tmp_path
):
    table = PeriodTable(
        spark, str(tmp_path), windows.visitor_sessions(), retention=timedelta(0)
    )
    for event_times in ([0, DAY], [DAY], [DAY], [DAY]):
        feed.add(*(hit(ms, ms) for ms in event_times), schema=HIT_SCHEMA)
    with new_job() as job:
        job.fold(feed.stream(HIT_SCHEMA), windows.visitor_spans, table)
    assert collect_sorted_rows(table.read(), "start_ms", "hits") == [(0, 1), (DAY, 4)]
    assert len(list((tmp_path / "sessions").rglob("*.parquet"))) == 2
    with pytest.raises(FileExistsError):
        new_job("another checkpoint").fold(
            feed.stream(HIT_SCHEMA), windows.visitor_spans, table
        )


def test_small_batch_writes_only_deltas_and_idle_period_is_compacted(
    spark, periods_for, monkeypatch
):
    monkeypatch.setattr(periods, "QUIET_WRITES", 1)
    table = periods_for(windows.visitor_sessions())
    rows_written = []
    initial_hits = [hit(i, visitor=f"Visitor-{i}") for i in range(500)]
    for batch_id, batch in enumerate(
        [initial_hits, [hit(1, 5)], [hit(2, 9)], [hit(3, DAY)], [hit(4, 2 * DAY)]],
        start=1,
    ):
        table.add(windows.visitor_spans(create_hits_df(spark, batch)), str(batch_id))
        rows_written.append(
            spark.read.parquet(f"{table.location.path}/{batch_id:012}").count()
        )
    assert rows_written == [500, 2, 2, 1, 501]
    assert collect_sorted_rows(table.read().filter("hits > 1")) == [
        ("Visitor-1", 0, 9, 3, 0, 0, 3)
    ]
    assert "Exchange" not in get_physical_plan(table.read())


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_failure_between_batch_writes_does_not_count_duplicates(
    feed, new_job, table_for, monkeypatch, rename
):
    table = table_for(SPEED_ACTIVITY)
    first_message = make_message(0, arrived_ms=9 * HOUR)
    late_message = make_message(0, partition=1)

    def run_job():
        with new_job() as job:
            distinct.start_deduplicated_counts(job, feed.stream(), table)

    feed.add(first_message)
    run_job()
    feed.add(first_message, late_message, late_message)
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(StreamingQueryException):
        run_job()
    feed.add(late_message)
    run_job()
    assert collect_sorted_rows(table.read()) == [("tea", 0, 0, 0, 2)]


def test_brand_lookup_works_without_broadcast_join(
    spark, run_in_pieces, table_for, awkward_dir
):
    table = table_for(totals.BRAND_TOTALS)
    product_master_df = read_table(spark, awkward_dir, "product_lines")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_in_pieces(
            "site_hits",
            lambda job, hits_df: totals.start_brand_totals(
                job, hits_df, product_master_df, table
            ),
        )
    assert_matches_sql(table.read(), totals.STREAM_BRAND_COUNTS_SQL, awkward_dir)


def test_partition_added_between_runs_is_monitored_from_first_message(
    spark, feed, new_job, table_for
):
    traffic_table = table_for(partitions.PARTITION_TRAFFIC)
    for batch in (
        [make_message(5), make_message(0, topic="Web")],
        [*[make_message(0, None, partition=1)] * 3, make_message(6, "", HOUR)],
    ):
        feed.add(*batch)
        with new_job() as job:
            partitions.start_partition_monitoring(job, feed.log, ["web"], traffic_table)
    archived_df = create_activity_df(spark, [stored(0, 5), stored(0, 1, partition=2)])
    assert collect_sorted_rows(
        partitions.build_partition_report(traffic_table.read(), archived_df).drop(
            "topic"
        )
    ) == [
        (0, 0, 1, 0.25, "known"),
        (0, HOUR, 1, 1.0, "known"),
        (1, 0, 3, 0.75, "added"),
        (1, HOUR, 0, 0.0, "added"),
        (2, 0, 0, 0.0, "vanished"),
        (2, HOUR, 0, 0.0, "vanished"),
    ]


@pytest.mark.parametrize("query", ARRIVAL_TIME_QUERIES)
def test_counts_messages_at_or_before_unix_epoch(spark, tmp_path, query):
    arrival_times = [-9 * HOUR, -4001, -1, 0, 1, HOUR]
    rows = [
        make_message(offset, line(ms), arrived_ms=ms)
        for offset, ms in enumerate(arrival_times)
    ]
    write_parquet(
        table_path(write_edge_case_tables(tmp_path), "weblog_messages"),
        rows * 2,
        MESSAGE_SCHEMA,
    )
    assert_matches_sql(
        query(spark, str(tmp_path)), catalog.get_reference_sql(query), tmp_path
    )


def test_late_hits_are_written_to_side_output_with_offsets(
    spark, feed, new_job, table_for, tmp_path
):
    table = table_for(totals.ON_TIME_TOTALS)
    late_dir = str(tmp_path / "late")
    late_message = make_message(1, line(0, "purchase"), arrived_ms=3 * HOUR)
    for batch in (
        [late_message, late_message],
        [make_message(0, arrived_ms=3 * HOUR - 1)],
    ):
        feed.add(*batch)
        with new_job() as job:
            totals.start_hour_finalization(job, feed.stream(), table, late_dir)
    assert collect_sorted_rows(table.read()) == [("tea", 0, 0, 0, 1, 2)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(late_dir), "topic", "log_partition", "log_offset"
        )
        == [("web", 0, 1)] * 2
    )


def test_exposure_snapshots_emit_all_keys_every_batch(feed, new_job, table_for):
    feed.add(*[make_message(0)] * 7, *[make_message(1, line(0, "purchase"))] * 2)
    feed.add(make_message(2, line(product="jam")))
    snapshots = []
    with new_job() as job:
        table = table_for(totals.EXPOSURE)
        totals.start_exposure_snapshots(
            job,
            feed.stream(),
            table,
            lambda df: snapshots.append(collect_sorted_rows(df)),
        )
    assert snapshots == [
        [("tea", 0, 2, 7, 3)],
        [("jam", 0, 0, 1, 0), ("tea", 0, 2, 7, 3)],
    ]


def test_late_hit_merges_two_sessions_after_restart(feed, new_job, periods_for):
    table = periods_for(windows.visitor_sessions())
    snapshots = []
    for event_times in ([0, 60 * MINUTE], [30 * MINUTE]):
        feed.add(*(hit(ms, ms) for ms in event_times), schema=HIT_SCHEMA)
        with new_job() as job:
            job.fold(feed.stream(HIT_SCHEMA), windows.visitor_spans, table)
        snapshots.append(
            collect_sorted_rows(table.read(), "start_ms", "end_ms", "hits")
        )
    assert snapshots == [[(0, 0, 1), (HOUR, HOUR, 1)], [(0, HOUR, 3)]]


def test_visitor_estimates_resume_after_restart(feed, new_job, table_for):
    table = table_for(distinct.VISITOR_ESTIMATES)
    for visitors in (["", "a", "a"], ["a", "b"]):
        feed.add(*(make_message(0, line(visitor=visitor)) for visitor in visitors))
        with new_job() as job:
            job.upsert("query", distinct.visitor_estimates(feed.stream()), table)
    assert collect_sorted_rows(table.read()) == [("tea", 0, 3)]


def test_idle_timeout_resets_counts_and_retains_expired_rows(
    feed, new_job, periods_for
):
    timeout = timedelta(hours=1)
    table = periods_for(expiry.build_key_session_spec(timeout))
    feed.add(
        make_message(0, line(product="jam"), arrived_ms=HOUR),
        make_message(1, arrived_ms=HOUR),
    )
    feed.add(make_message(2, arrived_ms=2 * HOUR))
    feed.add(make_message(3, arrived_ms=3 * HOUR + 1))
    with new_job() as job:
        expiry.start_idle_timeout_counts(job, feed.stream(), table, timeout)
    assert collect_sorted_rows(
        expiry.with_expiry(table.read(), timeout),
        "product",
        "first_at",
        "page_view_count",
        "expired",
    ) == [
        ("jam", at(HOUR), 1, True),
        ("tea", at(HOUR), 2, True),
        ("tea", at(3 * HOUR + 1), 1, False),
    ]


def test_wall_clock_snapshots_evict_idle_keys_and_are_idempotent_on_retry(
    feed, new_job, table_for, tmp_path
):
    table = table_for(expiry.LIVE_TOTALS)

    def take_snapshot(now_ms, *products):
        feed.add(*(make_message(0, line(product=product)) for product in products))
        with new_job() as job:
            expiry.start_wall_clock_snapshots(
                job, feed.stream(), table, clock=lambda: at(now_ms)
            )
        return collect_sorted_rows(table.read(), "product", "page_view_count")

    assert take_snapshot(0, "jam", "oil", "tea") == [("jam", 1), ("oil", 1), ("tea", 1)]
    delete_last_commit(tmp_path / "checkpoint" / "snapshots")
    assert take_snapshot(2 * HOUR, "tea") == [("jam", 1), ("oil", 1), ("tea", 2)]
    assert take_snapshot(2 * HOUR + 1, "oil") == [("oil", 1), ("tea", 2)]


def test_wall_clock_eviction_runs_without_new_input(spark, feed, table_for, tmp_path):
    table = table_for(expiry.LIVE_TOTALS)
    feed.add(make_message(0))
    with StreamJob(
        spark, str(tmp_path / "checkpoint"), interval=timedelta(seconds=1)
    ) as job:
        expiry.start_wall_clock_snapshots(
            job, feed.stream(MESSAGE_SCHEMA), table, timeout=timedelta(seconds=3)
        )
        eventually(lambda: not table.read().isEmpty())
        eventually(lambda: table.read().isEmpty())
        job.stop()


def test_wall_clock_snapshots_share_checkpoint_across_drain_and_live_modes(
    spark, feed, table_for, tmp_path
):
    table = table_for(expiry.LIVE_TOTALS)
    for view_count, drain in enumerate([True, False, True], start=1):
        feed.add(make_message(view_count))
        with StreamJob(
            spark, str(tmp_path / "checkpoint"), timedelta(seconds=1), drain
        ) as job:
            expiry.start_wall_clock_snapshots(job, feed.stream(), table)
            if not drain:
                eventually(
                    lambda: collect_sorted_rows(table.read(), "page_view_count")
                    == [(2,)]
                )
                job.stop()
        assert collect_sorted_rows(table.read(), "page_view_count") == [(view_count,)]


def test_drained_wall_clock_snapshot_matches_full_log_totals(spark, awkward_dir):
    snapshot_df = expiry.stream_wall_clock_snapshots(spark, awkward_dir).drop(
        "last_seen_at", "snapshot_at"
    )
    assert_matches_sql(snapshot_df, hourly_counts_sql(VALID_MESSAGES_SQL), awkward_dir)
