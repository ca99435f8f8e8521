import json
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from clickweir.plans.archive_batches import audit_offsets
from clickweir.plans.two_layer import publish_hits
from clickweir.runtime import create_literal_df
from clickweir.schemas import (
    BIGINT,
    BINARY,
    INT,
    MESSAGE_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from clickweir.sources.kafka import KafkaLog, to_messages
from clickweir.sources.message_log import FolderLog
from clickweir.storage.partitioned import open_activity_archive
from clickweir.storage.paths import Location
from clickweir.streaming.speed_layer import start_archive_stream
from tests.support import (
    InjectedFailure,
    at,
    inject_rename_failure,
    hit,
    create_hits_df,
    line,
    make_message,
    collect_sorted_rows,
)


def test_publish_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    log = FolderLog(spark, str(tmp_path))
    hits_df = create_hits_df(spark, [hit(1), hit(1), hit(2)])
    inject_rename_failure(monkeypatch, 1)
    with pytest.raises(InjectedFailure):
        publish_hits(hits_df, log, "monday")
    assert log.read().isEmpty()
    for _ in range(2):
        publish_hits(hits_df, log, "monday")
    assert log.read().count() == 3


def test_offsets_are_contiguous_per_topic(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    hits_df = create_hits_df(spark, map(hit, range(3))).coalesce(1)
    for publication_id, topic in [
        ("monday", "web"),
        ("tuesday/late", "web"),
        ("monday", "app"),
    ]:
        publish_hits(hits_df, log, publication_id, topic)
    expected = [("app", offset) for offset in range(3)] + [
        ("web", offset) for offset in range(6)
    ]
    assert collect_sorted_rows(log.read(), "topic", "log_offset") == expected


def test_missing_log_has_no_offsets(spark, tmp_path):
    assert FolderLog(spark, str(tmp_path / "missing")).position_at(at(0)) == {}


def test_tasks_writing_to_same_partition_get_unique_offsets(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path), partitions=2)
    for publication_id in ("monday", "tuesday"):
        log.publish(
            spark.range(30, numPartitions=5).select(
                F.lit(publication_id).alias("line")
            ),
            "web",
            publication_id,
        )
    published_rows = collect_sorted_rows(
        log.read(), "log_partition", "log_offset", "line"
    )
    assert len({row[:2] for row in published_rows}) == 60
    assert published_rows == sorted(published_rows, key=lambda row: (row[0], row[2]))


def create_numbered_lines_df(spark, num_lines, tasks):
    return spark.range(num_lines, numPartitions=tasks).select(
        F.format_string(line("%d"), "id").alias("line")
    )


def test_contiguous_offsets_across_tasks_let_audit_detect_duplicate_batch(
    spark, tmp_path, new_job
):
    log = FolderLog(spark, str(tmp_path / "log"))
    archive = open_activity_archive(spark, str(tmp_path / "archive"))
    log.publish(create_numbered_lines_df(spark, 160, tasks=16), "web", "monday")
    assert collect_sorted_rows(log.read(), "log_partition", "log_offset") == [
        (partition, offset) for partition in range(4) for offset in range(40)
    ]
    for checkpoint in ("lost", "new"):
        with new_job(checkpoint) as job:
            start_archive_stream(job, log.stream(), archive)
    assert (
        collect_sorted_rows(audit_offsets(archive.read()), "surplus_rows")
        == [(40,)] * 4
    )


def test_offsets_are_contiguous_with_nondeterministic_partitioning(spark, tmp_path):
    lines_df = (
        spark.range(200_000)
        .select("id", F.sha2(F.col("id").cast("string"), 256).alias("line"))
        .repartition("id")
    )
    log = FolderLog(spark, str(tmp_path), partitions=1)
    log.publish(lines_df, "web", "monday")
    assert collect_sorted_rows(log.read(), "log_offset") == [
        (offset,) for offset in range(200_000)
    ]


def test_publish_continues_existing_offsets_without_rescanning_messages(spark, feed):
    feed.add(make_message(41))
    feed.log.publish(create_numbered_lines_df(spark, 1, tasks=1), "web", "monday")
    for file in feed.folder.rglob("*.parquet"):
        file.write_text("corrupted on purpose: reading this file would fail")
    feed.log.publish(create_numbered_lines_df(spark, 1, tasks=1), "web", "tuesday")
    assert collect_sorted_rows(
        spark.read.parquet(f"{feed.folder}/*tuesday"), "log_offset"
    ) == [(43,)]


def test_backlog_is_archived_in_bounded_batches_with_contiguous_offset_ranges(
    spark, tmp_path, new_job
):
    log = FolderLog(spark, str(tmp_path / "log"), partitions=1)
    for publication_id in ("tuesday", "monday"):
        log.publish(
            create_numbered_lines_df(spark, 160, tasks=16), "web", publication_id
        )
    archive = open_activity_archive(spark, str(tmp_path / "archive"))
    batch_bytes = Location(spark, log.path).size() // 5
    with new_job() as job:
        start_archive_stream(
            job, replace(log, batch_bytes=batch_bytes).stream(), archive
        )
    offset_ranges = sorted(
        set(
            collect_sorted_rows(
                archive.read().selectExpr("int(from_offset)", "int(until_offset)")
            )
        )
    )
    assert len(offset_ranges) >= 5 and (
        offset_ranges[0][0],
        offset_ranges[-1][1],
        archive.read().count(),
    ) == (0, 320, 320)
    assert all(
        prev_range[1] == next_range[0]
        for prev_range, next_range in pairwise(offset_ranges)
    )


def test_kafka_partitions_without_stored_offset_start_from_earliest(spark, monkeypatch):
    # Placeholder hosts; no connection is made.
    log = KafkaLog.from_url(
        spark,
        "kafka://one.invalid:9092,two.invalid:9092/web,app?maxOffsetsPerTrigger=500",
    )
    monkeypatch.setattr(KafkaLog, "partition_counts", lambda _: {"web": 2, "app": 1})
    options = log.source_options({"web": {"1": 100, "7": 3}})
    assert json.loads(options.pop("startingOffsets")) == {
        "web": {"0": -2, "1": 100},
        "app": {"0": -2},
    }
    assert options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "web,app",
        "maxOffsetsPerTrigger": "500",
    }
    assert log.source_options()["startingOffsets"] == "earliest"
    assert log.sink_options("web")["kafka.acks"] == "all"


def test_kafka_skips_backlog_using_starting_timestamp(spark):
    # Placeholder host; no connection is made.
    log = KafkaLog.from_url(spark, "kafka://one.invalid:9092/web")
    options = log.source_options(log.position_at(at(5000)))
    assert (
        options["startingTimestamp"],
        options["startingOffsetsByTimestampStrategy"],
    ) == ("5000", "latest")
    assert "startingOffsets" not in options


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = build_schema(
        key=BINARY,
        value=BINARY,
        topic=TEXT,
        partition=INT,
        offset=BIGINT,
        timestamp=TIMESTAMP,
    )
    messages_df = to_messages(
        create_literal_df(
            spark, [(None, "é\n".encode(), "web", 0, 5, at(9))], kafka_schema
        )
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_sorted_rows(messages_df) == [make_message(5, "é\n", arrived_ms=9)]
