"""The message log between the web tier and the speed layer."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import to_epoch_ms, timestamp_literal
from clickweir.operators.ordering import row_index_in_partition
from clickweir.runtime import create_literal_df, materialize, release_materialized
from clickweir.schemas import (
    BIGINT,
    INT,
    LOG_PARTITION_KEY,
    MESSAGE_SCHEMA,
    build_schema,
)
from clickweir.sources.datasets import table_path
from clickweir.sources.files import MAX_BATCH_BYTES, stream_parquet
from clickweir.sources.offsets import Offsets, filter_from_offsets, to_offsets
from clickweir.storage.paths import Location, OwnFolder, for_each_path

DEFAULT_TOPIC = "weblogs-text"

# A stream's starting position: offsets, or epoch milliseconds if the log supports lookup by timestamp.
type Position = Offsets | int

_TASK_RANGE_SCHEMA = build_schema(
    task=INT, log_partition=BIGINT, first_offset=BIGINT, size=BIGINT
)
# Lines are almost all unique, so Parquet would build a dictionary only to fall back to plain encoding.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary#line": "false"}


class MessageLog(Protocol):
    """A partitioned log of lines, with rows that follow `schemas.MESSAGE_SCHEMA`."""

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self, start: Position | None = None) -> DataFrame:
        """Stream messages from `start`. Partitions without a starting offset are read from the beginning."""

    def following(self, topics: Sequence[str]) -> "MessageLog":
        """Return this log subscribed to only the given topics, including any partitions added later."""

    def position_at(self, as_of: datetime) -> Position:
        """Return the log's end position at `as_of`, as a JSON-serializable value that `stream` accepts."""

    def publish(self, lines: DataFrame, topic: str, publication_id: str) -> None:
        """Append the `line` column to a topic. `publication_id` identifies this set of lines."""


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed message log: either a recording of a broker's topics or a standalone log.

    Streams read files oldest first, limited by `batch_bytes` or `files_per_batch`. Publishing sets file
    modification times in offset order, so the offset ranges of successive batches never overlap. The same
    holds for a recording if its files arrived in offset order. If `topics` is None, all topics are read.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    batch_bytes: int = MAX_BATCH_BYTES
    partitions: int = 4
    topics: tuple[str, ...] | None = None

    def read(self) -> DataFrame:
        if Location(self.spark, self.path).is_empty():
            return create_literal_df(self.spark, [], MESSAGE_SCHEMA)
        return self._followed(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def stream(self, start: Offsets | None = None) -> DataFrame:
        messages = stream_parquet(
            self.spark,
            self.path,
            MESSAGE_SCHEMA,
            self.files_per_batch,
            self.batch_bytes,
        )
        return filter_from_offsets(self._followed(messages), start or {})

    def following(self, topics: Sequence[str]) -> "FolderLog":
        return replace(self, topics=tuple(topics))

    def position_at(self, as_of: datetime) -> Offsets:
        """Return, per partition, the offset after the last message before `as_of`, or the first offset if there is none."""
        arrived_before = F.col("arrived_at") < timestamp_literal(as_of)
        end_offset = F.coalesce(
            F.max(F.when(arrived_before, F.col("log_offset"))) + 1, F.min("log_offset")
        )
        return to_offsets(self.read().groupBy(*LOG_PARTITION_KEY).agg(end_offset))

    def publish(self, lines: DataFrame, topic: str, publication_id: str) -> None:
        """Atomically append lines to a topic, skipping the write if `publication_id` was already published.

        Each task writes to one of the topic's `partitions`. Offset ranges are derived from per-task row counts,
        so offsets are contiguous and the lines are not shuffled. Only one publisher may write to a topic at a time.
        """
        log_dir = Location(self.spark, self.path)
        prefix = f"lines-{_url_encode(topic)}+"
        suffix = f"+{_url_encode(publication_id)}"
        published_dirs = [name for name in log_dir.names() if name.startswith(prefix)]
        if any(name.endswith(suffix) for name in published_dirs):
            return
        end_state = (
            (log_dir / published_dirs[-1] / "_end.json").read_json()
            if published_dirs
            else self._recorded_end(topic)
        )
        if not (staging_dir := self._stage(lines, topic, **end_state)):
            materialized = materialize(lines.select("line"), "lines")
            staging_dir = self._stage(materialized, topic, **end_state)
            release_materialized(materialized)
        sequence_number = (
            int(published_dirs[-1].split("+")[1]) + 1 if published_dirs else 0
        )
        staging_dir.move_to(log_dir / f"{prefix}{sequence_number:09}{suffix}")

    def _stage(
        self, lines: DataFrame, topic: str, offsets: dict[str, int], stamp: int
    ) -> OwnFolder | None:
        """Stage lines as messages starting at `offsets`. Return None if their partitioning changed between evaluations."""
        indexed_lines = lines.select(
            "line",
            F.spark_partition_id().alias("task"),
            row_index_in_partition().alias("row"),
        )
        end_offsets, task_ranges = Counter(offsets), []
        for task_id, row_count in sorted(
            lines.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        ):
            task_ranges.append(
                (
                    task_id,
                    task_id % self.partitions,
                    end_offsets[str(task_id % self.partitions)],
                    row_count,
                )
            )
            end_offsets[str(task_id % self.partitions)] += row_count
        indexed_lines = indexed_lines.join(
            F.broadcast(create_literal_df(self.spark, task_ranges, _TASK_RANGE_SCHEMA)),
            "task",
            "left",
        )

        staging_dir = Location(self.spark, self.path).staging()
        observation = Observation()
        messages = indexed_lines.observe(
            observation,
            F.count_if(F.expr("(row < size) IS NOT TRUE")).alias("misplaced"),
        ).withColumns(
            {
                "topic": F.lit(topic),
                "log_offset": F.expr("first_offset + row"),
                "arrived_at": F.current_timestamp(),
            }
        )
        messages.select(*MESSAGE_SCHEMA.names).write.options(
            **_PLAIN_ENCODING_OPTIONS
        ).parquet(staging_dir.location.path)
        if task_ranges and observation.get["misplaced"]:
            staging_dir.discard()
            return None
        first_mtime = max(stamp, to_epoch_ms(datetime.now(UTC)))
        files = sorted(staging_dir.location.names(), key=lambda name: (len(name), name))
        mtimes = {name: first_mtime + index for index, name in enumerate(files)}
        for_each_path(
            lambda name: (staging_dir.location / name).stamp(mtimes[name]), files
        )
        (staging_dir.location / "_end.json").write_json(
            {"offsets": end_offsets, "stamp": first_mtime + len(files)}
        )
        return staging_dir

    def _recorded_end(self, topic: str) -> dict:
        """Scan for the end offsets of a topic with no publications yet. Each publication stores its own end offsets."""
        end_offsets = to_offsets(
            self.following([topic])
            .read()
            .groupBy(*LOG_PARTITION_KEY)
            .agg(F.max("log_offset") + 1)
        )
        return {"offsets": end_offsets.get(topic, {}), "stamp": 0}

    def _followed(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.topics is None
            else messages.filter(F.col("topic").isin(*self.topics))
        )


def _url_encode(name: str) -> str:
    return quote(name, safe="")


def open_recorded_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Open a dataset's recorded message log."""
    return FolderLog(spark, table_path(data_dir, "weblog_messages"))
