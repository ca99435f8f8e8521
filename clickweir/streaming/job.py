"""Lifecycle and checkpoint management for a job's streaming queries."""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweir.functions.clock import BATCH_INTERVAL, format_interval
from clickweir.runtime import (
    cached,
    is_local,
    scratch_dir,
    settings,
    shuffle_width,
    scale_shuffle_partitions,
)
from clickweir.storage.keyed import KeyedTable, Table, TableSpec
from clickweir.storage.paths import Location
from clickweir.storage.periods import MergeSpec, PeriodTable

logger = logging.getLogger(__name__)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# RocksDB keeps state off the heap, and changelog checkpointing uploads only each batch's changes.
# Explicit session settings take precedence. None of these apply if the session sets its own state store provider.
_STATE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Hadoop already writes a checksum for each local file, and its FileContext API spawns a process for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.2
_UPKEEP_SECONDS = 10


class StreamJob:
    """A group of streaming queries that share a checkpoint directory and a trigger, and stop together.

    With `drain`, the job terminates after processing the input available at startup. Otherwise it runs a
    batch every `interval` until stopped. In both modes, a new job with the same checkpoint resumes
    where the previous one left off. Exiting a `with` block waits for the job to terminate.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        interval: timedelta = BATCH_INTERVAL,
        drain: bool = False,
    ):
        self.spark = spark
        self.checkpoint = Location(spark, checkpoint)
        self.interval = interval
        self.drain = drain
        self.queries: list[StreamingQuery] = []
        self._keyed_tables: list[KeyedTable] = []
        self._defaults = {
            **(
                _STATE_DEFAULTS
                if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
                else {}
            ),
            **(_LOCAL_DISK_DEFAULTS if self.checkpoint.on_local_disk() else {}),
        }

    @classmethod
    def one_off(cls, spark: SparkSession) -> "StreamJob":
        """Create a job that starts from empty state, processes all available input and stops."""
        return cls(spark, scratch_dir(spark, "checkpoint"), drain=True)

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.wait()
        else:
            self.stop()

    def pinned(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a JSON value that is computed on the first run and persisted in the checkpoint across restarts."""
        return (self.checkpoint / f"{name}.json").remember(compute)

    def require_unchanged(self, name: str, value: Any) -> None:
        """Raise `ValueError` if a setting that the stored state depends on has changed since the first run."""
        if (initial_value := self.pinned(name, lambda: value)) != value:
            raise ValueError(
                f"{name} was {initial_value} at the first start; {value} takes a new checkpoint"
            )

    def state_table(self, merge_spec: MergeSpec) -> PeriodTable:
        """Open a state table that is stored in the job's checkpoint and shares its lifecycle."""
        return PeriodTable(
            self.spark,
            (self.checkpoint / "tables").path,
            merge_spec,
            retention=timedelta(0),
        )

    def upsert(self, name: str, updates: DataFrame, table: Table) -> None:
        """Upsert an aggregation's updated rows into the table after each batch.

        The rows hold totals rather than increments, so retries are idempotent.
        """
        self.for_each_batch(
            name,
            updates,
            lambda batch, _: table.upsert(batch, unique=True),
            writes=table,
        )

    def fold(
        self,
        stream: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        table: PeriodTable,
    ) -> None:
        """Aggregate each batch and merge the result into a table exactly once. The table is the query's only state.

        Shuffle partitions scale with batch size, so a backlog produces more tasks rather than larger ones.
        """

        def require_empty_table() -> str:
            if not table.location.is_empty():
                raise FileExistsError(
                    f"a new checkpoint would count the rows of {table.location.path} again"
                )
            return table.location.path

        def merge_batch(batch: DataFrame, write_id: str) -> None:
            max_rows = batch.count() * table.fold.fan_out
            with scale_shuffle_partitions(batch.sparkSession, max_rows), cached(
                aggregate(batch)
            ) as aggregated:
                table.add(aggregated, write_id)

        self.pinned(f"{table.fold.name}_table", require_empty_table)
        self.for_each_batch(table.fold.name, stream, merge_batch)

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        writes: Table | None = None,
    ) -> None:
        """Call `process_batch` with each batch and a write ID that is unique to the batch and stable across retries.

        Small writes to the `writes` table are compacted separately, never as part of a batch.
        """
        if isinstance(writes, KeyedTable):
            self._keyed_tables.append(writes)
        # Spark's batch IDs restart at 0 with a new checkpoint, so the write ID also needs a checkpoint ID.
        checkpoint_id = self.pinned("lineage", lambda: uuid.uuid4().hex)
        writer = stream.writeStream.outputMode("update")
        self._start(
            name,
            writer.foreachBatch(
                lambda batch, batch_id: process_batch(
                    batch, f"{checkpoint_id}-{name}-{batch_id}"
                )
            ),
        )

    def append(self, name: str, stream: DataFrame, output_dir: str) -> None:
        """Append the stream's rows to a Parquet directory exactly once."""
        self._start(
            name, stream.writeStream.format("parquet").option("path", output_dir)
        )

    def show(self, name: str, stream: DataFrame, num_rows: int = 20) -> None:
        """Print the first `num_rows` new or updated rows of each batch."""

        def print_batch(batch: DataFrame, _: str) -> None:
            # Spark commits a batch's state only if all its rows are computed, not just those that are printed.
            with cached(batch):
                print(f"{name}: {batch.count()} rows")
                batch.show(num_rows, truncate=False)

        self.for_each_batch(name, stream, print_batch)

    def wait(self) -> None:
        """Block until the job is drained or stopped. If one query fails, stop the rest and raise."""
        try:
            active_queries, last_compaction = list(self.queries), time.monotonic()
            while active_queries := [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]:
                if time.monotonic() - last_compaction >= _UPKEEP_SECONDS:
                    for table in self._keyed_tables:
                        table.merge_small_writes()
                    last_compaction = time.monotonic()
        finally:
            self.stop()
            self.queries, self._keyed_tables = [], []

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": format_interval(self.interval)}
        )
        unset_defaults = {
            key: value
            for key, value in self._defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        checkpoint = (self.checkpoint / name).path
        with settings(
            self.spark,
            unset_defaults
            | {"spark.sql.shuffle.partitions": str(self._state_partitions())},
        ):
            self.queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
        logger.info(
            "started %s as query %s, with its checkpoint in %s",
            name,
            self.queries[-1].id,
            checkpoint,
        )

    def _state_partitions(self) -> int:
        """Return the number of state partitions, capped at one per core in local mode.

        The cap limits overhead, since each partition opens and commits a state store in every batch.
        """
        num_partitions = shuffle_width(self.spark)
        return (
            min(num_partitions, self.spark.sparkContext.defaultParallelism)
            if is_local(self.spark)
            else num_partitions
        )


def drain_into_table(updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Run a streaming aggregation over all available input into a new keyed table and return its contents."""
    spark = updates.sparkSession
    table = KeyedTable.scratch(spark, spec)
    with StreamJob.one_off(spark) as job:
        job.upsert(spec.name, updates, table)
    return table.read()


def drain_into_periods(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge_spec: MergeSpec,
) -> DataFrame:
    """Aggregate all available input into a new `PeriodTable` and return its contents."""
    table = PeriodTable.scratch(stream.sparkSession, merge_spec)
    with StreamJob.one_off(stream.sparkSession) as job:
        job.fold(stream, aggregate, table)
    return table.read()
