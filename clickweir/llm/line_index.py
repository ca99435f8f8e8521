"""Incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs.

A run is a bucketed Parquet table, sorted by `line_hash` and stored in `runs/<first batch>-<end batch>`.
Each line belongs to exactly one run, the one covering the batch where it first appeared. New lines are
found with sort-merge anti-joins that neither shuffle nor sort the runs. Previously indexed lines are
written to `repeats/<batch>` and only contribute to the document counts.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.corpus import store
from clickweir.runtime import read_folders, settings, shuffle_width
from clickweir.schemas import BIGINT, BINARY, build_schema
from clickweir.storage.paths import Location, OwnFolder

FAN_IN = 3

_ENTRY_SCHEMA = build_schema(line_hash=BINARY, n_docs=BIGINT, keeper=BIGINT)
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineIndex:
    """A persistent, single-writer line index. Compaction merges `fan_in` runs into one run of the next level."""

    def __init__(self, spark: SparkSession, path: str, fan_in: int = FAN_IN):
        if fan_in < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark, self._fan_in = spark, fan_in
        folder = Location(spark, path)
        self._runs = folder / "runs"
        self._repeats = folder / "repeats"
        self._buckets = (folder / "buckets.json").remember(lambda: shuffle_width(spark))
        self._written: dict[range, OwnFolder] = {}

    def batches(self) -> int:
        """Return the number of committed batches."""
        return len(self._repeats.names())

    def runs(self) -> list[range]:
        """Return the batch range of each run, oldest first, excluding runs superseded by compaction."""
        all_runs = [range(*map(int, name.split("-"))) for name in self._runs.names()]
        live_runs = [
            run
            for run in all_runs
            if not any(
                run.start in other and len(other) > len(run) for other in all_runs
            )
        ]
        return sorted(live_runs, key=lambda run: run.start)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the `line_hash` and `doc_id` pairs of new documents under a sequential, zero-based `batch_id`.

        A line's `keeper` is the highest id containing it in the batch where it first appears. The call is
        idempotent: adding a committed batch is a no-op, and retrying an interrupted batch completes it.
        """
        if batch_id != self.batches():
            if batch_id > self.batches():
                raise ValueError(
                    f"batch {self.batches()} must come before batch {batch_id}"
                )
            return
        line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
        entries = line_doc_pairs.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        entries = self._bucketed(entries).persist()
        batch_run = range(batch_id, batch_id + 1)
        try:
            if batch_run not in self.runs():
                with self.opened(self.runs()) as runs:
                    self._write_run(batch_run, anti_join_runs(entries, runs))
            with self.opened([batch_run]) as runs:
                repeats = anti_join_runs(entries, runs).withColumn(
                    "keeper", F.lit(None).cast("bigint")
                )
                (self._repeats / str(batch_id)).create_once(
                    lambda staged: repeats.write.parquet(staged.path)
                )
        finally:
            entries.unpersist()
        self._compact()

    def common_lines(self, min_docs: int) -> DataFrame:
        """Materialize and return the `line_hash` and `keeper` of lines found in at least `min_docs` documents."""
        repeats = self._read(self._repeats / name for name in self._repeats.names())
        repeat_counts = self._bucketed(
            repeats.groupBy("line_hash").agg(F.sum("n_docs").alias("later"))
        ).hint("merge")
        common = repeats.select("line_hash", "keeper").limit(0)
        with self.opened(self.runs()) as runs:
            for run in runs:
                common_in_run = run.join(repeat_counts, "line_hash", "left").filter(
                    F.col("n_docs") + F.zeroifnull("later") >= min_docs
                )
                common = common.union(common_in_run.select("line_hash", "keeper"))
            return store(common, "common-lines")

    @contextmanager
    def opened(self, runs: list[range]) -> Iterator[list[DataFrame]]:
        """Open runs as catalog tables so the planner can use their bucketing and sort order."""
        with ExitStack() as stack:
            stack.enter_context(settings(self._spark, _BUCKET_ORDERING_CONF))
            yield [
                self._spark.table(stack.enter_context(self._table(self._folder(run))))
                for run in runs
            ]

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in and len(
            latest_runs[0]
        ) <= len(latest_runs[-1]):
            entries = self._read(map(self._folder, latest_runs))
            self._write_run(
                range(latest_runs[0].start, latest_runs[-1].stop),
                self._bucketed(entries),
            )
            for run in self._written.keys() & latest_runs:
                self._written.pop(run).discard()

    def _write_run(self, run: range, entries: DataFrame) -> None:
        staged = self._runs.staging()
        staged.location.create_folder()
        with self._table(staged.location) as table:
            entries.write.insertInto(table)
        staged.move_to(self._folder(run))
        self._written[run] = staged

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        return read_folders(
            self._spark, _ENTRY_SCHEMA, [folder.path for folder in folders]
        )

    def _bucketed(self, entries: DataFrame) -> DataFrame:
        return entries.repartition(self._buckets, "line_hash").sortWithinPartitions(
            "line_hash"
        )

    def _folder(self, run: range) -> Location:
        return self._runs / f"{run.start}-{run.stop}"

    @contextmanager
    def _table(self, folder: Location) -> Iterator[str]:
        """Temporarily register a folder as a bucketed table and yield the table name.

        Bucketing can only be declared in the catalog. The table is external, so dropping it leaves the files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        location = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} ({_ENTRY_SCHEMA.toDDL()}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def anti_join_runs(entries: DataFrame, runs: list[DataFrame]) -> DataFrame:
    """Return the entries whose `line_hash` is not in any of the runs."""
    for run in runs:
        entries = entries.join(
            run.select("line_hash").hint("merge"), "line_hash", "left_anti"
        )
    return entries
