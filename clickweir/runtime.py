"""Spark session utilities shared by all jobs: configuration, scratch space and lineage truncation."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.storage.paths import Location, OwnFolder

CONCURRENT_JOBS = 4
# An aggregation holds its groups in memory. This many groups take a few hundred MB.
ROWS_PER_TASK = 2**20

# For a session that runs only these jobs. Neither setting affects results; both reduce the fixed overhead of
# every query and batch: call site capture for each column expression, and a class loader for each stream.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
# In local mode, a parallel listing job is no faster than listing on the driver, and is slow to start.
_LOCAL_LISTING = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}

_MATERIALIZED: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_TRACKED: ContextVar[list[DataFrame]] = ContextVar("tracked_tables")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet files from the given folders, or return an empty DataFrame if `paths` is empty."""
    if not paths:
        return create_literal_df(spark, [], schema)
    with settings(spark, _LOCAL_LISTING if is_local(spark) else {}):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution (AQE) cannot size.

    Use the session's explicit setting if there is one, otherwise enough partitions for all cores.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return num_partitions
    return cores if is_local(spark) else max(num_partitions, cores)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions to the given row count, for at most about `ROWS_PER_TASK` rows per task.

    AQE never adds partitions to an aggregation, and would coalesce them based on their compressed size.
    """
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    if num_tasks <= 1:
        return nullcontext()
    num_partitions = str(max(num_tasks, shuffle_width(spark)))
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's part of the shared folder that `spark.checkpoint.dir` names.

    Only a single-process session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickweir-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/clickweir-{sc.applicationId}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job that has no configured output path."""
    return f"{_get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _create_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = OwnFolder(Location(spark, _get_shared_folder(spark)), label)
    folder.location.create_folder()
    folder.discard_at_exit()
    return folder


def create_temp_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty folder in the shared folder. It survives executor loss and is deleted on application exit."""
    return _create_folder(spark, label).location


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a temporary table in the shared folder and read it back, truncating its lineage.

    Unlike a checkpoint, this gives the planner accurate size statistics, avoiding bad join plans in iterative jobs.
    `options` are passed to the Parquet writer. The table exists until it is released or the application exits.
    """
    spark = rows.sparkSession
    folder = _create_folder(spark, label)
    rows.write.options(**options or {}).partitionBy(*partition_by).parquet(
        folder.location.path, mode="append"
    )
    table = spark.read.schema(rows.schema).parquet(folder.location.path)
    _MATERIALIZED[table] = folder
    _TRACKED.get([]).append(table)
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. The tables must not be read afterwards."""
    for table in tables:
        if folder := _MATERIALIZED.pop(table, None):
            folder.discard()


@contextmanager
def tracked_tables() -> Iterator[list[DataFrame]]:
    """Track the tables this thread materializes within the block, so a job can release its intermediate results."""
    token = _TRACKED.set([])
    try:
        yield _TRACKED.get()
    finally:
        _TRACKED.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    # Otherwise a small result keeps all the partitions of its last shuffle, and is written as that many files.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel[Result](
    spark: SparkSession, *jobs: Callable[[], Result], at_once: int = CONCURRENT_JOBS
) -> list[Result]:
    """Run independent Spark jobs concurrently, so one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each job separately so it gets its own copy of the caller's local properties.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ValueError rather than truncating if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
