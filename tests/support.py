"""Test data builders and helpers for comparing results. All hits are synthetic."""

import os
import re
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickweir import schemas
from clickweir.runtime import create_literal_df
from clickweir.sources.datasets import TABLE_SCHEMAS, table_path
from clickweir.sources.files import stream_parquet
from clickweir.sources.message_log import FolderLog
from clickweir.storage.partitioned import PartitionedTable
from clickweir.storage.paths import Location

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def at(ms):
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ms)


def line(ms=0, action="page_view", product="tea", visitor="Visitor-1"):
    return f"{ms}\tMail\t{action}\t\t{visitor}\tPage-1\t{product}\n"


def make_message(offset, text=line(), arrived_ms=0, partition=0, topic="web"):
    return (topic, partition, offset, at(arrived_ms), text)


def hit(
    hit_id,
    ms=0,
    action="page_view",
    visitor="Visitor-1",
    product="tea",
    referrer="Internal",
    move=("", "Page-1"),
):
    return (hit_id, ms, referrer, action, move[0], visitor, move[1], product)


def stored(
    from_offset,
    until_offset,
    hour=0,
    action="page_view",
    product="tea",
    visitor="Visitor-1",
    partition=0,
    topic="web",
):
    return (
        hour,
        "Mail",
        action,
        "",
        "Page-1",
        visitor,
        product,
        topic,
        partition,
        str(from_offset),
        str(until_offset),
    )


def create_hits_df(spark, rows):
    return create_literal_df(spark, rows, schemas.HIT_SCHEMA)


def create_activity_df(spark, rows):
    return create_literal_df(spark, rows, schemas.ACTIVITY_SCHEMA)


def create_messages_df(spark, rows):
    return create_literal_df(spark, rows, schemas.MESSAGE_SCHEMA)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_parquet(path, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, **rows_by_table):
    """Write a dataset and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(table_path(data_dir, name), rows_by_table.get(name, []), schema)
    return str(data_dir)


def list_data_files(table_dir):
    """List the Parquet files visible to readers, as paths relative to `table_dir`."""
    relative_paths = (
        path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet")
    )
    return sorted(
        str(path) for path in relative_paths if not path.parts[0].startswith("_")
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame and the SQL result have the same columns and rows, including duplicates."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    assert sorted(connection.table("expected").columns) == sorted(df.columns)
    expr_templates = {
        "double": 'round("{}", 9)',
        "timestamp": 'epoch_us("{}")',
        "date": '"{}"::TEXT',
    }
    columns = ", ".join(
        expr_templates.get(dtype, '"{}"').format(name) for name, dtype in df.dtypes
    )
    actual, expected = (
        Counter(connection.execute(f"SELECT {columns} FROM {name}").fetchall())
        for name in ("actual", "expected")
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"in {data_dir}: surplus {unexpected[:5]}, missing {missing[:5]}"


class FileStreamSource:
    """A directory-backed test source that streams one Parquet file per micro-batch, in the order added."""

    def __init__(self, spark, source_dir):
        self.spark = spark
        self.folder = source_dir
        self.log = FolderLog(spark, str(source_dir), files_per_batch=1)
        self._files = 0
        source_dir.mkdir()

    def add(self, *rows, schema=schemas.MESSAGE_SCHEMA):
        self._files += 1
        path = self.folder / f"{self._files}.parquet"
        write_parquet(self.folder / "_landing", rows, schema)
        os.utime(self.folder / "_landing", (self._files, self._files))
        (self.folder / "_landing").rename(path)

    def stream(self, schema=schemas.MESSAGE_SCHEMA):
        return stream_parquet(self.spark, str(self.folder), schema, files_per_batch=1)


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch was committed."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def inject_rename_failure(monkeypatch, fail_on_call):
    """Make a single `Location.rename` call fail, selected by the 1-based `fail_on_call`."""
    original_rename, calls = Location.rename, []

    def failing_rename(self, target):
        calls.append(target)
        if len(calls) == fail_on_call:
            raise InjectedFailure
        original_rename(self, target)

    monkeypatch.setattr(Location, "rename", failing_rename)


def capture_staged_plans(monkeypatch):
    """Return a list that collects the physical plan of each DataFrame staged for a partition overwrite."""
    original_stage, plans = PartitionedTable.stage, []

    def capture_and_stage(self, df):
        plans.append(get_physical_plan(df))
        return original_stage(self, df)

    monkeypatch.setattr(PartitionedTable, "stage", capture_and_stage)
    return plans


def shuffles(plan):
    return re.findall(r"\bExchange \w+", plan)


def eventually(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the condition did not come true in time"
        time.sleep(0.2)
