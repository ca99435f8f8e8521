"""Access to datasets: directories with one Parquet file or subdirectory per table, named `<table>.parquet`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickweir import schemas
from clickweir.runtime import scratch_dir
from clickweir.sources.files import stream_parquet, unpack_log_files
from clickweir.storage.keyed import KeyedTable, TableSpec
from clickweir.storage.partitioned import PartitionedTable, open_activity_archive

# When the archive and the hits were saved. Queries that need the current time default to these.
ARCHIVE_AS_OF = datetime(2023, 3, 1, 3, tzinfo=UTC)
HITS_AS_OF = datetime(2023, 3, 2, tzinfo=UTC)

TABLE_SCHEMAS = {
    "weblog_messages": schemas.MESSAGE_SCHEMA,
    "stored_activity": schemas.ACTIVITY_SCHEMA,
    "site_hits": schemas.HIT_SCHEMA,
    "weblog_files": schemas.LOG_FILE_SCHEMA,
    "product_lines": schemas.MASTER_LINE_SCHEMA,
    "referrer_lines": schemas.MASTER_LINE_SCHEMA,
    "stream_activity_by_product": schemas.HOURLY_COUNTS_SCHEMA,
    "batch_activity_by_product": schemas.HOURLY_COUNTS_SCHEMA,
    "batch_visitors_by_product": schemas.HOURLY_VISITORS_SCHEMA,
    "state_snapshots": schemas.SNAPSHOT_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUEST_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .select(*schema.names)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a stream, without copying it."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def open_saved_archive(spark: SparkSession, data_dir: str) -> PartitionedTable:
    """Open the dataset's archive for reading. A missing archive reads as empty."""
    return open_activity_archive(
        spark, table_path(data_dir, "stored_activity"), partitioned=False
    )


def copy_saved_archive(spark: SparkSession, data_dir: str) -> PartitionedTable:
    """Create a writable, partitioned copy of the dataset's archive."""
    archive = open_activity_archive(spark, scratch_dir(spark, "archive"))
    archive.append(read_table(spark, data_dir, "stored_activity"))
    return archive


def copy_of_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> KeyedTable:
    """Create a writable copy of one of the dataset's serving views. The dataset itself is never modified."""
    table = KeyedTable.scratch(spark, spec)
    table.upsert(read_table(spark, data_dir, spec.name), unique=True)
    return table


def prepare_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the dataset's log files into a new directory of text files, and return its path."""
    log_dir = scratch_dir(spark, "log-files")
    unpack_log_files(read_table(spark, data_dir, "weblog_files"), log_dir)
    return log_dir
