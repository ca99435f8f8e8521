"""Batch and streaming readers for Parquet and text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Process a backlog in micro-batches of this size, so that only one batch is reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 2**30


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    # By default, Spark silently skips a new file whose timestamp is a week older than the latest file's.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file, or the existing and newly arriving files in a directory, oldest first."""
    # The file source accepts a single file, or a directory that doesn't exist yet, only as a glob pattern.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, files_per_batch, batch_bytes)
        .schema(schema)
        .parquet(f"{parent_dir}{separator}{{{name}}}")
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all UTF-8 files under the paths into a `line` column. LF, CRLF and CR are all line terminators."""
    return spark.read.text(list(paths), recursiveFileLookup=True).toDF("line")


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, in the same format as `read_lines`."""
    return _create_stream_reader(spark, files_per_batch).text(input_dir).toDF("line")


def unpack_log_files(log_files: DataFrame, output_dir: str) -> None:
    """Write each log file's `body` to a new directory of text files, with multiple bodies per output file."""
    # The leading empty line keeps the text reader from treating the start of a file's first body specially.
    log_files.select(F.concat(F.lit("\n"), "body")).write.text(output_dir)
