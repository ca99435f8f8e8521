"""Running counts over alternative sources: a monitored directory or a union of streams."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.sql import FILE_LINES_SQL, hourly_counts_sql, parsed_lines_sql
from clickweir.functions.weblog import parse_lines
from clickweir.operators.counts import count_actions
from clickweir.sources.datasets import prepare_log_folder, stream_table
from clickweir.sources.files import stream_lines
from clickweir.sources.message_log import DEFAULT_TOPIC
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming.job import drain_into_table


def union_line_streams(*streams: DataFrame) -> DataFrame:
    """Union the streams' `line` columns. Each batch reads what is available, so an idle stream blocks no others."""
    return reduce(DataFrame.union, (stream.select("line") for stream in streams))


def text_folder_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts per product and hour from a monitored directory of log files."""
    lines = stream_lines(spark, prepare_log_folder(spark, data_dir))
    return drain_into_table(count_actions(parse_lines(lines)), SPEED_ACTIVITY)


TEXT_FOLDER_STREAM_COUNTS_SQL = hourly_counts_sql(parsed_lines_sql(FILE_LINES_SQL))


def stream_union_of_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts over the union of three streams: the main topic, all other topics and the log files."""
    lines = union_line_streams(
        stream_table(spark, data_dir, "weblog_messages").filter(
            F.col("topic") == DEFAULT_TOPIC
        ),
        stream_table(spark, data_dir, "weblog_messages").filter(
            F.col("topic") != DEFAULT_TOPIC
        ),
        stream_lines(spark, prepare_log_folder(spark, data_dir)),
    )
    return drain_into_table(count_actions(parse_lines(lines)), SPEED_ACTIVITY)


STREAM_UNION_OF_INPUTS_SQL = hourly_counts_sql(
    parsed_lines_sql(f"(SELECT line FROM weblog_messages UNION ALL {FILE_LINES_SQL})")
)
