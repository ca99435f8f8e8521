"""Explicit schemas for the records exchanged between jobs. No job infers a schema from files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


PRODUCT_HOUR_KEY = ("product", "timestamp_hour")
VISITOR_PRODUCT_KEY = ("visitor", "product")
HIT_SORT_KEY = ("ts_ms", "hit_id")
LOG_PARTITION_KEY = ("topic", "log_partition")
LOG_POSITION_KEY = (*LOG_PARTITION_KEY, "log_offset")

COUNT_COLUMN_NAMES = ("purchase_count", "add_to_cart_count", "page_view_count")
COUNT_COLUMN_TYPES = dict.fromkeys(COUNT_COLUMN_NAMES, BIGINT)

# The text fields of a hit, in the order they appear in a log line after the timestamp.
HIT_FIELDS = ("referrer", "action", "prev_page", "visitor", "page", "product")

HIT_SCHEMA = build_schema(
    hit_id=BIGINT, ts_ms=BIGINT, **dict.fromkeys(HIT_FIELDS, TEXT)
)
MESSAGE_SCHEMA = build_schema(
    topic=TEXT, log_partition=BIGINT, log_offset=BIGINT, arrived_at=TIMESTAMP, line=TEXT
)
ACTIVITY_SCHEMA = build_schema(
    timestamp_hour=BIGINT,
    referrer=TEXT,
    action=TEXT,
    prev_page=TEXT,
    page=TEXT,
    visitor=TEXT,
    product=TEXT,
    topic=TEXT,
    log_partition=BIGINT,
    from_offset=TEXT,
    until_offset=TEXT,
)
LOG_FILE_SCHEMA = build_schema(file_name=TEXT, modified_at=TIMESTAMP, body=TEXT)
MASTER_LINE_SCHEMA = build_schema(line_no=BIGINT, line=TEXT)
HOURLY_COUNTS_SCHEMA = build_schema(
    product=TEXT, timestamp_hour=BIGINT, **COUNT_COLUMN_TYPES
)
HOURLY_VISITORS_SCHEMA = build_schema(
    product=TEXT, timestamp_hour=BIGINT, unique_visitors=BIGINT
)
SNAPSHOT_SCHEMA = build_schema(
    batch_time=TIMESTAMP, product=TEXT, timestamp_hour=BIGINT, **COUNT_COLUMN_TYPES
)
ERASURE_REQUEST_SCHEMA = build_schema(
    request_id=BIGINT, visitor=TEXT, requested_at=TIMESTAMP
)
