"""Quarantine messages that fail parsing and recover valid hits from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.numbers import to_int64
from clickweir.functions.sql import VALID_MESSAGES_SQL, int64_sql, parsed_lines_sql
from clickweir.functions.weblog import (
    LINE_END,
    PAGE_PREFIX,
    VISITOR_PREFIX,
    parse_lines,
    rejected_lines,
)
from clickweir.operators.joins import lookup_join
from clickweir.schemas import (
    BIGINT,
    HIT_FIELDS,
    INT,
    LOG_POSITION_KEY,
    TEXT,
    build_schema,
)
from clickweir.sources.datasets import read_table
from clickweir.sources.masters import listed
from clickweir.storage.keyed import KeyedTable, TableSpec

QUARANTINE = TableSpec(
    "quarantine",
    build_schema(
        topic=TEXT,
        log_partition=BIGINT,
        log_offset=BIGINT,
        line=TEXT,
        field_count=INT,
        reason=TEXT,
        deliveries=BIGINT,
    ),
    LOG_POSITION_KEY,
)


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that fail parsing, with their rejection reason and delivery count."""
    rejected = rejected_lines(messages)
    return rejected.groupBy(*rejected.columns).agg(F.count("*").alias("deliveries"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rejected messages into a quarantine table, unchanged, so they can be replayed."""
    quarantine = KeyedTable.scratch(spark, QUARANTINE)
    quarantine.upsert(
        find_rejected_messages(read_table(spark, data_dir, "weblog_messages")),
        unique=True,
    )
    return quarantine.read()


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, log_partition, log_offset, line, len(f)::INT AS field_count,
       CASE WHEN line IS NULL THEN 'null_line' WHEN len(f) < 7 THEN 'too_few_fields'
            WHEN len(f) > 7 THEN 'too_many_fields' WHEN {int64_sql("f[1]")} IS NULL THEN 'bad_timestamp' END AS reason,
       count(*) AS deliveries
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM weblog_messages)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def repair_rejected_messages(
    rejected: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Recover hits from `find_rejected_messages` output, with their log position and zero-based line index `part`.

    Three defects are repaired: multiple lines in one message, extra fields after the seventh, and spaces
    or a fractional part in the timestamp. A timestamp that still cannot be parsed falls back to the
    message's arrival time, and the hit is flagged `time_estimated`.

    An extra tab or a missing line feed looks like these defects, but shifts or corrupts fields. A hit is
    therefore recovered only if its visitor and page have the expected prefixes and its product is in the
    master data. The rest stay in quarantine.
    """
    exploded_line = F.posexplode(F.split("line", LINE_END)).alias("part", "line")
    lines = rejected.select(*LOG_POSITION_KEY, "arrived_at", exploded_line)
    fields = F.split("line", "\t")
    parsed_ms = to_int64(
        F.regexp_extract(F.get(fields, 0), r"\A *([+-]?[0-9]+)(\.[0-9]*)? *\z", 1)
    )
    timestamp = F.coalesce(parsed_ms, F.unix_millis("arrived_at")).cast("string")
    repaired = lines.withColumns(
        {
            "line": F.concat_ws("\t", timestamp, F.slice(fields, 2, len(HIT_FIELDS))),
            "time_estimated": parsed_ms.isNull(),
        }
    )
    is_aligned = F.col("visitor").startswith(VISITOR_PREFIX) & F.col("page").startswith(
        PAGE_PREFIX
    )
    valid_hits = lookup_join(
        parse_lines(repaired).filter(is_aligned),
        listed(product_lines, "product"),
        ["product"],
    )
    return valid_hits.select(
        *LOG_POSITION_KEY,
        "part",
        "ts_ms",
        "timestamp_hour",
        *HIT_FIELDS,
        "time_estimated",
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages where possible and return the recovered hits."""
    rejected = find_rejected_messages(read_table(spark, data_dir, "weblog_messages"))
    return repair_rejected_messages(
        rejected, read_table(spark, data_dir, "product_lines")
    )


_MENDED_SQL = rf"""(
    SELECT topic, log_partition, log_offset, (number - 1)::INT AS part, stated IS NULL AS time_estimated,
           coalesce(stated, epoch_us(arrived_at) // 1000) || chr(9) || array_to_string(f[2:7], chr(9)) AS line
    FROM (SELECT *, string_split(piece, chr(9)) AS f,
                 try_cast(regexp_extract(f[1], '\A *([+-]?[0-9]+)(\.[0-9]*)? *\z', 1) AS BIGINT) AS stated
          FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS number
                FROM (SELECT DISTINCT *, regexp_split_to_array(line, '\r\n|\r|\n') AS pieces
                      FROM weblog_messages
                      ANTI JOIN {VALID_MESSAGES_SQL} USING (topic, log_partition, log_offset)))))"""

QUARANTINE_SALVAGE_SQL = f"""
SELECT * FROM {parsed_lines_sql(_MENDED_SQL)}
WHERE visitor LIKE 'Visitor-%' AND page LIKE 'Page-%' AND product IN (SELECT line FROM product_lines WHERE line <> '')
"""
