"""Ingestion checks: reconcile the archive with the source log, and audit log file integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import all_non_empty, sum_columns
from clickweir.functions.numbers import non_negative_difference
from clickweir.functions.sql import parsed_lines_sql
from clickweir.functions.weblog import LINE_END, parse_lines, with_rejection_reason
from clickweir.operators.joins import skew_join
from clickweir.plans.archive_batches import RANGED_ACTIVITY_SQL, with_offset_range
from clickweir.runtime import materialize
from clickweir.schemas import HIT_FIELDS, LOG_PARTITION_KEY, LOG_POSITION_KEY
from clickweir.sources.datasets import read_table
from clickweir.sources.offsets import materialize_partition_rows
from clickweir.storage.partitioned import ARCHIVE_PARTITION_COLUMNS


def reconcile_with_log(archived: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile archived hits with the consumed messages that the log still retains.

    For each log partition, the comparison runs from the first fully retained batch to the archive's end
    offset. Per archive partition, `missing_rows` counts hits found only in the log and `surplus_rows`
    those found only in the archive. Redelivered messages are deduplicated.
    """
    log_start_offsets = materialize_partition_rows(
        messages.groupBy(*LOG_PARTITION_KEY).agg(F.min("log_offset").alias("log_start"))
    )
    retained = with_offset_range(archived).join(
        F.broadcast(log_start_offsets), list(LOG_PARTITION_KEY)
    )
    retained = retained.filter(
        (F.col("first") >= F.col("log_start")) & F.col("until").isNotNull()
    )
    offset_ranges = retained.groupBy(*LOG_PARTITION_KEY).agg(
        F.min("first").alias("first"), F.max("until").alias("until")
    )
    consumed = messages.join(
        F.broadcast(materialize_partition_rows(offset_ranges)), list(LOG_PARTITION_KEY)
    )
    consumed = consumed.filter(
        (F.col("log_offset") >= F.col("first")) & (F.col("log_offset") < F.col("until"))
    )

    comparison_cols = [*ARCHIVE_PARTITION_COLUMNS, *HIT_FIELDS]
    logged_count = F.col("logged_rows")
    archived_count = F.col("archived_rows")
    return (
        parse_lines(consumed.select(*LOG_POSITION_KEY, "line").distinct())
        .select(*comparison_cols, F.lit(True).alias("logged"))
        .union(retained.select(*comparison_cols, F.lit(False)))
        .groupBy(*comparison_cols)
        .agg(
            F.count_if("logged").alias("logged_rows"),
            F.count_if(~F.col("logged")).alias("archived_rows"),
        )
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(
            *sum_columns("logged_rows", "archived_rows"),
            F.sum(non_negative_difference(logged_count, archived_count)).alias(
                "missing_rows"
            ),
            F.sum(non_negative_difference(archived_count, logged_count)).alias(
                "surplus_rows"
            ),
        )
    )


def archive_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits that are missing or duplicated in the archive while they can still be replayed from the log."""
    archived = read_table(spark, data_dir, "stored_activity")
    return reconcile_with_log(archived, read_table(spark, data_dir, "weblog_messages"))


_CONTENT_SQL = "topic, log_partition, timestamp_hour, referrer, action, prev_page, visitor, page, product"

ARCHIVE_LOG_RECONCILIATION_SQL = f"""
WITH retained AS (
    SELECT * FROM {RANGED_ACTIVITY_SQL} a WHERE high IS NOT NULL AND low >= (
        SELECT min(log_offset) FROM weblog_messages m WHERE m.topic = a.topic AND m.log_partition = a.log_partition)),
archived AS (SELECT {_CONTENT_SQL} FROM retained),
logged AS (
    SELECT {_CONTENT_SQL} FROM {parsed_lines_sql("(SELECT DISTINCT * FROM weblog_messages)")}
    JOIN (SELECT topic, log_partition, min(low) AS low, max(high) AS high FROM retained GROUP BY ALL)
    USING (topic, log_partition) WHERE log_offset >= low AND log_offset < high)
SELECT topic, log_partition, timestamp_hour, count(*) FILTER (kind = 1) AS logged_rows,
       count(*) FILTER (kind = 2) AS archived_rows, count(*) FILTER (kind = 3) AS missing_rows,
       count(*) FILTER (kind = 4) AS surplus_rows
FROM (SELECT *, 1 AS kind FROM logged
      UNION ALL SELECT *, 2 FROM archived
      UNION ALL SELECT *, 3 FROM (FROM logged EXCEPT ALL FROM archived)
      UNION ALL SELECT *, 4 FROM (FROM archived EXCEPT ALL FROM logged))
GROUP BY ALL
"""


def audit_log_files(files: DataFrame) -> DataFrame:
    """Report each file's non-empty and valid line counts, whether it ends mid-line, and which file it duplicates.

    Among files with identical content, the one with the earliest `modified_at` is the original.
    Digests are shuffled instead of file contents.
    """
    body = F.col("body")
    lines = files.select(
        "file_name", F.explode(F.split(body, LINE_END)).alias("line")
    ).filter(all_non_empty("line"))
    line_counts = (
        with_rejection_reason(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        )
    )
    is_truncated = all_non_empty("body") & ~body.endswith("\n") & ~body.endswith("\r")
    digest = F.when(all_non_empty("body"), F.sha2(body, 256))
    digests = files.select(
        "file_name",
        "modified_at",
        is_truncated.alias("cut_off"),
        digest.alias("digest"),
    )
    digests = materialize(digests, "file-digests")
    original_file = F.min_by("file_name", F.struct("modified_at", "file_name")).alias(
        "original"
    )
    return (
        skew_join(
            digests, digests.groupBy("digest").agg(original_file), ["digest"], "left"
        )
        .join(line_counts, "file_name", "left")
        .fillna(0, ["lines", "valid_lines"])
        .select(
            "file_name",
            "lines",
            "valid_lines",
            "cut_off",
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty, malformed, truncated or duplicate log files before their hits are counted."""
    return audit_log_files(read_table(spark, data_dir, "weblog_files"))


LOG_FILE_AUDIT_SQL = rf"""
WITH pieces AS (SELECT file_name, unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM weblog_files)
SELECT file_name, coalesce(filled, 0) AS lines, coalesce(valid, 0) AS valid_lines,
       regexp_matches(body, '[^\r\n]\z') AS cut_off,
       CASE WHEN body <> ''
            THEN nullif(first(file_name) OVER (PARTITION BY body ORDER BY modified_at, file_name), file_name)
       END AS copy_of
FROM weblog_files
LEFT JOIN (SELECT file_name, count(*) AS filled FROM pieces WHERE line <> '' GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS valid FROM {parsed_lines_sql("pieces")} GROUP BY ALL) USING (file_name)
"""
