"""Log partition monitoring to detect new, missing, idle or overloaded partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR_MS
from clickweir.functions.numbers import floor_div
from clickweir.functions.sql import floor_sql
from clickweir.schemas import BIGINT, LOG_PARTITION_KEY, TEXT, build_schema
from clickweir.sources.datasets import read_table
from clickweir.sources.message_log import DEFAULT_TOPIC, MessageLog, open_recorded_log
from clickweir.sources.offsets import materialize_partition_rows
from clickweir.storage.keyed import KeyedTable, Table, TableSpec
from clickweir.streaming.job import StreamJob

SHOP_TOPICS = (DEFAULT_TOPIC, "weblogs-app")

PARTITION_TRAFFIC = TableSpec(
    "partition_traffic",
    build_schema(
        topic=TEXT, log_partition=BIGINT, arrival_hour=BIGINT, messages=BIGINT
    ),
    (*LOG_PARTITION_KEY, "arrival_hour"),
)


def start_partition_monitoring(
    job: StreamJob, log: MessageLog, topics: Sequence[str], traffic: Table
) -> None:
    """Count deliveries in `topics` per partition and arrival hour. New partitions are read from the earliest offset."""
    arrival_hour = (floor_div(F.unix_millis("arrived_at"), HOUR_MS) * HOUR_MS).alias(
        "arrival_hour"
    )
    counts = (
        log.following(topics)
        .stream()
        .groupBy(*LOG_PARTITION_KEY, arrival_hour)
        .agg(F.count("*").alias("messages"))
    )
    job.upsert(PARTITION_TRAFFIC.name, counts, traffic)


def build_partition_report(
    traffic: DataFrame, archived_activity: DataFrame
) -> DataFrame:
    """Return each partition's `messages` and `topic_share` for every hour in which its topic had traffic.

    `status` is `added` if the partition is only in the log, `vanished` if only in the archive, and `known` otherwise.
    """
    partition_sources = traffic.select(*LOG_PARTITION_KEY, F.lit(True).alias("in_log"))
    partition_sources = partition_sources.union(
        archived_activity.select(*LOG_PARTITION_KEY, F.lit(False))
    )
    status = (
        F.when(F.bool_and("in_log"), "added")
        .when(F.bool_or("in_log"), "known")
        .otherwise("vanished")
    )
    partitions = materialize_partition_rows(
        partition_sources.groupBy(*LOG_PARTITION_KEY).agg(status.alias("status"))
    )
    return (
        traffic.groupBy("topic", "arrival_hour")
        .agg(F.sum("messages").alias("topic_messages"))
        .join(F.broadcast(partitions), "topic")
        .join(traffic, list(PARTITION_TRAFFIC.key), "left")
        .fillna(0, ["messages"])
        .selectExpr(
            *PARTITION_TRAFFIC.schema.names,
            "messages / topic_messages AS topic_share",
            "status",
        )
    )


def stream_partition_watch(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = SHOP_TOPICS
) -> DataFrame:
    """Report each log partition's hourly traffic, its share of the topic, and whether it is new or missing."""
    traffic = KeyedTable.scratch(spark, PARTITION_TRAFFIC)
    with StreamJob.one_off(spark) as job:
        start_partition_monitoring(
            job, open_recorded_log(spark, data_dir), topics, traffic
        )
    return build_partition_report(
        traffic.read(), read_table(spark, data_dir, "stored_activity")
    )


STREAM_PARTITION_WATCH_SQL = f"""
WITH traffic AS (
    SELECT topic, log_partition, {floor_sql("epoch_us(arrived_at)", 3_600_000_000)} // 1000 AS arrival_hour,
           count(*) AS n
    FROM weblog_messages WHERE topic IN ('weblogs-text', 'weblogs-app') GROUP BY ALL),
partitions AS (
    FROM (SELECT DISTINCT topic, log_partition, true AS logged FROM traffic)
    FULL JOIN (SELECT DISTINCT topic, log_partition, true AS archived FROM stored_activity)
    USING (topic, log_partition))
SELECT topic, log_partition, arrival_hour, coalesce(n, 0) AS messages,
       messages / sum(n) OVER (PARTITION BY topic, arrival_hour) AS topic_share,
       CASE WHEN logged AND archived THEN 'known' WHEN logged THEN 'added' ELSE 'vanished' END AS status
FROM partitions JOIN (SELECT DISTINCT topic, arrival_hour FROM traffic) USING (topic)
LEFT JOIN traffic USING (topic, log_partition, arrival_hour)
"""
