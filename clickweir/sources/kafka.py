"""Kafka-backed message log. The Spark session requires the `spark-sql-kafka-0-10` package."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import to_epoch_ms
from clickweir.sources.message_log import Position

# Sentinel in `startingOffsets` for a partition's earliest offset.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by topics on a Kafka cluster.

    Subscribes to topics by name, so a partition added at any time is read from its first message.
    `options` are passed through to the connector, for example `maxOffsetsPerTrigger` or security settings.
    """

    spark: SparkSession
    servers: str
    topics: tuple[str, ...]
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_url(cls, spark: SparkSession, url: str) -> "KafkaLog":
        """Create a log from a URL of the form `kafka://HOST:PORT[,...]/TOPIC[,...][?OPTION=VALUE&...]`."""
        parts = urlsplit(url)
        return cls(
            spark,
            parts.netloc,
            tuple(parts.path.strip("/").split(",")),
            dict(parse_qsl(parts.query)),
        )

    def following(self, topics: Sequence[str]) -> "KafkaLog":
        return replace(self, topics=tuple(topics))

    def partition_counts(self) -> dict[str, int]:
        """Fetch each topic's partition count from the brokers, using the admin client bundled with the connector."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.source_options().items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        admin = jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        try:
            descriptions = admin.describeTopics(list(self.topics)).allTopicNames().get()
            return {
                topic: len(descriptions[topic].partitions()) for topic in self.topics
            }
        finally:
            admin.close()

    def source_options(self, start: Position | None = None) -> dict[str, str]:
        subscription = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
        }
        return {**subscription, **self._start_options(start), **self.options}

    def _start_options(self, start: Position | None) -> dict[str, str]:
        if isinstance(start, int):
            return {
                "startingTimestamp": str(start),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if not start:
            return {"startingOffsets": "earliest"}
        # Spark requires a starting offset for every current partition of the subscribed topics.
        offsets = {
            topic: {
                str(partition): start.get(topic, {}).get(
                    str(partition), _EARLIEST_OFFSET
                )
                for partition in range(count)
            }
            for topic, count in self.partition_counts().items()
        }
        return {"startingOffsets": json.dumps(offsets)}

    def sink_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": topic,
            **self.options,
        }

    def read(self) -> DataFrame:
        return to_messages(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(self, start: Position | None = None) -> DataFrame:
        return to_messages(
            self.spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )

    def position_at(self, as_of: datetime) -> int:
        """Return `as_of` in epoch milliseconds. The brokers resolve timestamps to offsets, so no messages are read."""
        return to_epoch_ms(as_of)

    def publish(self, lines: DataFrame, topic: str, publication_id: str) -> None:
        """Write lines to a topic. Delivery is at-least-once, so a header carries `publication_id` to trace duplicates."""
        header = F.struct(
            F.lit("publication").alias("key"),
            F.lit(publication_id).cast("binary").alias("value"),
        )
        records = lines.select(
            F.col("line").alias("value"), F.array(header).alias("headers")
        )
        records.write.format("kafka").options(**self.sink_options(topic)).save()


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("line"),
    )
