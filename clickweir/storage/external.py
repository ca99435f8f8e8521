"""Keyed tables in an external store that upserts by primary key, accessed through its Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from clickweir.schemas import conform_to_schema
from clickweir.storage.keyed import TableSpec

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class ConnectorTable:
    """An existing table whose connector upserts in append mode. The session requires the connector package.

    Writes are not atomic. Rows store totals rather than increments, so a failed write is safe to retry.
    """

    spark: SparkSession
    spec: TableSpec
    connector: str
    options: Mapping[str, str]

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.format(self.connector).options(**self.options).load(),
            self.spec.schema,
        )

    def upsert(self, df: DataFrame, *, unique: bool = False) -> None:
        # Sort so that each product's rows are contiguous and the connector can send them in one batch.
        sorted_df = self.spec.checked(df, unique).sortWithinPartitions(
            *self.spec.clustering()
        )
        sorted_df.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()


def cassandra_table(spark: SparkSession, url: str, spec: TableSpec) -> ConnectorTable:
    """Open a table in the keyspace at `cassandra://HOST[:PORT][,...]/KEYSPACE[?OPTION=VALUE&...]`."""
    url_parts = urlsplit(url)
    options = {
        "spark.cassandra.connection.host": url_parts.netloc,
        "keyspace": url_parts.path.strip("/"),
        "table": spec.name,
    }
    return ConnectorTable(
        spark, spec, CASSANDRA_FORMAT, {**options, **dict(parse_qsl(url_parts.query))}
    )


def cassandra_ddl(spec: TableSpec) -> str:
    """Return the CQL to create a table in the current keyspace, with each product's rows clustered newest first."""
    cql_types = {
        field.name: field.dataType.simpleString().replace("string", "text")
        for field in spec.schema
    }
    columns = ", ".join(f"{name} {cql_type}" for name, cql_type in cql_types.items())
    order = ", ".join(f"{name} DESC" for name in spec.key[1:])
    clustering = f" WITH CLUSTERING ORDER BY ({order})" if order else ""
    return f"CREATE TABLE IF NOT EXISTS {spec.name} ({columns}, PRIMARY KEY ({', '.join(spec.key)})){clustering};"
