"""Rebuild the serving tables from saved views."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.runtime import run_in_parallel, create_literal_df, scratch_dir
from clickweir.sources.datasets import read_table
from clickweir.storage.keyed import Table
from clickweir.storage.serving import VIEWS, WORDS, ServingSchema

# Fixed rows that a rebuild writes and reads back, to verify the schema even if all views are empty.
SMOKE_TEST_WORDS = (("bar", 20), ("foo", 10))


def rebuild_serving_schema(
    schema: ServingSchema, saved_views: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop and recreate the schema, load saved views by table name, and summarize the loaded tables."""
    tables = schema.recreate().tables()
    rows_by_table = {
        **saved_views,
        WORDS.name: create_literal_df(schema.spark, SMOKE_TEST_WORDS, WORDS.schema),
    }
    run_in_parallel(
        schema.spark,
        *(
            partial(_load_in_key_order, rows, tables[name])
            for name, rows in rows_by_table.items()
        ),
    )
    return reduce(DataFrame.unionByName, map(table_summary, tables.values()))


def _load_in_key_order(rows: DataFrame, table: Table) -> None:
    """Upsert rows range-partitioned by key, so each product's rows are clustered and lookups can skip other files."""
    table.upsert(rows.repartitionByRange(*table.spec.clustering()))


def table_summary(table: Table) -> DataFrame:
    """Return one row of control totals for a table with numeric value columns."""
    spec = table.spec
    return table.read().agg(
        F.lit(spec.name).alias("table_name"),
        F.lit(",".join(spec.key)).alias("key_columns"),
        F.count("*").alias("row_count"),
        reduce(add, (F.zeroifnull(F.sum(name)) for name in spec.values)).alias(
            "value_sum"
        ),
        reduce(add, (F.count_if(F.col(name).isNull()) for name in spec.values)).alias(
            "null_cells"
        ),
    )


def serving_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving schema from the saved views, and return each table's key and control totals."""
    saved_views = {spec.name: read_table(spark, data_dir, spec.name) for spec in VIEWS}
    return rebuild_serving_schema(
        ServingSchema(spark, scratch_dir(spark, "serving")), saved_views
    )


SERVING_TABLES_REBUILD_SQL = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{spec.name}' AS table_name, 'product,timestamp_hour' AS key_columns, count(*) AS row_count,
                       coalesce(sum(list_sum(cells)), 0)::BIGINT AS value_sum,
                       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
                FROM (SELECT [{", ".join(spec.values)}] AS cells FROM {spec.name})"""
            for spec in VIEWS
        ),
        "SELECT 'words', 'word', 2, 30, 0",
    ]
)
