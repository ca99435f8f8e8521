import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickweir.runtime import run_in_parallel, create_literal_df
from clickweir.schemas import (
    BIGINT,
    HOURLY_VISITORS_SCHEMA,
    SNAPSHOT_SCHEMA,
    TEXT,
    build_schema,
)
from clickweir.serving.loading import rebuild_serving_schema
from clickweir.serving.snapshots import VERSIONED_TOTALS, apply_snapshots
from clickweir.storage.external import ConnectorTable, cassandra_ddl, cassandra_table
from clickweir.storage.keyed import COMPACTION_INTERVAL, KeyedTable, TableSpec
from clickweir.storage.paths import Location
from clickweir.storage.serving import BATCH_VISITORS, WORDS, ServingSchema
from tests.support import (
    InjectedFailure,
    at,
    inject_rename_failure,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
)

SPEC = TableSpec(
    "stock", build_schema(product=TEXT, hour=BIGINT, units=BIGINT), ("product", "hour")
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SPEC)


def stock(table, *rows):
    return create_literal_df(table.spark, rows, SPEC.schema)


def test_new_table_is_empty(table):
    assert table.read().dtypes == [
        ("product", "string"),
        ("hour", "bigint"),
        ("units", "bigint"),
    ]
    assert collect_sorted_rows(table.read()) == []


def test_last_write_wins_including_null_values(table):
    table.upsert(stock(table, ("tea", 1, 5), ("tea", 2, 5), ("", 1, 5)))
    table.upsert(stock(table, ("tea", 1, 3), ("tea", 2, None), ("tea", 2, None)))
    assert collect_sorted_rows(table.read()) == [
        ("", 1, 5),
        ("tea", 1, 3),
        ("tea", 2, None),
    ]


def test_deletes_persist_across_compaction_until_key_is_reinserted(spark, table):
    table.upsert(
        spark.range(50_000).selectExpr("'tea' AS product", "id AS hour", "id AS units"),
        unique=True,
    )
    table.upsert(stock(table, ("tea", 2, 7)))
    table.compact()
    table.delete(
        stock(
            table,
            ("tea", 0, 9),
            ("tea", 1, 9),
            ("tea", 1, 9),
            ("unknown", 0, 9),
            (None, 2, 9),
        )
    )
    assert collect_sorted_rows(table.read().filter("hour < 3")) == [("tea", 2, 7)]
    for _ in range(COMPACTION_INTERVAL - 1):
        table.upsert(stock(table, ("tea", 1, None)))
    for compact in (table.merge_small_writes, table.compact):
        superseded_before = len(table.superseded())
        compact()
        assert len(table.superseded()) > superseded_before
        assert collect_sorted_rows(table.read().filter("hour < 3")) == [
            ("tea", 1, None),
            ("tea", 2, 7),
        ]


def test_write_conflict_retries_with_next_commit_number(
    spark, table, tmp_path, monkeypatch
):
    original_rename = Location.rename

    def simulate_conflict_once(self, target):
        monkeypatch.setattr(Location, "rename", original_rename)
        KeyedTable(spark, str(tmp_path), SPEC).upsert(
            stock(table, ("tea", 1, 1), ("jam", 1, 1))
        )
        original_rename(self, target / self.name)

    monkeypatch.setattr(Location, "rename", simulate_conflict_once)
    table.upsert(stock(table, ("tea", 1, 2)))
    assert collect_sorted_rows(table.read()) == [("jam", 1, 1), ("tea", 1, 2)]


def test_null_key_fails_entire_write(table):
    table.upsert(stock(table, ("tea", 1, 5)))
    with pytest.raises(Exception, match="null product in the key of stock"):
        table.upsert(stock(table, ("tea", 1, 6), (None, 1, 6)))
    assert collect_sorted_rows(table.read()) == [("tea", 1, 5)]


def test_uncommitted_write_is_not_visible(table, monkeypatch):
    inject_rename_failure(monkeypatch, 1)
    with pytest.raises(InjectedFailure):
        table.upsert(stock(table, ("tea", 1, 5)))
    assert collect_sorted_rows(table.read()) == []


def test_read_snapshot_is_isolated_from_later_writes(table):
    table.upsert(stock(table, ("tea", 1, 5)))
    snapshot_df = table.read()
    table.replace_all(stock(table, ("jam", 1, 1)))
    assert collect_sorted_rows(snapshot_df) == [("tea", 1, 5)]
    assert collect_sorted_rows(table.read()) == [("jam", 1, 1)]


def test_compaction_preserves_rows(table):
    rng, expected = random.Random(1), {}
    for i in range(COMPACTION_INTERVAL + 2):
        updates = {(rng.choice("abc"), rng.randrange(3)): i for _ in range(2)}
        table.upsert(stock(table, *((*key, units) for key, units in updates.items())))
        expected |= updates
        assert i >= COMPACTION_INTERVAL or not table.superseded()
        table.merge_small_writes()
    expected_rows = sorted((*key, units) for key, units in expected.items())
    assert len(table.superseded()) == COMPACTION_INTERVAL
    assert collect_sorted_rows(table.read()) == expected_rows
    assert "EqualTo(product,a)" in get_physical_plan(
        table.read().filter("product = 'a'")
    )
    table.compact()
    assert collect_sorted_rows(table.read()) == expected_rows
    assert "Exchange" not in get_physical_plan(table.read())


def test_read_broadcasts_small_upserts_to_avoid_shuffling_large_table(spark, table):
    table.upsert(
        spark.range(50_000).selectExpr("'tea' AS product", "id AS hour", "id AS units"),
        unique=True,
    )
    table.upsert(stock(table, ("tea", 1, 7), ("tea", 2, 7)))
    table.upsert(stock(table, ("tea", 2, None), ("jam", 0, 7)))
    assert collect_sorted_rows(table.read().filter("hour < 3")) == [
        ("jam", 0, 7),
        ("tea", 0, 0),
        ("tea", 1, 7),
        ("tea", 2, None),
    ]
    assert table.read().count() == 50_001
    assert "BroadcastHashJoin" in get_physical_plan(table.read())


def test_writer_removes_only_its_own_superseded_commits(spark, table, tmp_path):
    table.upsert(stock(table, ("tea", 1, 0)))
    second_writer = KeyedTable(spark, str(tmp_path), SPEC, retention=timedelta(0))
    for units in (1, 2, 3):
        second_writer.replace_all(stock(table, ("tea", 1, units)))
    assert [Path(commit_dir).name for commit_dir in table.superseded()] == [
        "commit=000000000001-000000000001"
    ]
    assert collect_sorted_rows(table.read()) == [("tea", 1, 3)]


def test_concurrent_upserts_are_all_committed(spark, table):
    rows = [("tea", hour, hour) for hour in range(COMPACTION_INTERVAL + 3)]
    run_in_parallel(spark, *(partial(table.upsert, stock(table, row)) for row in rows))
    assert collect_sorted_rows(table.read()) == rows


def test_connector_upsert_deduplicates_and_rejects_null_keys(spark, tmp_path):
    # Use Parquet instead of a real connector because tests cannot reach an external store.
    table = ConnectorTable(spark, SPEC, "parquet", {"path": str(tmp_path / "store")})
    table.upsert(
        stock(table, ("tea", 1, 5), ("tea", 1, 5)).withColumn("other", F.lit(1))
    )
    with pytest.raises(Exception, match="null hour in the key of stock"):
        table.upsert(stock(table, ("tea", None, 6)))
    assert collect_sorted_rows(table.read()) == [("tea", 1, 5)]


def test_cassandra_url_parsing_and_descending_clustering_order(spark):
    # The host is a placeholder; no connection is opened.
    table = cassandra_table(
        spark, "cassandra://db.invalid:9042/shop?spark.cassandra.output.ttl=60", SPEC
    )
    assert table.options == {
        "spark.cassandra.connection.host": "db.invalid:9042",
        "keyspace": "shop",
        "table": "stock",
        "spark.cassandra.output.ttl": "60",
    }
    assert cassandra_ddl(SPEC) == (
        "CREATE TABLE IF NOT EXISTS stock (product text, hour bigint, units bigint, PRIMARY KEY (product, hour))"
        " WITH CLUSTERING ORDER BY (hour DESC);"
    )
    assert cassandra_ddl(WORDS).endswith("(word text, count int, PRIMARY KEY (word));")


def test_data_files_are_sorted_by_product_then_descending_hour(table, tmp_path):
    table.upsert(
        stock(table, *((product, hour, 0) for hour in range(20) for product in "ba"))
    )
    for name in list_data_files(tmp_path):
        keys = [
            (row["product"], -row["hour"])
            for row in pq.ParquetFile(tmp_path / name).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_latest_snapshot_is_kept_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_TOTALS)
    newer = (at(8000), "tea", 0, 0, 0, 1)
    older = (at(4000), "tea", 0, 9, 9, 9)
    for snapshots in ([newer, newer], [older], [older, newer]):
        apply_snapshots(
            create_literal_df(spark, snapshots, SNAPSHOT_SCHEMA), table, writes=1
        )
        assert collect_sorted_rows(table.read()) == [("tea", 0, 0, 0, 1, at(8000))]


def test_schema_rebuild_resets_tables_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the schema")
    schema = ServingSchema(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        schema.tables()
    schema.create_if_missing().table(WORDS).upsert(
        create_literal_df(spark, [("old", 1)], WORDS.schema)
    )
    assert collect_sorted_rows(schema.create_if_missing().table(WORDS).read()) == [
        ("old", 1)
    ]
    paths_before = set(tmp_path.rglob("*"))

    saved_tables = {
        BATCH_VISITORS.name: create_literal_df(
            spark, [("tea", 0, 4), ("tea", 1, None)], HOURLY_VISITORS_SCHEMA
        )
    }
    assert collect_sorted_rows(rebuild_serving_schema(schema, saved_tables)) == [
        ("batch_activity_by_product", "product,timestamp_hour", 0, 0, 0),
        ("batch_visitors_by_product", "product,timestamp_hour", 2, 4, 1),
        ("stream_activity_by_product", "product,timestamp_hour", 0, 0, 0),
        ("words", "word", 2, 30, 0),
    ]
    assert paths_before <= set(tmp_path.rglob("*"))
