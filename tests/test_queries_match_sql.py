"""Test that each query with reference SQL matches it and avoids physical operators that don't scale."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from clickweir import catalog
from clickweir.runtime import run_in_parallel
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if catalog.get_reference_sql(query)
]
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|MapInArrow|collect_list|collect_set"
)


@pytest.fixture(autouse=True)
def check_written_plans(monkeypatch):
    """Check the plan of each Parquet write, since many queries materialize their results and return only a scan."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(self, *args, **kwargs):
        assert not UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(self._df))
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


def assert_query_matches_its_sql(spark, query, data_dir):
    result_df = query(spark.newSession(), data_dir)
    assert not UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(result_df))
    assert_matches_sql(result_df, catalog.get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tiny_dir, awkward_dir, empty_dir, name):
    check_query = partial(assert_query_matches_its_sql, spark, QUERIES[name])
    run_in_parallel(
        spark,
        *(
            partial(check_query, data_dir)
            for data_dir in (tiny_dir, awkward_dir, empty_dir)
        )
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected = [("all", None, None, 0)] if name == "visitor_sketch_rollup" else []
    assert collect_sorted_rows(QUERIES[name](spark, empty_dir)) == expected
