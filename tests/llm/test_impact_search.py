import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from clickweir.llm.impact_index import ImpactShard
from clickweir.llm.impact_search import (
    NEAREST_EMBEDDINGS_SQL,
    build_index,
    nearest_embeddings,
    quantise,
    search,
)
from clickweir.runtime import create_literal_df
from clickweir.schemas import BIGINT, build_schema
from clickweir.sources.datasets import table_path
from tests.llm.support import CONFLICTING_COLUMNS, assert_matches_reference_sql
from tests.support import get_physical_plan, collect_sorted_rows, write_parquet

EMBEDDING = build_schema(vec_id=BIGINT, embedding=ArrayType(FloatType()))
EDGE_CASE_VECTORS = [
    *[(0, [0.5, -0.001])] * 2,
    *[(1, [0.5, 0.25])] * 2,
    (2, [0.5, 0.25, 9.0]),
    (3, [-1000.0]),
    (20, []),
    (40, None),
    (60, [1.0, None]),
    (80, [1.0, float("nan")]),
    (4, [float("-inf"), 1.0]),
    (None, [1.0, 1.0]),
    (-20, [0.0, 0.0]),
]


def brute_force_top_k(ids, vectors, query_ids, queries, k):
    for query_id, scores in zip(
        query_ids.tolist(), (queries @ vectors.T).tolist(), strict=True
    ):
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids.tolist(), scores, strict=True)
            if vec_id != query_id
        )
        yield from (
            (query_id, vec_id, -neg_score) for neg_score, vec_id in candidates[:k]
        )


def test_saved_embeddings_match_reference_sql(spark, small_dir):
    assert_matches_reference_sql(
        nearest_embeddings(spark, small_dir),
        NEAREST_EMBEDDINGS_SQL,
        "embeddings",
        small_dir,
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:1], []],
    ids=["odd", "alone", "empty"],
)
def test_edge_case_embeddings_match_reference_sql(spark, tmp_path, rows):
    write_parquet(table_path(tmp_path, "embeddings"), rows, EMBEDDING)
    assert_matches_reference_sql(
        nearest_embeddings(spark, str(tmp_path)),
        NEAREST_EMBEDDINGS_SQL,
        "embeddings",
        tmp_path,
    )


def test_quantise_drops_vectors_whose_scores_could_overflow(spark):
    embeddings = create_literal_df(spark, [(1, [1e30]), (2, [-1e7])], EMBEDDING)
    assert collect_sorted_rows(quantise(embeddings)) == [(2, [-640_000_000])]


@pytest.mark.parametrize("largest", [1, 30, 10**8])
def test_shard_search_is_exact_with_ties_and_quantised_impacts(largest):
    rng = np.random.default_rng(largest)
    ids = rng.permutation(2000)
    vectors = rng.integers(-largest, largest + 1, (2000, 6))
    query_indices, neighbor_ids, scores = ImpactShard.build(ids, vectors).search(
        ids[:40], vectors[:40], 5
    )
    expected = brute_force_top_k(ids, vectors, ids[:40], vectors[:40], 5)
    assert list(zip(ids[query_indices], neighbor_ids, scores, strict=True)) == list(
        expected
    )


def test_search_terminates_early_before_low_impact_postings():
    vectors = np.random.default_rng(0).integers(-1, 2, (5000, 4))
    vectors[:10, 0] = 60
    shard = ImpactShard.build(np.arange(5000), vectors)
    query = np.array([[5, 0, 0, 0]])
    # Postings after the first segment are set out of bounds, so reading any of them would fail.
    corrupted_shard = shard._replace(
        postings=np.where(np.arange(len(shard.postings)) < 10, shard.postings, 10**6)
    )
    assert corrupted_shard.search(np.array([0]), query, 3)[1].tolist() == [1, 2, 3]


def test_search_across_shards_and_query_blocks_avoids_cross_join(spark):
    ids = np.arange(600)
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 3))
    embeddings = create_literal_df(
        spark, zip(ids.tolist(), vectors.tolist(), strict=True), EMBEDDING
    )
    quantised = quantise(
        embeddings.selectExpr(
            "*", *(f"0 AS {name}" for name in [*CONFLICTING_COLUMNS, "vector"])
        ),
        scale=1,
    )
    result = search(
        build_index(quantised, shard_rows=50),
        quantised.filter("vec_id < 100"),
        k=4,
        block_rows=30,
    )
    assert [
        (query_id, *rest) for query_id, _, *rest in collect_sorted_rows(result)
    ] == list(brute_force_top_k(ids, vectors, ids[:100], vectors[:100], 4))
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
