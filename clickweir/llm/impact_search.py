"""Exact top-k search by integer inner product over an impact-ordered index with bounded-size shards."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.batches import Batches, expand_ranges, map_batches, chunk_slices
from clickweir.llm.corpus import LARGE_ROW_WRITE_OPTIONS, read_corpus_table, store
from clickweir.llm.impact_index import ImpactShard
from clickweir.operators.ordering import top_per_group
from clickweir.runtime import shuffle_width

QUANTISATION_SCALE = 64
NUM_NEIGHBOURS = 20
SHARD_ROWS = 10_000
QUERY_BLOCK_ROWS = 512

_MAX_SQUARED_NORM = 2.0**60
_BLOCK_COMPONENTS = 2**20
_BLOCKS_PER_TILE = 64
_QUERY_BLOCK_COLUMNS = ("query_ids", "queries")
_HIT_SCHEMA = "block bigint, query bigint, query_id bigint, vec_id bigint, score bigint"


def quantise(embeddings_df: DataFrame, scale: int = QUANTISATION_SCALE) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to an integer `vector` using floor(scale * x).

    Rows are dropped if the id or embedding is null, any component is null or non-finite, or the squared
    norm is at least 2^60, which risks overflowing 64-bit scores. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    in_range = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    valid_df = embeddings_df.filter(F.col("vec_id").isNotNull() & in_range)
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors_df: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Build and materialize an index of quantised vectors with one `ImpactShard` per row, without a shuffle."""
    return _pack_vector_blocks(
        vectors_df, shard_rows, ImpactShard.build, ImpactShard._fields
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top k vectors by `score` for each quantised query, excluding its own id. `rank` starts at 1.

    Ties go to the smaller `vec_id`, and missing components are treated as 0. Duplicate rows count as separate
    candidates and queries. Each query block is searched against each shard once, yielding up to k rows per query.
    A query with fewer than k candidates returns all of them, so an empty index returns no rows.
    """

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(len(batch)):
                *shard_arrays, query_ids, query_components = (
                    np.frombuffer(batch[name][row_idx].as_py(), np.int64)
                    for name in (*ImpactShard._fields, *_QUERY_BLOCK_COLUMNS)
                )
                yield _search_shard(
                    ImpactShard(*shard_arrays),
                    batch["block"][row_idx].as_py(),
                    query_ids,
                    query_components,
                    k,
                )

    # Queries are often a small subset of a table. Rebalance to coalesce them into full blocks.
    blocks_df = _pack_vector_blocks(
        queries_df.hint("rebalance", "vec_id"),
        block_rows,
        lambda *arrays: arrays,
        _QUERY_BLOCK_COLUMNS,
    )
    hits_df = map_batches(
        _cross_join_tiles(index_df, blocks_df), search_tiles, _HIT_SCHEMA
    )
    top_k_df = top_per_group(
        hits_df, ["query_id", "block", "query"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _pack_vector_blocks(
    vectors_df: DataFrame,
    max_rows: int,
    build_arrays: Callable[[np.ndarray, np.ndarray], Sequence],
    column_names: Sequence[str],
) -> DataFrame:
    """Pack vectors into rows holding a `block` id and the serialized 64-bit arrays from `build_arrays(ids, matrix)`."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            rows_per_block = max(
                1, min(max_rows, _BLOCK_COMPONENTS // lengths.max(initial=1))
            )
            for chunk in chunk_slices(np.ones(len(batch)), rows_per_block):
                chunk_lengths = lengths[chunk]
                matrix = np.zeros(
                    (len(chunk_lengths), chunk_lengths.max(initial=1)), np.int64
                )
                matrix[
                    np.repeat(np.arange(len(chunk_lengths)), chunk_lengths),
                    expand_ranges(0, chunk_lengths),
                ] = batch["vector"][chunk].flatten()
                arrays = build_arrays(batch["vec_id"][chunk].to_numpy(), matrix)
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], names=list(column_names)
                )

    blocks_df = map_batches(
        vectors_df.select("vec_id", "vector"),
        pack_batches,
        ", ".join(f"{name} binary" for name in column_names),
    )
    return store(
        blocks_df.withColumn("block", F.monotonically_increasing_id()),
        "vector-blocks",
        LARGE_ROW_WRITE_OPTIONS,
    )


def _cross_join_tiles(index_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Cross join index shards with query blocks. Either side can be arbitrarily large, so neither is broadcast.

    Each tile is one task, which holds a bounded number of blocks in memory and streams a subset of the shards.
    """
    num_partitions = shuffle_width(index_df.sparkSession)
    num_cols = max(1, min(index_df.count(), num_partitions))
    num_rows = max(1, math.ceil(blocks_df.count() / _BLOCKS_PER_TILE))
    # A block id holds the partition id in its high bits and the row index within that partition in its low bits.
    round_robin_key = "(shiftright(block, 33) + (block & 8589934591))"
    shard_tiles = f"sequence({round_robin_key} % {num_cols}, {num_rows * num_cols - 1}, {num_cols})"
    query_tiles = f"sequence({round_robin_key} % {num_rows} * {num_cols}, ({round_robin_key} % {num_rows} + 1) * {num_cols} - 1)"

    def replicate_to_tiles(df: DataFrame, tiles_expr: str) -> DataFrame:
        replicated_df = df.selectExpr(
            "*", f"explode(CAST({tiles_expr} AS ARRAY<INT>)) AS tile"
        )
        return replicated_df.repartitionById(num_rows * num_cols, "tile")

    return (
        replicate_to_tiles(index_df, shard_tiles)
        .drop("block")
        .join(replicate_to_tiles(blocks_df, query_tiles).hint("shuffle_hash"), "tile")
    )


def _search_shard(
    shard: ImpactShard,
    block_id: int,
    query_ids: np.ndarray,
    query_components: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    query_idx, vec_ids, scores = shard.search(
        query_ids, query_components.reshape(len(query_ids), -1), k
    )
    return pa.record_batch(
        {
            "block": np.full(len(query_idx), block_id),
            "query": query_idx,
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids,
            "score": scores,
        }
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches across all embeddings for each embedding whose id is a multiple of 20."""
    vectors_df = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return search(build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS number, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.number, query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
