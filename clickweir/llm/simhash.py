"""Near-duplicate detection using 64-bit SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickweir.llm.batches import Batches, map_batches
from clickweir.llm.corpus import (
    ROW_KEY_TYPE,
    hint_shuffle_hash,
    read_documents,
    row_key,
    store,
    text_or_empty,
    unique_column_name,
)
from clickweir.llm.hamming_join import find_spanning_edges
from clickweir.operators.graphs import connected_components
from clickweir.operators.joins import skew_join
from clickweir.runtime import release_materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASHES_PER_STEP = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is lowercased
    (A-Z only) and split on ASCII whitespace. A text shorter than `shingle_words` is treated as a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return map_batches(
        texts, fingerprint_batches, f"key {ROW_KEY_TYPE}, fingerprint bigint"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader`, the minimum key in its cluster (null ids sort last)."""
    fingerprints = store(_compute_fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = store(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = skew_join(fingerprints, components, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = store(members, "members")
    release_materialized(fingerprints, distinct_fingerprints)
    leader = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    return skew_join(
        members,
        store(members.groupBy("root").agg(leader.alias("leader")), "classes"),
        ["root"],
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; the search is exact.
    Fingerprints are deduplicated first, so exact duplicates add no comparisons. Every shingle contributes
    to the fingerprint regardless of text length, and tied bits are 0. Null and blank texts have fingerprint 0.

    All rows are returned, including those with null or duplicate ids. A cluster with only null ids has a
    null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance)
    return clusters.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `cluster_near_duplicates`.

    The row with the minimum id is kept. Ties are broken by text hash, then arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    leaders = _cluster_documents(docs, shingle_words, max_distance).filter(
        "key = leader"
    )
    leaders = store(leaders.groupBy(F.col("key").alias(key_col)).count(), "leaders")

    def filter_docs_by_keys(keys: DataFrame) -> DataFrame:
        return docs.withColumn(key_col, row_key()).join(
            hint_shuffle_hash(keys.select(key_col)), key_col, "left_semi"
        )

    deduplicated = filter_docs_by_keys(leaders.filter("count = 1"))
    duplicate_keys = leaders.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_docs_by_keys(duplicate_keys).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
