import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from clickweir.llm.hamming_join import find_spanning_edges
from clickweir.llm.simhash import drop_near_duplicates, simhash_components
from clickweir.runtime import create_literal_df
from clickweir.schemas import BIGINT, build_schema
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_same_columns,
    documents,
    sort_rows,
    generate_text,
    saved,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark, corpus_dir):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in saved(corpus_dir, "documents")
    ]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert collect_sorted_rows(simhash_components(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 2048), (1, 2048), (2, 3), (3, 2048), (3, 2), (6, 5)]
)
def test_spanning_edges_preserve_components(spark, distance, tile_rows):
    rng, fingerprints = random.Random(distance), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        # Flipping bits in a narrow range often swaps a segment's bits, leaving its popcount unchanged.
        bits = rng.choice([range(64), range(54, 64)])
        for _ in range(12):
            fingerprints.add(value - (value >> 63 << 64))
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    bits, rng.choice([distance, distance, distance + 1])
                )
            )
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], build_schema(fingerprint=BIGINT)
    )
    edges = collect_sorted_rows(find_spanning_edges(df, distance, tile_rows))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
@pytest.mark.parametrize("free_bits", [0x3333333333333333, 0x30C30C30C30C30C3, 0])
def test_spanning_edges_preserve_components_in_skewed_cell(spark, distance, free_bits):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(600):
        # Each segment outside free_bits has one bit set, so all these fingerprints map to the same cell.
        base_bits = sum(rng.choice([1, 2]) << 2 * segment for segment in range(32))
        value = base_bits & ~free_bits | rng.getrandbits(64) & free_bits
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.choice([distance, distance, distance + 1])
            )
        )
        fingerprints |= {
            unsigned - (unsigned >> 63 << 64) for unsigned in (value, value ^ flip_mask)
        }
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], build_schema(fingerprint=BIGINT)
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(find_spanning_edges(df, distance))
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_near_duplicate_pairs(spark):
    edges = collect_sorted_rows(
        find_spanning_edges(spark.range(1024).toDF("fingerprint"), 3, tile_rows=64)
    )
    assert len(set(find_connected_components(range(1024), edges).values())) == 1
    assert 10 * len(edges) < len(find_near_duplicate_pairs(range(1024), 3))


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text("original", 3000)
    near_duplicates = [
        (20, text),
        (None, text),
        (21, text.replace("t", "T")),
        (19, f"{text} Postscript."),
    ]
    docs_df = documents(
        spark, EDGE_CASE_ROWS + near_duplicates + [(30, generate_text("hot"))] * 500
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
        19,
        30,
        2**63 - 1,
    ]
    assert_same_columns(deduplicated_df, docs_df)
