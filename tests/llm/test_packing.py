from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    packed_pieces,
    assign_to_sequences,
)
from clickweir.llm.packing_plan import plan_sequences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    checksum,
    documents,
    load_reference_tokenizer,
    sort_rows,
    serialize_token_ids,
    saved,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def get_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def test_pieces_match_reference_tokenizer_and_packing_is_near_optimal(
    spark, corpus_dir
):
    encode, expected = load_reference_tokenizer(), []
    for doc_id, text in saved(corpus_dir, "documents"):
        ids = [*encode(text), 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + 2048]),
                    checksum(ids[start : start + 2048]),
                )
            )
    packed_df = packed_pieces(spark, corpus_dir)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    sequence_lengths = get_sequence_lengths(packed_df)
    assert all(length <= 2048 for length in sequence_lengths)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_assigns_each_piece_once_and_is_no_worse_than_best_fit(lengths):
    plan = plan_sequences(Counter(lengths), 40)
    assert sorted(
        n for pattern, repeats in plan for n in list(pattern.elements()) * repeats
    ) == sorted(lengths)
    assert all(sum(pattern.elements()) <= 40 for pattern, _ in plan)
    assert sum(repeats for _, repeats in plan) <= best_fit_decreasing(lengths, 40)


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert best_fit_decreasing(lengths, 100) == 11
    assert plan_sequences(Counter(lengths), 100) == [
        (Counter([51, 26, 23]), 6),
        (Counter([27, 27, 23, 23]), 3),
    ]


def test_exact_fit_respects_available_piece_counts():
    assert plan_sequences({6: 1, 2: 1, 3: 1, 1: 1}, 10)[0] == (Counter([6, 3, 1]), 1)


def test_plan_size_is_bounded_for_billions_of_pieces():
    plan = plan_sequences({length: 10**9 + length for length in range(1, 2049)}, 2048)
    assert len(plan) < 2 * 2048


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        plan_sequences({length: 1}, 10)


def test_duplicate_rows_are_packed_into_full_sequences(spark):
    pieces_df = spark.range(3001).selectExpr(
        "3L AS length", "'stale' AS offset", "1 AS rank", "2 AS row", "3 AS size"
    )
    packed_df = assign_to_sequences(pieces_df, 9)
    assert packed_df.columns == [
        "length",
        "rank",
        "row",
        "size",
        "sequence_id",
        "offset",
    ]
    assert Counter(get_sequence_lengths(packed_df)) == {9: 1000, 3: 1}


def test_packing_is_independent_of_input_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_to_sequences(
            tokenize_into_pieces(documents(spark, EDGE_CASE_ROWS, num_partitions), 64),
            64,
        )
        for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_sequences_concatenate_pieces_in_offset_order(spark):
    packed_df = assign_to_sequences(
        tokenize_into_pieces(documents(spark, EDGE_CASE_ROWS[:-1]), 64), 64
    )
    expected = defaultdict(bytes)
    for sequence_id, _, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        expected[sequence_id] += ids
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected
    )


def test_whitespace_preserving_tokenizer_encodes_unsplit_text(spark):
    encode = load_reference_tokenizer("byte_bpe_50k.json")
    pieces_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_ROWS[:-1]),
        tokenizer="byte_bpe_50k.json",
        end_id=50256,
    )
    expected = [
        (doc_id, serialize_token_ids([*encode(text), 50256]))
        for doc_id, text in EDGE_CASE_ROWS[:-1]
    ]
    assert collect_sorted_rows(pieces_df, "doc_id", "ids") == sort_rows(expected)
