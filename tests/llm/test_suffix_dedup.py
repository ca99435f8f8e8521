import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm.batches import lengths_to_offsets
from clickweir.llm.suffix_buckets import split_runs_by_anchor, find_repeat_starts
from clickweir.llm.suffix_dedup import (
    mark_repeats,
    remove_repeats,
    repeated_substring_report,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_columns,
    documents,
    sort_rows,
    generate_text,
    saved,
    split_words,
)
from tests.support import collect_sorted_rows

SMALL_TEXTS = st.lists(st.text("ab\0", max_size=60).map(str.encode), max_size=5)


def get_windows_by_offset(texts, length):
    """Return each sliding window, keyed by its offset in the concatenated texts."""
    offsets = lengths_to_offsets(list(map(len, texts))).tolist()
    return {
        offset + start: text[start : start + length]
        for offset, text in zip(offsets, texts, strict=False)
        for start in range(len(text) - length + 1)
    }


def concatenate_texts(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        list(map(len, texts))
    )


def brute_force_dedup(rows, length):
    """Yield the document ID, original bytes, removed spans and kept bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(get_windows_by_offset(texts, length).values())
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start, window in get_windows_by_offset([text], length).items():
            if window_counts[window] > 1:
                repeat_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, text, [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], kept_bytes


def brute_force_passages(rows, length):
    """Yield each row's word spans that are covered by a repeated window of `length` words."""
    texts = [tuple(split_words(text)) for _, text in rows]
    window_counts = Counter(get_windows_by_offset(texts, length).values())
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start, window in get_windows_by_offset([text], length).items():
            if window_counts[window] > 1:
                repeat_mask[start : start + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def assert_passages_match_brute_force(spark, rows, min_words, **options):
    marked_df = mark_repeats(
        documents(spark, rows), passage_words=min_words, **options
    ).select("doc_id", "passage_spans")
    actual = [
        (doc_id, list(map(tuple, spans))) for doc_id, spans in marked_df.collect()
    ]
    expected = [
        (doc_id, spans)
        for (doc_id, _), spans in zip(
            rows, brute_force_passages(rows, min_words), strict=True
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)


def assert_matches_brute_force(spark, rows, length, **options):
    marked_df = mark_repeats(documents(spark, rows), length, **options).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in marked_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in brute_force_dedup(rows, length)
    )


def test_report_matches_brute_force(spark, corpus_dir):
    rows = saved(corpus_dir, "documents")
    passage_word_counts = (
        sum(end - start for start, end in spans)
        for spans in brute_force_passages(rows, 51)
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            word_count,
            bool(spans or word_count),
        )
        for (doc_id, text, spans, kept_bytes), word_count in zip(
            brute_force_dedup(rows, 400), passage_word_counts, strict=True
        )
    ]
    assert collect_sorted_rows(
        repeated_substring_report(spark, corpus_dir)
    ) == sort_rows(expected)


def test_report_flags_passages_over_fifty_words_below_byte_threshold(spark, corpus_of):
    letters = random.Random(0).choices("abcdefgh", k=101)
    at_threshold = letters[:51]
    below_threshold = letters[51:]
    long_word = "".join(map(str, range(1000, 1100)))
    texts = [
        " ".join(at_threshold),
        "\n\t".join(["<", *at_threshold, ">"]),
        *[" ".join(below_threshold)] * 2,
        long_word,
        long_word,
        generate_text(0),
    ]
    report_df = repeated_substring_report(spark, corpus_of(list(enumerate(texts))))
    assert collect_sorted_rows(
        report_df, "doc_id", "n_removed", "n_passage_words", "has_repeats"
    ) == [
        *((n, 0, 51, True) for n in (0, 1)),
        *((n, 0, 0, False) for n in (2, 3)),
        *((n, 400, 0, True) for n in (4, 5)),
        (6, 0, 0, False),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_TEXTS, st.integers(1, 24))
def test_find_repeat_starts_matches_brute_force(texts, length):
    texts += [text[3:] for text in texts[:1]]
    windows = get_windows_by_offset(texts, length)
    window_counts = Counter(windows.values())
    expected = [
        offset for offset, window in windows.items() if window_counts[window] > 1
    ]
    assert find_repeat_starts(*concatenate_texts(texts), length).tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_TEXTS, st.integers(1, 24), st.sampled_from([0, 24, 56]))
def test_find_repeat_starts_compares_full_64_bit_symbols(texts, length, shift):
    content, offsets = concatenate_texts(texts + [text[3:] for text in texts[:1]])
    content_uint64 = content.astype(np.uint64) << shift
    assert (
        find_repeat_starts(content_uint64, offsets, length).tolist()
        == find_repeat_starts(content, offsets, length).tolist()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_TEXTS, st.integers(1, 8), st.integers(0, 8))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, max_run_length, extra_length
):
    windows = get_windows_by_offset(texts, max_run_length + extra_length)
    anchor_by_window = {}
    covered_offsets = []
    for batch in split_runs_by_anchor(
        *concatenate_texts(texts), max_run_length + extra_length, max_run_length
    ):
        for start, count, anchor, may_repeat in zip(*batch, strict=True):
            run_offsets = range(start, start + count)
            assert count <= max_run_length
            assert all(
                anchor_by_window.setdefault(windows[offset], anchor) == anchor
                for offset in run_offsets
            )
            assert (
                may_repeat or len({windows[offset] for offset in run_offsets}) == count
            )
            covered_offsets += run_offsets
    assert covered_offsets == list(windows)


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=1600))
    rows = [
        *((n, f"{n}{passage[:400]}{n}") for n in (1, 2)),
        *((n, f"{n}{passage[400:799]}{n}") for n in (3, 4)),
        *[(5, passage[800:1000]), (6, passage[1000:1200]), (7, passage[800:1200])],
        (8, f"{passage[1200:]}-{passage[1200:]}"),
        *[
            (9, "y" * 400),
            (10, "z" * 401),
            (11, f"<{'uvw' * 135}>"),
            (12, "q" * 200_000),
        ],
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 9, 14])
def test_binary_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark, [(n, "".join(rng.choices("ab", k=n))) for n in range(70)], length
    )


def test_frequent_passage_is_split_by_longer_anchors(spark):
    passage = generate_text("quoted", 110)
    rows = [
        (n, f"{generate_text(n)} {passage[n % 7 :]} {generate_text(-n - 0.5)}")
        for n in range(40)
    ]
    assert_matches_brute_force(spark, rows + rows[:2], 400, group_bytes=700)


def test_passage_spans_match_brute_force_across_and_within_documents(spark):
    rng = random.Random(0)
    passage = generate_text("quoted", 70).split()
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n),
                    *passage[n % 7 : 70 - n % 5],
                    generate_text(-n - 0.5),
                ]
            ),
        )
        for n in range(40)
    ]
    rows += [(n, " ".join(rng.choices("ab", [30, 1], k=n))) for n in range(40, 90)]
    halves = generate_text("first", 30), generate_text("second", 30)
    rows += [
        *enumerate(
            [
                *halves,
                " ".join(halves),
                "y " * 51,
                "z " * 52,
                f"{generate_text('own')} - {generate_text('own')}",
            ],
            90,
        )
    ]
    assert_passages_match_brute_force(spark, rows + rows[:2], 51, group_bytes=700)


def test_removal_respects_utf8_boundaries_and_preserves_clean_documents(spark):
    # The characters adjacent to the passage share a UTF-8 byte: the last for é and ĩ, the first for é and è.
    passage = generate_text("shared", 100)
    docs_df = documents(
        spark, EDGE_CASE_ROWS + [(10, f"aé{passage}éb"), (11, f"cĩ{passage}èd")]
    )
    cleaned_df = remove_repeats(docs_df)
    expected = [
        (doc_id, "" if doc_id == 6 else text) for doc_id, text in EDGE_CASE_ROWS
    ] + [(10, "ab"), (11, "cd")]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(expected)
    assert_same_columns(cleaned_df, docs_df)


def test_short_passage_is_removed_only_if_it_meets_word_threshold(spark):
    at_threshold = " ".join(map(str, range(1000, 1051)))
    below_threshold = " ".join(map(str, range(2000, 2050)))
    rows = [
        (n, f"{delimiter}{passage}{delimiter}")
        for passage in (at_threshold, below_threshold, generate_text(0, 80))
        for n, delimiter in enumerate("<>")
    ]
    cleaned_df = remove_repeats(documents(spark, rows), passage_words=51)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        [(0, "<<"), (1, ">>")] * 2 + rows[2:4]
    )
