"""Quality filter tests. The low-quality documents are synthetic."""

import random
from collections import Counter

import pytest

from clickweir.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from clickweir.llm.quality import assess_quality, drop_low_quality, quality_verdicts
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

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def assert_matches_brute_force(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir)
    assert collect_sorted_rows(verdicts_df, *BASE_COLUMNS) == sort_rows(
        compute_base_metrics(*row) for row in saved(data_dir, "documents")
    )
    assert verdicts_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_base_metrics_match_brute_force(spark, corpus_dir):
    assert_matches_brute_force(spark, corpus_dir)


def test_base_metrics_at_boundary_values(spark, corpus_of):
    def make_numeric_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    rng = random.Random(0)
    texts = [
        *(make_numeric_text(0, count) for count in (19, 20)),
        *("a " * count for count in (7, 8, 9)),
        *(
            f"{make_numeric_text(0, 9)} {make_numeric_text(100, n_unique)} {make_numeric_text(0, 9)}"
            for n_unique in (41, 42)
        ),
        "x\n \nx\n \nx \nX\nx\r\n<#>",
        *(" ".join(rng.choices("ab", k=40)) for _ in range(30)),
    ]
    assert_matches_brute_force(spark, corpus_of(enumerate(texts)))


def test_verdicts_agree_with_held_out_labels(spark, small_dir):
    kept_by_doc_id = dict(
        collect_sorted_rows(
            quality_verdicts(spark, small_dir).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = saved(small_dir, "labels", "doc_id, quality")
    confusion_matrix = Counter(
        (quality, kept_by_doc_id[doc_id])
        for doc_id, quality in labels
        if doc_id in kept_by_doc_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.65, 0.9)
    pattern_counts = Counter()
    for label in rng.choices([GOOD, BAD], [0.7, 0.3], k=50_000):
        votes = (
            rng.choices([label, -label, ABSTAIN], [accuracy, 1 - accuracy, 0.3])[0]
            for accuracy in accuracies
        )
        pattern_counts[tuple(votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies, abs=0.02)
    assert model.on_bad == pytest.approx(accuracies, abs=0.02)


def test_filter_tolerates_one_bad_vote_but_not_several(spark):
    borderline_row = (50, generate_text("no full stop").rstrip("."))
    low_quality_rows = [
        (60, " | ".join(generate_text("menu").upper().split())),
        (61, "".join(f"{n}$$$ " for n in range(50))),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, borderline_row, *low_quality_rows])
    assert BAD in assess_quality(docs_df).verdicts.filter("doc_id = 50").first().votes
    filtered_df = drop_low_quality(docs_df)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS[5:6], *EDGE_CASE_ROWS[7:], borderline_row]
    )
    assert_same_columns(filtered_df, docs_df)


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    assert (
        drop_low_quality(
            documents(spark, [(n, generate_text(n, 20 + n)) for n in range(300)])
        ).count()
        == 300
    )
