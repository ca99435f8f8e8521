from math import log10

import pytest

from clickweir.llm import language_model
from clickweir.llm.language_model import (
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from clickweir.runtime import settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def test_scores_match_reference_sql(spark, corpus_dir):
    scores = language_model.backoff_scores(spark, corpus_dir)
    assert_matches_reference_sql(
        scores, language_model.BACKOFF_SCORES_SQL, "documents", corpus_dir
    )


def test_each_backoff_level_matches_hand_computed_score(spark):
    counts = count_ngrams(
        documents(spark, [(1, "a b c"), (2, "A  b d"), (3, "e b\nf")])
    )
    texts = [(1, "a b c"), (2, "a b f"), (3, "a b e"), (4, "a b z"), (5, None)]
    prefix_prob = 2 / 9 * 2 / 2
    assert collect_sorted_rows(
        score_documents(documents(spark, texts), counts).drop("perplexity")
    ) == [
        (1, 3, 0, 0, pytest.approx(log10(prefix_prob * 1 / 2))),
        (2, 3, 1, 0, pytest.approx(log10(prefix_prob * 0.4 * 1 / 3))),
        (3, 3, 2, 0, pytest.approx(log10(prefix_prob * 0.4**2 * 1 / 9))),
        (4, 3, 3, 1, pytest.approx(log10(prefix_prob * 0.4**3 * 1 / 10))),
        (5, 0, 0, 0, 0),
    ]


def test_all_words_are_unseen_with_empty_training_corpus(spark):
    scores = score_documents(
        documents(spark, [(1, "a b")]), count_ngrams(documents(spark, []))
    )
    assert collect_sorted_rows(scores, "n_unseen", "log10_score") == [
        (2, pytest.approx(log10(0.4**3)))
    ]


def test_scores_are_independent_of_partitioning_and_batching(spark, monkeypatch):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n % 50)) for n in range(100)]
    expected = collect_sorted_rows(
        score_leave_one_out(documents(spark, rows, 1), order=5, waves=1)
    )
    monkeypatch.setattr(language_model, "_BLOCKS_PER_JOIN", 40)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert (
            collect_sorted_rows(
                score_leave_one_out(documents(spark, rows, 3), order=5, waves=3)
            )
            == expected
        )


def test_held_out_text_has_lower_perplexity_than_reversed_text(spark):
    sentences = [generate_text(seed, 10) for seed in range(20)]
    counts = count_ngrams(
        documents(spark, [(n, " ".join(sentences[n : n + 5])) for n in range(16)])
    )
    text = " ".join(sentences[::3])
    scores = score_documents(
        documents(spark, [(1, text), (2, " ".join(reversed(text.split())))]), counts
    )
    (_, original_perplexity), (_, reversed_perplexity) = collect_sorted_rows(
        scores, "doc_id", "perplexity"
    )
    assert 10 * original_perplexity < reversed_perplexity
