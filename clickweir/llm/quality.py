"""Quality filtering with weak supervision: rule votes are weighted by their learned accuracies.

No single rule rejects a document, so prose with one anomalous signal is retained. Documents are processed
with native Spark expressions; only the vote pattern counts are collected, at most 3 ** len(rules) rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.corpus import read_documents, store, text_or_empty
from clickweir.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from clickweir.llm.text_signals import text_signals
from clickweir.runtime import collect_bounded


@dataclass(frozen=True)
class QualityRule:
    """A labeling rule that votes by testing a text-signal `measure` against the `bad` and `good` SQL predicates.

    The rule abstains if neither predicate matches.
    """

    name: str
    measure: str
    bad: str
    good: str

    def vote(self) -> Column:
        is_bad, is_good = (
            F.expr(f"({self.measure}) {condition}")
            for condition in (self.bad, self.good)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


# Most rules follow the Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020) filters, with an added abstain range.
RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", bad="> 0.1", good="< 0.02"
    ),
    QualityRule(
        "letters", "try_divide(n_non_letters, word_chars)", bad="> 0.3", good="< 0.1"
    ),
    QualityRule(
        "real words",
        "try_divide(n_letterless_words, n_words)",
        bad="> 0.2",
        good="< 0.05",
    ),
    QualityRule(
        "word length",
        "try_divide(word_chars, n_words)",
        bad="NOT BETWEEN 3 AND 10",
        good="BETWEEN 4 AND 7",
    ),
    QualityRule(
        "function words",
        "try_divide(n_short_words, n_words)",
        bad="< 0.08",
        good="> 0.15",
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", bad="> 0.3", good="< 0.1"
    ),
    QualityRule(
        "sentences", "try_divide(n_closed_lines, n_lines)", bad="< 0.3", good="> 0.9"
    ),
    # Ignore one duplicate line: it already counts as a repeated phrase, and the votes should be independent.
    QualityRule(
        "repeated lines",
        "try_divide(n_dup_lines - 1, n_lines)",
        bad="> 0.3",
        good="< 0",
    ),
    QualityRule(
        "repeated phrases",
        "try_divide(n_repeat_words, n_words)",
        bad="> 0.2",
        good="< 0.05",
    ),
    QualityRule(
        "stutter", "try_divide(n_echoes, n_words)", bad="> 0.25", good="< 0.05"
    ),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        bad="< 0.65",
        good="> 0.85",
    ),
)

# Hard filter: reject very short or highly repetitive documents regardless of the votes.
BASE_FAILED_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
MIN_PROBABILITY = 0.5

_MAX_PATTERNS = 3**12


@dataclass(frozen=True)
class QualityAssessment:
    """A fitted model and per-row results: `doc_id`, signals, `votes`, `quality` probability, `base_failed` and `kept`."""

    model: LabelModel
    verdicts: DataFrame


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> QualityAssessment:
    """Fit the rule accuracies on all documents and score each document's quality.

    A document is marked `kept` if it passes the hard filter and its `quality` is at least `min_probability`.

    Null or blank text has no words, so every rule abstains and it fails the hard filter. Every row is scored
    and contributes to the fit, including null and duplicate ids. Long texts are not truncated.
    Other columns are ignored. Empty input yields no verdicts and leaves the model at its prior.
    """
    return _assess(docs, F.col("doc_id"), rules, min_probability)


def _assess(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[QualityRule],
    min_probability: float,
) -> QualityAssessment:
    signals = docs.select(
        passthrough_col, F.inline(F.array(text_signals(text_or_empty())))
    )
    with_votes = store(signals, "signals").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = collect_bounded(
        with_votes.groupBy("votes").count(), _MAX_PATTERNS, "patterns of votes"
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    scored = with_votes.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": F.expr(BASE_FAILED_CONDITION),
        }
    )
    return QualityAssessment(
        model,
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns.

    Input rows are carried alongside their signals to avoid a shuffle.
    """
    return (
        _assess(docs, F.struct("*").alias("row"), rules, min_probability)
        .verdicts.filter("kept")
        .select("row.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, filter decision and quality probability."""
    verdicts = assess_quality(read_documents(spark, data_dir)).verdicts
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "quality")
