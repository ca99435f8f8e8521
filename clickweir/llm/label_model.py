"""Estimate labeling rule accuracies from unlabeled data using expectation-maximisation (Dawid and Skene, 1979)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]

_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight for the good class, by vote. Rules worse than chance get zero weight."""
        return [
            {
                GOOD: max(0.0, math.log(good_acc / (1 - bad_acc))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - good_acc) / bad_acc)),
            }
            for good_acc, bad_acc in zip(self.on_good, self.on_bad, strict=True)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for rule_idx, weight in enumerate(self.weights()):
            log_odds += F.get(
                F.lit([weight[BAD], weight[ABSTAIN], weight[GOOD]]),
                votes[rule_idx] - BAD,
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(pattern_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit a label model to the document counts per vote pattern.

    The prior assumes that most documents are good, that rules rarely flag good documents, and that
    each rule detects half of the bad ones. It has the weight of ten documents, determines which class
    is the good one, and regularises the fit when the corpus is too small to learn from.
    """
    prior = model = LabelModel(0.8, (0.95,) * n_rules, (0.5,) * n_rules)
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(_MAX_ITERATIONS):
        previous, model = model, _em_step(model, prior, sorted_patterns)
        old_params, new_params = (
            (fit.good_share, *fit.on_good, *fit.on_bad) for fit in (previous, model)
        )
        if math.dist(old_params, new_params) < _TOLERANCE:
            break
    return model


def _em_step(
    model: LabelModel, prior: LabelModel, pattern_counts: list[tuple[Votes, int]]
) -> LabelModel:
    """Run one EM iteration: compute expected class counts per vote pattern, then re-estimate the parameters."""
    weights = model.weights()
    expected_counts = {GOOD: [], BAD: []}
    for votes, n_docs in pattern_counts:
        log_odds = model.prior_log_odds() + sum(
            weight[vote] for weight, vote in zip(weights, votes, strict=True)
        )
        p_good = (1 + math.tanh(log_odds / 2)) / 2
        expected_counts[GOOD].append((votes, n_docs * p_good))
        expected_counts[BAD].append((votes, n_docs * (1 - p_good)))

    def smooth_ratio(count: float, total: float, prior_mean: float) -> float:
        return (count + _PRIOR_DOCUMENTS * prior_mean) / (total + _PRIOR_DOCUMENTS)

    def estimate_accuracies(
        label: int, prior_accuracies: tuple[float, ...]
    ) -> tuple[float, ...]:
        return tuple(
            smooth_ratio(
                sum(
                    count
                    for votes, count in expected_counts[label]
                    if votes[rule_idx] == label
                ),
                sum(
                    count
                    for votes, count in expected_counts[label]
                    if votes[rule_idx] != ABSTAIN
                ),
                prior_accuracy,
            )
            for rule_idx, prior_accuracy in enumerate(prior_accuracies)
        )

    good_share = smooth_ratio(
        sum(count for _, count in expected_counts[GOOD]),
        sum(n for _, n in pattern_counts),
        prior.good_share,
    )
    return LabelModel(
        good_share,
        estimate_accuracies(GOOD, prior.on_good),
        estimate_accuracies(BAD, prior.on_bad),
    )
