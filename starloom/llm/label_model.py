"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

Uses the Dawid and Skene (1979) model, applied to rules as in Ratner et al., "Data programming"
(2016). A rule that abstains contributes no evidence for that row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Rows are aggregated by vote pattern, so this caps the number of groups at 3 ** MAX_RULES.
MAX_RULES = 12

# Each estimate is smoothed with `_PRIOR_ROWS` pseudo-counts to keep it stable on small corpora.
_PRIOR_ACCURACY = 0.8
_PRIOR_ROWS = 10
_TOLERANCE = 1e-6

_VotePatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log-odds that a row is good."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes.

        Rules that perform worse than chance are ignored rather than inverted.
        """
        log_odds = lit(_logit(self.good_share))
        for rule_idx, weight in enumerate(self.evidence()):
            clipped_weights = lit([min(weight[BAD], 0.0), 0.0, max(weight[GOOD], 0.0)])
            log_odds += clipped_weights[votes[rule_idx] - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, votes_col: str, rule_count: int) -> LabelModel:
    """Fit the model to the vote arrays in `votes_col` using expectation-maximisation (EM).

    A single aggregation counts the rows per vote pattern; the EM steps need only these counts.
    """
    if rule_count > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote, not {rule_count}")
    count_rows = df.groupBy(votes_col).count().collect()
    pattern_counts = {tuple(pattern): count for pattern, count in sorted(count_rows)}
    # Initialise with the strict filter: a row is good if no rule votes BAD.
    posteriors = [float(BAD not in pattern) for pattern in pattern_counts]
    while True:
        model = _maximisation_step(pattern_counts, posteriors, rule_count)
        previous, posteriors = posteriors, _expectation_step(pattern_counts, model)
        if all(abs(old - new) < _TOLERANCE for old, new in zip(previous, posteriors)):
            return model


def _expectation_step(
    pattern_counts: _VotePatternCounts, model: LabelModel
) -> list[float]:
    prior = _logit(model.good_share)
    weights = model.evidence()
    log_odds = (
        sum(weight[vote] for weight, vote in zip(weights, votes))
        for votes in pattern_counts
    )
    return [1 / (1 + math.exp(-prior - value)) for value in log_odds]


def _maximisation_step(
    pattern_counts: _VotePatternCounts, posteriors: Sequence[float], rule_count: int
) -> LabelModel:
    good_counts = [
        count * posterior
        for count, posterior in zip(pattern_counts.values(), posteriors)
    ]
    bad_counts = [
        count - good_count
        for count, good_count in zip(pattern_counts.values(), good_counts)
    ]

    def estimate_accuracy(rule_idx: int, label: int, counts: Sequence[float]) -> float:
        n_votes = sum(
            count
            for votes, count in zip(pattern_counts, counts)
            if votes[rule_idx] != ABSTAIN
        )
        n_correct = sum(
            count
            for votes, count in zip(pattern_counts, counts)
            if votes[rule_idx] == label
        )
        return (n_correct + _PRIOR_ACCURACY * _PRIOR_ROWS) / (n_votes + _PRIOR_ROWS)

    return LabelModel(
        (sum(good_counts) + _PRIOR_ROWS / 2)
        / (sum(pattern_counts.values()) + _PRIOR_ROWS),
        tuple(
            estimate_accuracy(rule_idx, GOOD, good_counts)
            for rule_idx in range(rule_count)
        ),
        tuple(
            estimate_accuracy(rule_idx, BAD, bad_counts)
            for rule_idx in range(rule_count)
        ),
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
