"""Estimates each rule's accuracy from the agreement between rules, without labelled documents.

Implements the Dawid and Skene (1979) model. Each document has a latent class, good or bad, and each
rule has a separate accuracy for each class. Abstentions contribute no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Weight of the prior, as a pseudo-count of documents. The prior determines which latent class is the
# good one and stabilises the estimates on a small corpus.
_PRIOR_WEIGHT = 20
# Rates are clipped this far from 0 and 1. Otherwise a single BAD vote would become a veto as the corpus grows.
_PROBABILITY_EPSILON = 0.001
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the proportion of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def belief(cls, rules: int) -> LabelModel:
        """Return the prior: most documents are good, and each rule rarely rejects them but misses many bad ones."""
        return cls(0.8, (0.99,) * rules, (0.3,) * rules)

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rules: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
        model = cls.belief(rules)
        for _ in range(_MAX_ITERATIONS):
            model, previous = model._improved(pattern_counts), model
            if (
                math.dist(model._parameters(), previous._parameters())
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = _logit(self.good_share) + sum(
            self._evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def probability_column(self, votes: Column) -> Column:
        """Return ``probability`` as a column expression over an array of votes."""
        log_odds = F.lit(_logit(self.good_share))
        for rule_index in range(len(self.accuracy_on_good)):
            when_good = F.when(
                votes[rule_index] == GOOD, self._evidence(rule_index, GOOD)
            )
            log_odds += when_good.when(
                votes[rule_index] == BAD, self._evidence(rule_index, BAD)
            ).otherwise(0.0)
        return (1 + F.tanh(log_odds / 2)) / 2

    def _evidence(self, rule_index: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio of good to bad."""
        sensitivity = self.accuracy_on_good[rule_index]
        specificity = self.accuracy_on_bad[rule_index]
        if vote == ABSTAIN:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        prior = self.belief(len(self.accuracy_on_good))
        good_counts = {
            votes: count * self.probability(votes)
            for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }

        def estimate_accuracies(
            expected_counts: dict, label: int, prior_rates: Sequence[float]
        ) -> tuple[float, ...]:
            def count_votes(rule_index: int, vote: int) -> float:
                return sum(
                    count
                    for votes, count in expected_counts.items()
                    if votes[rule_index] == vote
                )

            return tuple(
                _smoothed_rate(
                    count_votes(i, label), count_votes(i, -label), prior_rate
                )
                for i, prior_rate in enumerate(prior_rates)
            )

        return LabelModel(
            _smoothed_rate(
                sum(good_counts.values()), sum(bad_counts.values()), prior.good_share
            ),
            estimate_accuracies(good_counts, GOOD, prior.accuracy_on_good),
            estimate_accuracies(bad_counts, BAD, prior.accuracy_on_bad),
        )

    def _parameters(self) -> tuple[float, ...]:
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)


def _smoothed_rate(successes: float, failures: float, prior_rate: float) -> float:
    rate = (successes + _PRIOR_WEIGHT * prior_rate) / (
        successes + failures + _PRIOR_WEIGHT
    )
    return min(max(rate, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
