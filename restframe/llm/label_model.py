"""Weak supervision: estimate each labeling rule's accuracy from agreement between rules, without labels."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priors, and their weight as a pseudocount of rows. They break the symmetry between the two
# classes and dominate the estimates when the table is too small to learn from.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.97
_PRIOR_ACCURACY_ON_BAD = 0.55
_PRIOR_PSEUDOCOUNT = 20

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each rule's accuracy on good and bad rows, excluding abstentions."""

    share: float
    on_good: Mapping[str, float]
    on_bad: Mapping[str, float]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good. A vote is true, false, or null to abstain."""
        log_odds = F.lit(math.log(self.share / (1 - self.share)))
        for rule, vote in votes.items():
            positive_llr, negative_llr = _log_likelihood_ratios(
                self.on_good[rule], self.on_bad[rule]
            )
            log_odds += (
                F.when(vote, float(positive_llr))
                .when(~vote, float(negative_llr))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate the rules' accuracies on all rows of ``df`` by expectation-maximisation (EM).

    Rows with identical votes are equivalent to the model, so Spark counts each vote pattern and EM runs
    on those counts. There are at most ``3 ** len(votes)`` patterns, regardless of the row count.
    """
    patterns = (
        df.groupBy(*(vote.alias(rule) for rule, vote in votes.items()))
        .count()
        .collect()
    )
    patterns.sort(key=str)
    shape = (len(patterns), len(votes))
    positives = np.array(
        [[vote is True for vote in pattern[:-1]] for pattern in patterns], float
    ).reshape(shape)
    negatives = np.array(
        [[vote is False for vote in pattern[:-1]] for pattern in patterns], float
    ).reshape(shape)
    counts = np.array([pattern[-1] for pattern in patterns], float)

    def estimate_rate(successes, trials, prior: float):
        return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)

    good_counts = bad_counts = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        p_good = estimate_rate(
            good_counts.sum(),
            good_counts.sum() + bad_counts.sum(),
            _PRIOR_GOOD_FRACTION,
        )
        tpr = estimate_rate(
            good_counts @ positives,
            good_counts @ (positives + negatives),
            _PRIOR_ACCURACY_ON_GOOD,
        )
        tnr = estimate_rate(
            bad_counts @ negatives,
            bad_counts @ (positives + negatives),
            _PRIOR_ACCURACY_ON_BAD,
        )
        # A rule may be uninformative, but a positive vote must never lower the odds that a row is good.
        tnr = np.maximum(tnr, 1 - tpr)
        positive_llr, negative_llr = _log_likelihood_ratios(tpr, tnr)
        log_odds = (
            math.log(p_good / (1 - p_good))
            + positives @ positive_llr
            + negatives @ negative_llr
        )
        previous_good_counts = good_counts
        good_counts = counts / (1 + np.exp(-log_odds))
        bad_counts = counts - good_counts
        if np.allclose(good_counts, previous_good_counts, rtol=1e-9, atol=1e-6):
            break
    return LabelModel(
        float(p_good), dict(zip(votes, tpr.tolist())), dict(zip(votes, tnr.tolist()))
    )


def _log_likelihood_ratios(tpr, tnr):
    """Return the log-likelihood ratios of positive and negative votes from the true positive and negative rates."""
    return np.log(tpr / (1 - tnr)), np.log((1 - tpr) / tnr)
