"""Weak supervision: train a classifier from the votes of noisy labelers, without manual labels.

A vote is 1 (positive), -1 (negative) or 0 (abstain). Spark counts all candidates by kind, votes and traits. These
counts are sufficient statistics whose size does not grow with the corpus, so both the label model and the
classifier are fitted on them directly.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, concat, exp, lit, map_from_arrays, zip_with

# The prior accuracy of a labeler, and the strength of the prior as a pseudo-count of candidates.
_PRIOR_RELIABILITY = 0.85
_PRIOR_WEIGHT = 20.0

_TOLERANCE = 1e-7
_MAX_STEPS = 1_000


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, prior_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability, each kind's rate of true spans, and each row's posterior probability.

    Uses expectation-maximisation, assuming that labelers make independent errors (Dawid and Skene, 1979) and
    are no worse than random.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    rates = prior_rates
    posteriors = np.zeros(len(counts))
    one_hot = np.eye(len(rates))[kinds]
    for _ in range(_MAX_STEPS):
        previous = posteriors
        posteriors = _sigmoid(_logit(rates)[kinds] + votes @ _logit(reliabilities))
        if np.allclose(posteriors, previous, rtol=0, atol=_TOLERANCE):
            break
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        n_votes = counts @ (votes != 0)
        reliabilities = np.maximum(
            (n_correct + _PRIOR_WEIGHT * _PRIOR_RELIABILITY)
            / (n_votes + _PRIOR_WEIGHT),
            0.5,
        )
        rates = ((counts * posteriors) @ one_hot + _PRIOR_WEIGHT * prior_rates) / (
            counts @ one_hot + _PRIOR_WEIGHT
        )
    return reliabilities, rates, posteriors


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft targets using clipped Newton steps and a unit L2 penalty around `prior`."""
    weights = prior
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - prior
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on a span's kind, votes and traits, with the labelers' estimated reliabilities."""

    reliabilities: list[float]
    kind_weights: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        prior_by_kind: Mapping[str, float],
        n_labelers: int,
        n_traits: int,
    ) -> "SpanClassifier":
        """Train on all candidates, each with a `kind`, an array of `votes` and an array of binary `traits`.

        The targets are the label model's probabilities. The data is augmented by masking one vote at a time, so
        the classifier learns to recover a labeler's signal from the traits when that labeler abstains.
        """
        patterns = sorted(
            candidates.groupBy("kind", "votes", "traits").count().collect()
        )
        names = list(prior_by_kind)
        kinds = np.array([names.index(row.kind) for row in patterns], int)
        votes = np.array([row.votes for row in patterns]).reshape(-1, n_labelers)
        traits = np.array([row.traits for row in patterns]).reshape(-1, n_traits)
        counts = np.array([row["count"] for row in patterns], float)
        prior_rates = np.array(list(prior_by_kind.values()))
        reliabilities, rates, posteriors = estimate_reliabilities(
            kinds, votes, counts, prior_rates
        )

        masks = 1 - np.eye(n_labelers + 1, n_labelers)
        features = np.vstack(
            [
                np.hstack([np.eye(len(names))[kinds], votes * mask, traits])
                for mask in masks
            ]
        )
        label_model_weights = np.concatenate(
            [_logit(rates), _logit(reliabilities), np.zeros(n_traits)]
        )
        targets = np.tile(posteriors, len(masks))
        sample_weights = np.tile(counts / len(masks), len(masks))
        weights = _fit_logistic(features, targets, sample_weights, label_model_weights)
        by_kind, by_vote, by_trait = map(
            np.ndarray.tolist, np.split(weights, [len(names), len(names) + n_labelers])
        )
        return cls(reliabilities.tolist(), dict(zip(names, by_kind)), by_vote, by_trait)

    def probability(self, kind: Column, votes: Column, traits: Column) -> Column:
        """Return the probability that a candidate is a true span."""
        bias = map_from_arrays(
            lit(list(self.kind_weights)), lit(list(self.kind_weights.values()))
        )[kind]
        terms = zip_with(
            concat(votes, traits),
            lit(self.vote_weights + self.trait_weights),
            lambda x, w: x * w,
        )
        return 1 / (1 + exp(-aggregate(terms, bias, lambda acc, term: acc + term)))
