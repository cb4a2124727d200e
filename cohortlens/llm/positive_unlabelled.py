"""Train a linear classifier on an in-memory sample of positive and unlabelled (PU) examples.

Uses the risk from Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017):

    prior * mean loss of classifying positives as positive
    + max(0, mean loss of classifying unlabelled as negative - prior * mean loss of classifying positives as negative)

The second term estimates the risk on the negative class, which has no labels. The true value is non-negative, so a
negative estimate means the model is overfitting the positives, and that step performs gradient ascent on it instead.

Each step applies dropout to half of every example's features. Otherwise a few features would be enough to fit the
known positives, the rest would get no weight, and a new positive with only those remaining features would be missed.
"""

from dataclasses import dataclass

import numpy as np

from cohortlens.llm.ragged import Ragged

_STEPS = 400
_LEARNING_RATE = 0.15
_DROPOUT = 0.5


@dataclass(frozen=True)
class Examples:
    """Each example's feature indices and `exposure`, a measure of how prone it is to contain features by chance."""

    features: Ragged
    exposure: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each example from 0 to 1. `weights` holds the feature weights, exposure weight and intercept, in order."""
        weight_sums = self.features.holding(weights[self.features.values]).sums()
        return (
            1 + np.tanh((weight_sums - weights[-2] * self.exposure + weights[-1]) / 2)
        ) / 2

    def thinned(self, rng: np.random.Generator) -> "Examples":
        """Return the examples with random feature dropout applied."""
        return Examples(
            self.features.where(rng.random(len(self.features.values)) >= _DROPOUT),
            self.exposure,
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. The mean is the sigmoid loss of labelling all examples negative."""
        scores = self.scores(weights)
        logit_grads = scores * (1 - scores) / len(scores)
        feature_grads = np.bincount(
            self.features.values,
            np.repeat(logit_grads, self.features.lengths),
            len(weights) - 2,
        )
        return scores.mean(), np.append(
            feature_grads, [-logit_grads @ self.exposure, logit_grads.sum()]
        )


def risk_gradient(
    positives: Examples, unlabelled: Examples, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the risk gradient, or the negated gradient of the negative-class risk if its estimate is below zero."""
    positive_score, positive_grad = positives.mean_score(weights)
    unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_score < prior * positive_score:
        return -negative_risk_grad
    return negative_risk_grad - prior * positive_grad


def fit_weights(
    positives: Examples,
    unlabelled: Examples,
    prior: float,
    start: np.ndarray,
    l1: float,
) -> np.ndarray:
    """Minimise the risk with Adam, using `start` as the initial feature weights.

    Feature and exposure weights are non-negative, so features can only raise a score and exposure can only lower it.
    The L1 penalty per unit of feature weight equals the loss of missing `l1` positive examples. If either set of
    examples is empty, the model always predicts the prior.
    """
    clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
    weights = np.append(start, [0, np.log(clipped_prior / (1 - clipped_prior))])
    if not len(positives.features) or not len(unlabelled.features):
        weights[:-1] = 0
        return weights
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        gradient = risk_gradient(
            positives.thinned(rng), unlabelled.thinned(rng), prior, weights
        )
        gradient[:-2] += l1 * prior / len(positives.features)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1.1 - step / _STEPS) * update
        weights[:-1] = weights[:-1].clip(min=0)
    return weights
