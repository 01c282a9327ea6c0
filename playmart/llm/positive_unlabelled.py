"""Positive-unlabelled (PU) learning on in-memory arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_STEPS = 600
_LEARNING_RATE = 0.3
# L2 regularization strength, divided by the number of positives when applied.
_PENALTY = 0.05
# Keep this small, or a sparse tail that is low by chance is selected and underestimates the prior.
_BOUND_FAILURE_RATE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights that separate positive from unlabelled rows.

    The model ranks rows like a classifier trained on the true labels (Elkan and Noto, KDD 2008).
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        return _loss(positives, weights, 1)[1] + _loss(unlabelled, weights, -1)[1]

    return _minimize_with_adam(gradient, positives)


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of unlabelled rows that are positive from ranker score histograms.

    Above a good threshold nearly all rows are positive, so the ratio of the two tails gives the
    prior. Selects the threshold with the lowest upper confidence bound (Garg et al., NeurIPS 2021).
    """
    tails = [
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (unlabelled_hist, positive_hist)
    ]
    unlabelled_tail, positive_tail = (tail[tails[1] > 0] for tail in tails)
    sample_sizes = np.array([positive_hist.sum(), unlabelled_hist.sum()])
    error_bound = np.sqrt(np.log(4 / _BOUND_FAILURE_RATE) / (2 * sample_sizes)).sum()
    best_index = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1.0))


def fit_non_negative(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit logistic weights that minimize the non-negative PU risk (Kiryo et al., NeurIPS 2017).

    The unbiased estimate of the negative-class risk is the loss on unlabelled rows minus the
    prior-weighted loss on positives. An estimate below zero indicates overfitting, so the
    optimizer takes a gradient ascent step on that term instead.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_terms, positive_terms = (
            _loss(x, weights, -1) for x in (unlabelled, positives)
        )
        neg_risk, neg_grad = (
            u - prior * p for u, p in zip(unlabelled_terms, positive_terms)
        )
        return (
            prior * _loss(positives, weights, 1)[1] + neg_grad
            if neg_risk >= 0
            else -neg_grad
        )

    return _minimize_with_adam(gradient, positives)


def _loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, treating every row as having ``label``."""
    neg_margins = -label * (features @ weights)
    return np.logaddexp(0, neg_margins).mean(), -label * sigmoid(
        neg_margins
    ) @ features / len(features)


def _minimize_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], positives: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The first weight (intercept) is not regularized."""
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    for step in range(1, _STEPS + 1):
        grad = gradient(weights)
        grad[1:] += 2 * _PENALTY / len(positives) * weights[1:]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * update
    return weights
