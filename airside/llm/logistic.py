"""Logistic regression on term features, for a training sample that fits in memory.

Terms are scaled by their naive Bayes log-count ratio (Wang and Manning, "Baselines and Bigrams",
2012), so that under L2 regularization one predictive word can outweigh thousands of neutral ones
in a long text.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# G-test critical value at p = 0.01. Terms below it get zero weight.
MIN_EVIDENCE = 6.63
PENALTY = 1.0
ITERATIONS = 40
LBFGS_HISTORY_SIZE = 10


class Examples(NamedTuple):
    """Sparse term features in coordinate (COO) format, plus a row of dense ``extras`` per text.

    Text ``rows[i]`` has value ``values[i]`` for term ``terms[i]``.
    """

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    extras: np.ndarray

    def only(self, mask: np.ndarray) -> "Examples":
        """Filter the sparse entries by ``mask``, keeping all texts and their dense features."""
        return Examples(
            self.rows[mask], self.terms[mask], self.values[mask], self.extras
        )


class LinearModel(NamedTuple):
    """Linear model with a bias and one weight per term and per dense feature."""

    term_weights: np.ndarray
    extra_weights: np.ndarray
    bias: float

    def margins(self, examples: Examples) -> np.ndarray:
        """Return the log-odds of each text."""
        rows, terms, values, extras = examples.only(
            (self.term_weights != 0)[examples.terms]
        )
        term_scores = np.bincount(rows, self.term_weights[terms] * values, len(extras))
        return term_scores + extras @ self.extra_weights + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit(
    examples: Examples, labels: np.ndarray, train_mask: np.ndarray, n_terms: int
) -> LinearModel:
    """Fit a model to boolean ``labels``, using only the texts selected by ``train_mask``."""
    ratios = _compute_log_count_ratios(
        examples, labels & train_mask, ~labels & train_mask, n_terms
    )
    selected_terms = np.flatnonzero(ratios)
    train = examples.only(train_mask[examples.rows] & (ratios != 0)[examples.terms])
    reindexed = train._replace(terms=np.searchsorted(selected_terms, train.terms))
    scales = ratios[selected_terms]
    rows, terms, values, _ = reindexed
    prior = np.log(
        ((labels & train_mask).sum() + 0.5) / ((~labels & train_mask).sum() + 1)
    )

    def build_model(params: np.ndarray) -> LinearModel:
        weights, extra_weights = np.split(params[:-1], [len(selected_terms)])
        return LinearModel(weights * scales, extra_weights, prior + params[-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = build_model(params).margins(reindexed)
        loss = (np.logaddexp(0, margins) - margins * labels) @ train_mask
        errors = (sigmoid(margins) - labels) * train_mask
        term_gradient = (
            np.bincount(terms, errors[rows] * values, len(selected_terms)) * scales
        )
        gradient = np.concatenate(
            [term_gradient, errors @ examples.extras, [errors.sum()]]
        )
        return loss + PENALTY * params @ params / 2, gradient + PENALTY * params

    model = build_model(
        _minimize_lbfgs(objective, len(selected_terms) + examples.extras.shape[1] + 1)
    )
    term_weights = np.zeros(n_terms)
    term_weights[selected_terms] = model.term_weights
    return model._replace(term_weights=term_weights)


def _compute_log_count_ratios(
    examples: Examples, is_positive: np.ndarray, is_negative: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each term's log-count ratio between the two classes, or 0 if it is not significant."""
    counts = np.zeros((2, n_terms))
    for class_counts, class_mask in zip(counts, (is_positive, is_negative)):
        _, terms, values, _ = examples.only(class_mask[examples.rows])
        class_counts += np.bincount(terms, values, n_terms)
    class_shares = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + 2)
    lift = np.divide(
        counts, class_shares * counts.sum(0), np.ones_like(counts), where=counts > 0
    )
    g_statistic = 2 * (counts * np.log(lift)).sum(0)
    log_rates = np.log(counts / class_shares + 1)
    return np.where(g_statistic >= MIN_EVIDENCE, log_rates[0] - log_rates[1], 0)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Run L-BFGS from zero on a strictly convex objective that returns its value and gradient."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-7 * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
