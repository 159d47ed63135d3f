"""Exact inference and training for a binary linear-chain conditional random field (CRF).

With tags 0 and 1, any such CRF can be parameterized by one score per token and one transition
weight, ``coupling``. A tag sequence's score is the sum of the scores of tokens tagged 1, plus the
coupling for each adjacent pair of 1s. Sequences are concatenated into flat arrays, with
``is_first`` marking the start of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 60.0


class Marginals(NamedTuple):
    """Marginal probabilities of tag 1 for each token, alone and jointly with the previous token."""

    tagged: np.ndarray
    both_tagged: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, coupling: float
) -> Marginals:
    """Return the marginals of all sequences and the sum of their log partition functions."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition_in = np.where(
        is_first, 1.0, np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    )
    transition_out = np.roll(transition_in, -1)
    prev_probs = np.roll(_forward_pass(odds, transition_in), 1)
    next_probs = np.roll(_forward_pass(odds[::-1], transition_out[::-1])[::-1], -1)
    forward_message = 1 - prev_probs + transition_in * prev_probs
    posterior_odds = (
        odds * forward_message * (1 - next_probs + transition_out * next_probs)
    )
    tag_probs = posterior_odds / (1 + posterior_odds)
    pair_probs = np.where(
        is_first, 0.0, tag_probs * transition_in * prev_probs / forward_message
    )
    return Marginals(
        tag_probs, pair_probs, float(np.log1p(odds * forward_message).sum())
    )


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    l2_penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Maximize the L2-regularized likelihood of ``tags``, given a row of feature IDs per token.

    Return the distinct feature IDs, their weights and the coupling.
    """
    feature_ids = np.unique(features)
    weight_indices = [
        np.searchsorted(feature_ids, col).astype(np.int32) for col in features.T
    ]
    num_tagged_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sum(params[idx] for idx in weight_indices)
        coupling = params[-1]
        marginals = forward_backward(scores, is_first, coupling)
        residuals = marginals.tagged - tags
        gradient = sum(
            np.bincount(idx, residuals, len(params)) for idx in weight_indices
        )
        gradient[-1] = marginals.both_tagged.sum() - num_tagged_pairs
        loss = (
            marginals.log_partition - scores[tags].sum() - coupling * num_tagged_pairs
        )
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    feature_counts = sum(
        np.bincount(idx, minlength=len(feature_ids) + 1) for idx in weight_indices
    )
    feature_counts[-1] = np.count_nonzero(tags)
    weights = minimize(loss_and_gradient, 1 / np.sqrt(1 + feature_counts), iterations)
    return feature_ids, weights[:-1], float(weights[-1])


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with a diagonal preconditioner, starting at zero."""
    params = np.zeros(len(preconditioner))
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    gamma = 1 / max(1.0, np.abs(preconditioner * gradient).max())
    for _ in range(iterations):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = gamma * preconditioner * step
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement < 1e-5 * max(loss, 1.0):
            break
        history.append((step, grad_delta))
        gamma = step @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
    return params


def _forward_pass(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return each token's probability of tag 1, given the tokens up to and including it."""
    return _scan(np.ones_like(odds), odds, odds * transition)


def _scan(t10: np.ndarray, t01: np.ndarray, t11: np.ndarray) -> np.ndarray:
    """Run a vectorized prefix scan over the transfer matrices ``[[1, t01], [t10, t11]]``.

    Multiplying adjacent matrices halves the sequence. Solving that recursively gives the
    probabilities at odd indices, and one more step gives those at even indices.
    """
    probs = np.empty(len(t01))
    if len(t01) > 1:
        even = slice(0, len(t01) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (1 + t01[even] * t10[odd])
        probs[odd] = _scan(
            (t10[even] + t11[even] * t10[odd]) * scale,
            (t01[odd] + t01[even] * t11[odd]) * scale,
            (t10[even] * t01[odd] + t11[even] * t11[odd]) * scale,
        )
    prev_probs = np.concatenate([[0.0], probs[1:-1:2]])
    unnormalized = (1 - prev_probs) * t01[::2] + prev_probs * t11[::2]
    probs[::2] = unnormalized / (unnormalized + 1 - prev_probs + prev_probs * t10[::2])
    return probs
