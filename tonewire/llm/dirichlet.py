"""Per-word log-odds between two classes, under a Dirichlet mixture prior fitted to the whole vocabulary.

A single prior does not suit all words: a weak one gives the many neutral words large log-odds by chance, and a
strong one over-shrinks the few discriminative words. A mixture learns the distribution of effect sizes (Sjölander
et al.) and shrinks each word towards the components that explain its counts.
"""

from __future__ import annotations

import math

import numpy as np

# Each component's prior log-odds and the smaller of its two pseudo-counts. The first component models neutral words.
_LEANS, _STRENGTHS = np.array(
    [(0, 1000), (0, 50), *((log_odds, 8) for log_odds in range(-6, 9) if log_odds)],
    np.float64,
).T
_MAX_ITERATIONS = 200

_log_gamma = np.vectorize(math.lgamma, otypes=[np.float64])


def shrunk_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the second class's posterior log-odds for each row of two counts, plus a last entry for unseen words."""
    rounded = np.vstack([counts, [0, 0]]).astype(np.float64).round(2).clip(0)
    totals = rounded.sum(axis=0)
    if not totals.all():
        return np.zeros(len(rounded))
    pairs, inverse, words_per_pair = np.unique(
        rounded.view(np.complex128).ravel(), return_inverse=True, return_counts=True
    )
    odds = np.exp(_LEANS) * totals[1] / totals[0]
    class_params = (pairs.real, _STRENGTHS * np.maximum(1 / odds, 1)), (
        pairs.imag,
        _STRENGTHS * np.maximum(odds, 1),
    )
    observed, prior = (first + second for first, second in zip(*class_params))

    log_evidence = sum(
        _log_rising_factorial(*params) for params in class_params
    ) - _log_rising_factorial(observed, prior)
    likelihoods = np.exp(log_evidence - log_evidence.max(axis=1, keepdims=True))
    mixture_weights = _STRENGTHS**2
    for _ in range(_MAX_ITERATIONS):
        # Add-one smoothing keeps components that explain only a few words from collapsing to zero weight.
        mixture_weights = (
            mixture_weights
            * (words_per_pair / (likelihoods @ mixture_weights) @ likelihoods)
            + 1
        )
    posterior = likelihoods * mixture_weights / np.add.outer(observed, prior)
    first_rate, second_rate = (
        (posterior * np.add.outer(*params)).sum(axis=1) / total
        for params, total in zip(class_params, totals)
    )
    return np.log(second_rate / first_rate)[inverse]


def _log_rising_factorial(counts: np.ndarray, pseudo_counts: np.ndarray) -> np.ndarray:
    """Return the log rising factorial of each pseudo-count, for each count."""
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    return (
        _log_gamma(np.add.outer(unique_counts, pseudo_counts))
        - _log_gamma(pseudo_counts)
    )[inverse]
