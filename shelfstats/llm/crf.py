"""Inference in a linear-chain conditional random field with two tags, 0 and 1 (Lafferty et al., 2001).

The score of a tag sequence sums the ``emission`` of every word tagged 1, plus the ``coupling`` of every such word whose
predecessor is also tagged 1. With two tags, any transition matrix reduces to this form. A coupling of 0 separates one
text from the next, so many texts can be processed as a single chain.
"""

import numpy as np

_MAX_SCORE = 30


def _solve_recurrence(
    slope: np.ndarray, intercept: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Solve ``x[t] = (slope[t] * x[t-1] + intercept[t]) / (damping[t] * x[t-1] + 1)`` for all ``t``, starting from 0.

    Two steps compose into one of the same form, so the chain is halved recursively, avoiding a loop over words.
    """
    if len(intercept) < 2:
        return intercept
    even = slice(0, len(intercept) // 2 * 2, 2)
    odd = slice(1, None, 2)
    scale = 1 / (damping[odd] * intercept[even] + 1)
    values = intercept.copy()
    values[odd] = _solve_recurrence(
        (slope[odd] * slope[even] + intercept[odd] * damping[even]) * scale,
        (slope[odd] * intercept[even] + intercept[odd]) * scale,
        (damping[odd] * slope[even] + damping[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (slope[2::2] * previous + intercept[2::2]) / (
        damping[2::2] * previous + 1
    )
    return values


def marginals(
    emissions: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use forward-backward to compute the probability that each word, and each adjacent pair of words, is tagged 1."""
    emission_weights = np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    ones = np.ones(len(emissions))
    transition_weights = np.exp(couplings.clip(-_MAX_SCORE, _MAX_SCORE))
    forward = _solve_recurrence(
        emission_weights * transition_weights, emission_weights, ones
    )
    backward = _solve_recurrence(
        (emission_weights * np.roll(transition_weights, -1))[::-1],
        emission_weights[::-1],
        ones,
    )[::-1]
    odds = forward * backward / emission_weights
    pair_weights = forward[:-1] * transition_weights[1:] * backward[1:]
    return odds / (1 + odds), pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )
