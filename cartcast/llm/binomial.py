"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np

_BISECTIONS = 50


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the probability of at most `k` successes in `n` trials, for success probability 0 < `p` < 1."""
    if k >= n:
        return 1.0
    successes = np.arange(1, k + 1)
    log_ratios = np.log((n - successes + 1) / successes) + math.log(p / (1 - p))
    log_terms = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return min(math.exp(np.logaddexp.reduce(log_terms)), 1.0)


def clopper_pearson_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper confidence bound.

    This is the success rate at which `k` or fewer successes in `n` trials have probability `alpha`.
    """
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if binomial_cdf(k, n, mid) > alpha else (low, mid)
    return high
