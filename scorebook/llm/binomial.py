"""Exact binomial probabilities and confidence bounds."""

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return P(X <= successes) for X ~ Binomial(trials, rate)."""
    if successes >= trials or (rate <= 0 and successes >= 0):
        return 1.0
    if successes < 0 or rate >= 1:
        return 0.0
    counts = np.arange(successes + 1)
    log_coeffs = np.concatenate(
        ([0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:])))
    )
    log_pmf = log_coeffs + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
    return min(1.0, float(np.exp(log_pmf).sum()))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence `1 - alpha`."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        if binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
