"""Exact binomial tests and confidence bounds."""

import math

import numpy as np

# Terms more than this many standard deviations below the last one are negligible in double precision.
_TAIL_CUTOFF = 40


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``failures`` in ``trials``, given a failure ``rate`` in (0, 1)."""
    if failures >= trials:
        return 1.0
    if failures > trials * rate:
        return 1 - binomial_cdf(trials - failures - 1, trials, 1 - rate)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    last_term = math.exp(
        log_coefficient
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    counts = np.arange(
        failures,
        max(failures - _TAIL_CUTOFF * math.isqrt(trials) - _TAIL_CUTOFF, 0),
        -1,
    )
    return last_term * (
        1 + float(np.cumprod(counts / (trials - counts + 1) * (1 - rate) / rate).sum())
    )


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(failures, trials, mid) > alpha else (low, mid)
        )
    return high
