"""The exact binomial tail, also for very many draws."""

from __future__ import annotations

import math
from functools import lru_cache


def _stirling_error(n: float) -> float:
    """What Stirling's formula misses of ln n!."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)) / n


def _deviance(x: float, mean: float) -> float:
    """x ln(x / mean) + mean - x without cancellation where x is near the mean."""
    t = (x - mean) / mean
    if abs(t) > 0.1:
        return x * math.log(x / mean) + mean - x
    return mean * sum((-t) ** j / (j * (j - 1)) for j in range(2, 18))


def exactly(k: int, n: int, p: float) -> float:
    """The probability of ``k`` successes in ``n`` draws."""
    if k in (0, n):
        return math.exp(n * (math.log1p(-p) if k == 0 else math.log(p)))
    parts = _stirling_error(n) - _stirling_error(k) - _stirling_error(n - k) - _deviance(k, n * p) - _deviance(n - k, n * (1 - p))
    return math.exp(parts) * math.sqrt(n / (2 * math.pi * k * (n - k)))


@lru_cache(maxsize=100_000)
def at_least(k: int, n: int, p: float) -> float:
    """The probability of ``k`` or more successes in ``n`` draws that each succeed with ``p``.

    Adds the terms away from the mean, which shrink quickly; below the mean those are the
    terms of fewer than ``k`` successes.
    """
    if k <= 0 or p >= 1:
        return 1.0
    if p <= 0:
        return 0.0
    odds, above = p / (1 - p), k > n * p
    i = k if above else k - 1
    term = total = exactly(i, n, p)
    while term > total * 1e-17 and (i < n if above else i > 0):
        term *= (n - i) / (i + 1) * odds if above else i / (n - i + 1) / odds
        total += term
        i += 1 if above else -1
    return min(1.0, total) if above else max(0.0, 1 - total)
