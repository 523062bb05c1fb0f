"""Tail probabilities for arrays of test statistics, in NumPy."""

from __future__ import annotations

import math

import numpy as np

_TINY = 1e-300
_PRECISE = 1e-15


def _log_gamma_step(a: np.ndarray) -> np.ndarray:
    """log(gamma(a + 1/2) / gamma(a)), without the cancellation of two large logarithms."""
    large = np.maximum(a, 50.0)
    series = 0.5 * np.log(large) - 1 / (8 * large) + 1 / (192 * large**3) - 1 / (640 * large**5)
    small = {v: math.lgamma(v + 0.5) - math.lgamma(v) for v in np.unique(a[a < 50.0]).tolist()}
    return np.array([small.get(v, s) for v, s in zip(a.tolist(), series.tolist(), strict=True)])


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The fraction of the incomplete beta function, which converges for x below (a + 1) / (a + b + 2)."""
    c = np.ones_like(x)
    d = 1.0 / np.where(np.abs(first := 1.0 - (a + b) * x / (a + 1.0)) < _TINY, _TINY, first)
    total, m = d.copy(), 1
    while True:
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        change = np.ones_like(x)
        for term in (even, odd):
            d = 1.0 + term * d
            c = 1.0 + term / c
            d = 1.0 / np.where(np.abs(d) < _TINY, _TINY, d)
            c = np.where(np.abs(c) < _TINY, _TINY, c)
            change = c * d
            total *= change
        if np.all(np.abs(change - 1.0) < _PRECISE * 4):
            return total
        m += 1


def correlation_p_value(r: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided p-value of correlations ``r`` with ``df`` degrees of freedom.

    It is Student's t tail at t = r sqrt(df / (1 - r^2)), which equals the
    regularized incomplete beta function at 1 - r^2 with parameters df/2 and 1/2.
    """
    r, a = np.minimum(np.abs(np.asarray(r, float)), 1.0), np.asarray(df, float) / 2
    if not r.size:
        return np.zeros(0)
    b, x, y = np.full_like(a, 0.5), (1 - r) * (1 + r), r * r
    with np.errstate(divide="ignore"):
        front = np.exp(_log_gamma_step(a) - 0.5 * math.log(math.pi) + a * np.log(x) + 0.5 * np.log(y))
    low = x < (a + 1) / (a + b + 2)
    p = np.ones_like(x)
    if low.any():
        p[low] = front[low] * _continued_fraction(a[low], b[low], x[low]) / a[low]
    if (~low).any():
        p[~low] = 1.0 - front[~low] * _continued_fraction(b[~low], a[~low], y[~low]) / b[~low]
    return np.clip(p, 0.0, 1.0)
