"""Upper tail of the F distribution, for ANOVA p-values.

Spark SQL has no F distribution, so the p-values of the feature slots are
computed with NumPy over the small per-slot score table (one row per slot).
The p-value is ``1 - cdf`` in double precision. That subtraction matters: very
strong features all get a p-value of exactly 0 and then tie, which the
selection breaks by slot order.
"""

from __future__ import annotations

import math

import numpy as np

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _log_gamma_ratio(small: np.ndarray, large: np.ndarray) -> np.ndarray:
    """``log(gamma(small + large) / gamma(large))``; large values take Stirling's series, where the difference keeps its digits."""
    def rest(z: np.ndarray) -> np.ndarray:
        return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)

    both = small + large
    series = (large - 0.5) * np.log1p(small / large) + small * (np.log(both) - 1) + rest(both) - rest(large)
    return np.where(large > 100, series, _log_gamma(both) - _log_gamma(large))


def _fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """The continued fraction of the incomplete beta function (DLMF 8.17.22), cut at ``depth`` and worked out from its end."""
    value = np.ones_like(x)
    for m in range(depth, -1, -1):
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1 + odd / value
        if m:
            even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            value = 1 + even / value
    return 1 / value


def incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray, rest: np.ndarray | None = None) -> np.ndarray:
    """The regularised incomplete beta function for ``0 < x < 1`` and positive ``a`` and ``b``.

    ``rest`` is ``1 - x``. Give it if it is known better than from ``x``, which has few of its digits near 1.
    """
    rest = 1 - x if rest is None else rest
    # The fraction converges fast below this point; above it, the function's mirror image is used.
    mirrored = x > (a + 1) / (a + b + 2)
    small = np.minimum(a, b)
    log_x = np.where(x < rest, np.log(x), np.log1p(-rest))
    log_rest = np.where(x < rest, np.log1p(-x), np.log(rest))
    scale = np.exp(a * log_x + b * log_rest + _log_gamma_ratio(small, np.maximum(a, b)) - _log_gamma(small))
    x, a, b = np.where(mirrored, rest, x), np.where(mirrored, b, a), np.where(mirrored, a, b)
    scale = scale / a
    depth, before, now = 32, np.zeros_like(x), _fraction(x, a, b, 16)
    while not np.allclose(before, now, rtol=1e-14, atol=0):
        before, now, depth = now, _fraction(x, a, b, depth), 2 * depth
    return np.where(mirrored, 1 - scale * now, scale * now)


def f_upper_tail_values(f: np.ndarray, d1: np.ndarray, d2: np.ndarray) -> np.ndarray:
    """``1 - CDF(f)`` of F(d1, d2); NaN when f or a degree of freedom is invalid."""
    f, d1, d2 = (np.asarray(v, dtype=float) for v in (f, d1, d2))
    tail = np.where(np.isnan(f) | ~(d1 > 0) | ~(d2 > 0), np.nan, np.where(f > 0, 0.0, 1.0))
    with np.errstate(invalid="ignore", over="ignore"):
        x, rest = d1 * f / (d2 + d1 * f), d2 / (d2 + d1 * f)
    inner = (tail == 0) & (x < 1)
    if inner.any():
        tail[inner] = 1 - incomplete_beta(x[inner], d1[inner] / 2, d2[inner] / 2, rest[inner])
    return tail
