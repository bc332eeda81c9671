"""Numeric kernels run inside tasks on one ticker-day at a time (numpy).

Gaussian smoothing uses the normalised kernel exp(-j^2 / (2 s^2)) over
j = -R..R with R = floor(4 s + 0.5), and reflects indices at the edges
(index -1 reads 0, index n reads n - 1).
"""

from __future__ import annotations

import functools
import math

import numpy as np

# Gaussian widths of the smoothing features: 2..10, 16 and 20.
SMOOTHING_SIGMAS = [2, 3, 4, 5, 6, 7, 8, 9, 10, 16, 20]


def gaussian_radius(sigma: float, truncate: float = 4.0) -> int:
    return int(math.floor(truncate * sigma + 0.5))


def gaussian_weights(sigma: float, truncate: float = 4.0) -> np.ndarray:
    radius = gaussian_radius(sigma, truncate)
    j = np.arange(-radius, radius + 1, dtype=np.float64)
    w = np.exp(-(j * j) / (2.0 * sigma * sigma))
    return w / w.sum()


def reflect_index(k: np.ndarray, n) -> np.ndarray:
    """Map any integer index into [0, n) by whole-sample reflection."""
    n = np.asarray(n)
    m = np.mod(k, 2 * n)
    return np.where(m >= n, 2 * n - 1 - m, m)


def gaussian_smooth(x: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian filter of a whole series with reflected edges."""
    n = len(x)
    if n == 0:
        return np.array([], dtype=np.float64)
    w = gaussian_weights(sigma)
    radius = (len(w) - 1) // 2
    padded = x[reflect_index(np.arange(-radius, n + radius), n)]
    return np.convolve(padded, w[::-1], mode="valid")


@functools.lru_cache(maxsize=32)
def _places_before(radius: int, size: int) -> np.ndarray:
    """Per length 1..size of a series, the places that a filter around its last value reads."""
    lengths = np.arange(1, size + 1)[:, None]
    return reflect_index(lengths - 1 + np.arange(-radius, radius + 1)[None, :], lengths)


def gaussian_causal(x: np.ndarray, sigma: float) -> np.ndarray:
    """Value i = last element of the filter applied to x[0..i-1] alone; NaN at 0."""
    n = len(x)
    out = np.full(n, np.nan)
    if n < 2:
        return out
    w = gaussian_weights(sigma)
    radius = (len(w) - 1) // 2
    # The places depend on the length alone, so days share them; sizes are rounded up for that.
    out[1:] = x[_places_before(radius, 1 << (n - 1).bit_length())[:n - 1]] @ w
    return out


def _normal_cdf(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def tail_blend_weights(n_tail: int = 16, first_mu: float = 2.0, last_mu: float = 12.0,
                       n_bins: int = 9) -> np.ndarray:
    """Blend weights for the last `n_tail` rows (row 0 = the day's last row).

    Row r uses a normal distribution N(mu_r, 1), mu_r evenly spaced from
    `first_mu` to `last_mu`.  Bin b (width 1, b = 0..n_bins-1) gets weight
    b * P(b <= N < b + 1), normalised over all bins; bins 1..n_bins-1 weight
    the smoothings of sigma 2..n_bins.  These are the expected values of the
    histogram-based weights a sampled version would draw.
    """
    mus = np.linspace(first_mu, last_mu, n_tail)
    table = np.zeros((n_tail, n_bins - 1))
    for r, mu in enumerate(mus):
        mass = np.array([b * (_normal_cdf(b + 1 - mu) - _normal_cdf(b - mu)) for b in range(n_bins)])
        table[r] = (mass / mass.sum())[1:]
    return table
