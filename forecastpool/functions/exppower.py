"""Exponential-power law and its sum with Gaussian noise, vectorized with NumPy.

Used inside Arrow-batched tasks. With power k the density is
``f_k(x) = exp(-|x|^k / k) / (2 k^(1/k) Gamma(1 + 1/k))`` (k = 2 is the standard normal,
k = 1 the Laplace law) and the CDF is ``1/2 + sign(x)/2 P(1/k, |x|^k / k)`` with P the
regularized lower incomplete gamma function. Tails are kept in log space so that the
link can be evaluated far beyond the point where 1 - F underflows.

``G_{k,v}`` is the CDF of ``Z + sqrt(v) N`` with Z ~ F_k and N standard normal. It is
tabulated on a fixed grid (its size does not depend on the data) by convolving F_k with
a discretized Gaussian through an FFT; quantiles are read from the table by
interpolation. Tables are cached per (k, v) in each Python worker.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

_TINY = 1e-300
_LOG_HALF = math.log(0.5)
_GRID = 2**14 + 1
_CELLS = 2**13
# Tables that a worker keeps: those of three experts and ten training sets at one power, and some more.
_KEPT = 64
# Below this probability the rounding of the convolution shows.
_FAR = 1e-10


def _log1mexp(lv: np.ndarray) -> np.ndarray:
    """log(1 - exp(lv)) for lv <= 0, accurate at both ends."""
    lv = np.minimum(lv, 0.0)
    with np.errstate(divide="ignore"):
        return np.where(lv > -0.6931471805599453, np.log(-np.expm1(lv)), np.log1p(-np.exp(lv)))


def _log_p_series(a: float, x: np.ndarray) -> np.ndarray:
    # Each element stops on its own, so a value never depends on its batch-mates.
    term = np.ones_like(x)
    total = np.ones_like(x)
    active = np.ones(x.shape, dtype=bool)
    for n in range(1, 2000):
        term = np.where(active, term * x / (a + n), term)
        total = np.where(active, total + term, total)
        active = active & (term > total * 1e-17)
        if not active.any():
            break
    return a * np.log(x) - x - math.lgamma(a + 1.0) + np.log(total)


def _log_q_fraction(a: float, x: np.ndarray) -> np.ndarray:
    b = x + 1.0 - a
    c = np.full_like(x, 1.0 / _TINY)
    d = 1.0 / b
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for i in range(1, 2000):
        an = -i * (i - a)
        b = b + 2.0
        d_new = an * d + b
        d_new = np.where(np.abs(d_new) < _TINY, _TINY, d_new)
        c_new = b + an / c
        c_new = np.where(np.abs(c_new) < _TINY, _TINY, c_new)
        d_new = 1.0 / d_new
        delta = d_new * c_new
        d = np.where(active, d_new, d)
        c = np.where(active, c_new, c)
        h = np.where(active, h * delta, h)
        active = active & (np.abs(delta - 1.0) >= 1e-15)
        if not active.any():
            break
    return -x + a * np.log(x) - math.lgamma(a) + np.log(h)


def log_gamma_pq(a: float, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log P(a, x), log Q(a, x)) of the regularized incomplete gamma functions, x >= 0."""
    x = np.asarray(x, dtype=float)
    logp = np.full(x.shape, -np.inf)
    logq = np.zeros(x.shape)
    small = (x > 0) & (x < a + 1.0)
    large = x >= a + 1.0
    if small.any():
        lp = _log_p_series(a, x[small])
        logp[small] = lp
        logq[small] = _log1mexp(lp)
    if large.any():
        lq = _log_q_fraction(a, x[large])
        logq[large] = lq
        logp[large] = _log1mexp(lq)
    return logp, logq


class ExpPower:
    """The exponential-power law of power k with unit scale."""

    def __init__(self, k: float):
        if k <= 0:
            raise ValueError("power must be positive")
        self.k = float(k)
        self.a = 1.0 / self.k
        self.log_norm = math.log(2.0) + math.log(self.k) / self.k + math.lgamma(1.0 + 1.0 / self.k)

    def log_pdf(self, x: np.ndarray) -> np.ndarray:
        return -np.abs(x) ** self.k / self.k - self.log_norm

    def pdf(self, x: np.ndarray) -> np.ndarray:
        return np.exp(self.log_pdf(x))

    def log_cdf_pair(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log F(x), log F(-x)) = (log mu, log(1 - mu)) from one incomplete-gamma call."""
        x = np.asarray(x, dtype=float)
        s = np.abs(x) ** self.k / self.k
        _, lq = log_gamma_pq(self.a, s)
        tail = _LOG_HALF + lq
        body = np.log1p(-0.5 * np.exp(lq))
        neg = x < 0
        return np.where(neg, tail, body), np.where(neg, body, tail)

    def link(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log F(x), log F(-x), f(x) / F(x) and f(x) / F(-x), to about 12 digits, from a table of cubics.

        Fits evaluate these for every row and training set in every pass. Values beyond the table are exact.
        """
        x = np.asarray(x, dtype=float)
        tail, rate = self._tail(np.abs(x))
        share = np.exp(tail)
        body, other = np.log1p(-share), rate * share / (1.0 - share)
        neg = x < 0
        return np.where(neg, tail, body), np.where(neg, body, tail), np.where(neg, rate, other), np.where(neg, other, rate)

    def _tail(self, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log F(-t) and f(t) / F(-t) for t >= 0."""
        # Below power 2 the law is too sharp at 0 for cubics.
        if self.k < 2:
            return self._exact_tail(t)
        width, cubics = _tail_cubics(self.k)
        place = t / width
        inside = place < _CELLS
        place = np.where(inside, place, 0.0)
        cell = place.astype(np.int64)
        u = place - cell
        a, b, c, d = cubics.take(cell, axis=0).T
        tail = a + u * (b + u * (c + u * d))
        rate = (b + u * (2.0 * c + 3.0 * u * d)) / -width
        if not inside.all():
            tail[~inside], rate[~inside] = self._exact_tail(t[~inside])
        return tail, rate

    def _exact_tail(self, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tail = self.log_cdf_pair(-t)[0]
        return tail, np.exp(self.log_pdf(t) - tail)

    def cdf(self, x: np.ndarray) -> np.ndarray:
        return np.exp(self.log_cdf_pair(x)[0])

    def quantile(self, p: np.ndarray) -> np.ndarray:
        """F^-1(p) for 0 < p < 1 by Newton steps on log F from a tabulated start."""
        p = np.asarray(p, dtype=float)
        tail = np.minimum(p, 1.0 - p)
        with np.errstate(divide="ignore"):
            target = np.log(tail)
        grid_t, grid_log = _quantile_start(self.k)
        t = np.interp(target, grid_log, grid_t)
        for _ in range(3):
            lf, rate = self._tail(-t)
            step = (lf - target) / rate
            t = np.minimum(t - np.where(np.isfinite(step), step, 0.0), 0.0)
        active = np.ones(t.shape, dtype=bool)
        for _ in range(8):
            lf, _ = self.log_cdf_pair(t)
            step = (lf - target) / np.exp(self.log_pdf(t) - lf)
            step = np.where(np.isfinite(step) & active, step, 0.0)
            t = np.minimum(t - step, 0.0)
            # The error after a step is about the step's square.
            active = active & (np.abs(step) > 1e-9 * np.maximum(1.0, np.abs(t)))
            if not active.any():
                break
        out = np.where(p < 0.5, t, -t)
        out = np.where(p == 0.5, 0.0, out)
        out = np.where(p <= 0, -np.inf, out)
        out = np.where(p >= 1, np.inf, out)
        return np.where(np.isnan(p), np.nan, out)


@lru_cache(maxsize=64)
def _quantile_start(k: float) -> tuple[np.ndarray, np.ndarray]:
    law = ExpPower(k)
    reach = (700.0 * k) ** (1.0 / k)
    t = np.linspace(-reach, 0.0, 4097)
    lf, _ = law.log_cdf_pair(t)
    return t, lf


@lru_cache(maxsize=64)
def _tail_cubics(k: float) -> tuple[float, np.ndarray]:
    """Width of a cell, and per cell the cubic that meets log F(-t) and its slope at both ends; F(-t) falls to about exp(-80)."""
    t = np.linspace(0.0, (80.0 * k) ** (1.0 / k), _CELLS + 1)
    width = float(t[1])
    value, rate = ExpPower(k)._exact_tail(t)
    rise, first, last = np.diff(value), -width * rate[:-1], -width * rate[1:]
    return width, np.column_stack([value[:-1], first, 3.0 * rise - 2.0 * first - last, first + last - 2.0 * rise])


@lru_cache(maxsize=8)
def _base_grid(k: float) -> tuple[np.ndarray, np.ndarray]:
    """F_k on a fixed grid over [-T, T]; F_k(-T) is about exp(-40)."""
    reach = (40.0 * k) ** (1.0 / k)
    x = np.linspace(-reach, reach, _GRID)
    return x, ExpPower(k).cdf(x)


@lru_cache(maxsize=4)
def noisy_table(k: float, v: float) -> tuple[np.ndarray, np.ndarray]:
    """Grid x and G_{k,v}(x), nondecreasing, on a grid whose size depends on k and v only.

    The grid of F_k is shared by all variances; each variance costs one FFT convolution
    with a Gaussian kernel truncated at 9 standard deviations.
    """
    x, F = _base_grid(k)
    s = math.sqrt(max(v, 0.0))
    h = x[1] - x[0]
    half = int(math.ceil(9.0 * s / h))
    if half < 1:
        return x, F
    offsets = np.arange(-half, half + 1) * h
    w = np.exp(-0.5 * (offsets / s) ** 2)
    w /= w.sum()
    padded = np.concatenate([np.zeros(2 * half), F, np.ones(2 * half)])
    size = 1 << int(math.ceil(math.log2(len(padded) + len(w) - 1)))
    full = np.fft.irfft(np.fft.rfft(padded, size) * np.fft.rfft(w, size), size)
    count = len(F) + 2 * half
    G = full[2 * half : 2 * half + count]
    grid = x[0] - half * h + np.arange(count) * h
    G = np.clip(np.maximum.accumulate(G), 0.0, 1.0)
    return grid, G


def noisy_cdf(k: float, v: float, x: np.ndarray) -> np.ndarray:
    """G_{k,v}(x); exact when v = 0."""
    x = np.asarray(x, dtype=float)
    if v <= 0:
        return ExpPower(k).cdf(x)
    grid, G = noisy_table(float(k), float(v))
    return np.interp(x, grid, G)


@lru_cache(maxsize=_KEPT)
def _inverse_table(k: float, v: float) -> tuple[np.ndarray, np.ndarray]:
    grid, G = noisy_table(k, v)
    values, first = np.unique(G, return_index=True)
    return values, grid[first]


@lru_cache(maxsize=_KEPT)
def _tail_table(k: float, v: float) -> tuple[np.ndarray, np.ndarray]:
    """log G_{k,v}(x) and x, far below the median, for probabilities down to the least double.

    The convolution is summed in log space, over 39 standard deviations of the noise.
    """
    s = math.sqrt(v)
    noise = np.linspace(-39.0, 39.0, 2049)
    weights = -0.5 * noise**2
    weights -= np.log(np.exp(weights).sum())
    values, xs = _inverse_table(k, v)
    start = float(np.interp(10 * _FAR, values, xs))
    x = np.linspace(start - (745.0 * k) ** (1.0 / k) - 39.0 * s, start, 1025)
    terms = ExpPower(k).log_cdf_pair(x[:, None] - s * noise)[0] + weights
    top = terms.max(axis=1)
    logs = top + np.log(np.exp(terms - top[:, None]).sum(axis=1))
    # Shifted by the interpolation error, so that both tables meet and quantiles never fall.
    return logs, x + np.interp(_FAR, values, xs) - np.interp(math.log(_FAR), logs, x)


def noisy_quantile(k: float, v: float, p: np.ndarray) -> np.ndarray:
    """G^-1_{k,v}(p); exact when v = 0, else read from a table, in log space far out."""
    p = np.asarray(p, dtype=float)
    if v <= 0:
        return ExpPower(k).quantile(p)
    values, xs = _inverse_table(float(k), float(v))
    out = np.interp(p, values, xs)
    for far, tail, sign in (((p > 0) & (p < _FAR), p, 1), ((p < 1) & (1 - p < _FAR), 1 - p, -1)):
        if far.any():
            logs, at = _tail_table(float(k), float(v))
            out[far] = sign * np.interp(np.log(tail[far]), logs, at)
    return out
