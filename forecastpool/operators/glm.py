"""Binomial GLM with an exponential-power link, fitted by distributed Newton steps.

Each iteration is one pass over the forecast table. Every task turns its Arrow batches
into partial sums - score vector, Fisher and observed information, log likelihood and the moments of
the information columns - for every *training set* at once (for instance the ten sets
"all rows outside fold q"), and Spark adds them up with a grouped sum. Only these small
sums reach the driver, which solves one (k+1)x(k+1) system per set. Sets converge
independently; passes continue only for the ones still moving.

The information transform of each expert, x = G^-1_{k,v}(p), is applied inside the pass
with the set's own variances, so a row serves all the sets it belongs to without being
copied once per set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exppower import ExpPower, noisy_quantile


@dataclass(frozen=True)
class TrainingSet:
    """Rows whose fold differs from ``exclude_fold`` (all rows when None), transformed
    with power ``power`` and per-expert variances ``variances``."""

    key: int
    exclude_fold: int | None
    variances: tuple[float, ...]


@dataclass
class GLMFit:
    key: int
    power: float
    coefficients: np.ndarray
    fit_intercept: bool
    deviance: float
    n: int
    positives: float
    fisher: np.ndarray
    observed: np.ndarray
    x_mean: np.ndarray
    x_cov: np.ndarray
    iterations: int
    converged: bool
    variances: tuple[float, ...] = field(default_factory=tuple)

    @property
    def intercept(self) -> float:
        return float(self.coefficients[0]) if self.fit_intercept else 0.0

    @property
    def slopes(self) -> np.ndarray:
        return self.coefficients[1:] if self.fit_intercept else self.coefficients

    def std_errors(self, observed: bool = False) -> np.ndarray:
        info = self.observed if observed else self.fisher
        return np.sqrt(np.diag(np.linalg.inv(info)))

    @property
    def null_deviance(self) -> float:
        m = self.positives / self.n
        if m <= 0 or m >= 1:
            return 0.0
        return -2.0 * (self.positives * math.log(m) + (self.n - self.positives) * math.log(1 - m))


def information_matrix(p: np.ndarray, power: float, variances: Sequence[float]) -> np.ndarray:
    """x_ij = G^-1_{k, v_j}(p_ij) for a block of forecasts (rows x experts)."""
    cols = [noisy_quantile(power, float(v), p[:, j]) for j, v in enumerate(variances)]
    return np.column_stack(cols) if cols else np.empty((p.shape[0], 0))


class _Information:
    """Information columns of a block of forecasts, each worked out once for all training sets that share its variance.

    Forecasts are looked up in ascending order, which reads the tables of quantiles from one end to the other.
    """

    def __init__(self, p: np.ndarray, power: float):
        self.power, self.columns = power, {}
        order = p.argsort(axis=0)
        self.ranked = np.take_along_axis(p, order, axis=0).T.copy()
        self.rank = np.empty_like(order.T)
        np.put_along_axis(self.rank, order.T, np.arange(len(p))[None, :], axis=1)

    def matrix(self, variances: Sequence[float]) -> np.ndarray:
        for at in enumerate(variances):
            if at not in self.columns:
                self.columns[at] = noisy_quantile(self.power, at[1], self.ranked[at[0]])[self.rank[at[0]]]
        return np.column_stack([self.columns[at] for at in enumerate(variances)])


def _set_stats(x: np.ndarray, y: np.ndarray, law: ExpPower, beta: np.ndarray, fit_intercept: bool):
    design = np.column_stack([np.ones(len(y)), x]) if fit_intercept else x
    eta = design @ beta
    log_mu, log_one_minus, r1, r0 = law.link(eta)
    score_w = y * r1 - (1.0 - y) * r0
    weight = r1 * r0
    u = design.T @ score_w
    info = (design * weight[:, None]).T @ design
    loglik = float(np.sum(y * log_mu + (1.0 - y) * log_one_minus))
    slope = np.sign(eta) * np.abs(eta) ** (law.k - 1.0)
    h = np.where(y > 0, r1 * (slope + r1), r0 * (r0 - slope))
    obs = (design * h[:, None]).T @ design
    return u, info, loglik, obs


def _pass(
    df: DataFrame,
    experts: Sequence[str],
    label: str,
    fold: str | None,
    power: float,
    sets: Sequence[TrainingSet],
    betas: dict[int, np.ndarray],
    fit_intercept: bool,
) -> dict[int, dict[str, np.ndarray]]:
    m = len(experts)
    d = m + int(fit_intercept)
    n_stats = 3 + d + 2 * d * d + m + m * m
    plan = [(s.key, s.exclude_fold, tuple(float(v) for v in s.variances), np.asarray(betas[s.key], dtype=float)) for s in sets]
    cols = list(experts)

    def partial_sums(batches):
        law = ExpPower(power)
        acc = {key: np.zeros(n_stats) for key, *_ in plan}
        for pdf in batches:
            if pdf.empty:
                continue
            p_all = pdf[cols].to_numpy(dtype=float)
            y_all = pdf[label].to_numpy(dtype=float)
            f_all = pdf[fold].to_numpy() if fold else None
            information = _Information(p_all, power)
            for key, excl, variances, beta in plan:
                x, y = information.matrix(variances), y_all
                if excl is not None:
                    keep = f_all != excl
                    x, y = x[keep], y[keep]
                if len(y) == 0:
                    continue
                u, info, loglik, obs = _set_stats(x, y, law, beta, fit_intercept)
                acc[key] += np.concatenate([[len(y), y.sum(), loglik], u, info.ravel(), obs.ravel(), x.sum(axis=0), (x.T @ x).ravel()])
        keys, idx, vals = [], [], []
        for key, vec in acc.items():
            keys.extend([key] * n_stats)
            idx.extend(range(n_stats))
            vals.extend(vec.tolist())
        yield pd.DataFrame({"key": np.asarray(keys, dtype="int32"), "idx": np.asarray(idx, dtype="int32"), "value": vals})

    needed = [*experts, label] + ([fold] if fold else [])
    sums = (
        df.select(*needed)
        .mapInPandas(partial_sums, "key int, idx int, value double")
        .groupBy("key", "idx")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    out = {s.key: np.zeros(n_stats) for s in sets}
    for r in sums:
        out[r["key"]][r["idx"]] = r["value"]
    result = {}
    for key, vec in out.items():
        pos = 0

        def take(size, shape=None):
            nonlocal pos
            chunk = vec[pos : pos + size]
            pos += size
            return chunk.reshape(shape) if shape else chunk

        n, ysum, loglik = take(3)
        u = take(d)
        info = take(d * d, (d, d))
        obs = take(d * d, (d, d))
        xs = take(m)
        xx = take(m * m, (m, m))
        result[key] = {"n": n, "ysum": ysum, "loglik": loglik, "u": u, "info": info, "obs": obs, "xs": xs, "xx": xx}
    return result


def fit_link_glm(
    df: DataFrame,
    experts: Sequence[str],
    power: float,
    sets: Sequence[TrainingSet],
    label: str = "y",
    fold: str | None = "fold",
    fit_intercept: bool = True,
    start: dict[int, np.ndarray] | None = None,
    max_iter: int = 25,
    tol: float = 1e-14,
) -> dict[int, GLMFit]:
    """Maximum-likelihood fit of P(y=1) = F_k(b_0 + sum b_i x_i) for every training set.

    Newton steps, halved whenever the deviance rises; convergence when the next step would change
    the deviance by less than its share ``tol``. The error left is about the square of that step. Returns one :class:`GLMFit` per set. A set
    that does not converge, as when its forecasts separate the outcomes, is an error.
    """
    d = len(experts) + int(fit_intercept)
    betas = {}
    for s in sets:
        b = None if start is None else start.get(s.key)
        betas[s.key] = np.zeros(d) if b is None else np.asarray(b, dtype=float).copy()
    previous = {s.key: None for s in sets}
    last_dev = {s.key: None for s in sets}
    halvings = {s.key: 0 for s in sets}
    iterations = {s.key: 0 for s in sets}
    done: dict[int, GLMFit] = {}
    by_key = {s.key: s for s in sets}
    active = [s.key for s in sets]
    for _ in range(max_iter * 4):
        if not active:
            break
        stats = _pass(df, experts, label, fold, power, [by_key[k] for k in active], betas, fit_intercept)
        still = []
        for key in active:
            st = stats[key]
            dev = -2.0 * st["loglik"]
            old = last_dev[key]
            if old is not None and (not math.isfinite(dev) or dev > old * (1 + 1e-12) + 1e-12) and halvings[key] < 30:
                betas[key] = (betas[key] + previous[key]) / 2.0
                halvings[key] += 1
                still.append(key)
                continue
            step = _step(st)
            converged = abs(float(st["u"] @ step)) / (abs(dev) + 0.1) < tol
            if not converged and (halvings[key] >= 30 or iterations[key] >= max_iter):
                raise RuntimeError(f"training set {key} has no maximum within {max_iter} steps at power {power}: do its forecasts separate the outcomes?")
            halvings[key] = 0
            if converged:
                # The last step is already known; taking it costs no pass.
                done[key] = _finish(key, power, betas[key] + step, fit_intercept, dev, st, iterations[key], converged, by_key[key])
                continue
            previous[key] = betas[key].copy()
            last_dev[key] = dev
            betas[key] = betas[key] + step
            iterations[key] += 1
            still.append(key)
        active = still
    for key in active:
        raise RuntimeError(f"fit of training set {key} did not finish")
    return done


def _step(sums: dict[str, np.ndarray]) -> np.ndarray:
    """The Newton step, or the Fisher scoring step where the observed information does not lead upwards."""
    for info in (sums["obs"], sums["info"]):
        try:
            np.linalg.cholesky(info)
            return np.linalg.solve(info, sums["u"])
        except np.linalg.LinAlgError:
            continue
    return np.linalg.lstsq(sums["info"], sums["u"], rcond=None)[0]


def _finish(key, power, beta, fit_intercept, dev, st, iterations, converged, tset) -> GLMFit:
    n = st["n"]
    mean = st["xs"] / n
    cov = (st["xx"] - n * np.outer(mean, mean)) / (n - 1)
    return GLMFit(
        key=key, power=power, coefficients=beta.copy(), fit_intercept=fit_intercept, deviance=float(dev), n=int(round(n)),
        positives=float(st["ysum"]), fisher=st["info"], observed=st["obs"], x_mean=mean, x_cov=cov,
        iterations=iterations, converged=converged, variances=tuple(tset.variances),
    )
