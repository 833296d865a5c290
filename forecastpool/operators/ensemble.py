"""Pooling of expert forecasts with an exponential-power GLM on noise-corrected information.

Each expert's forecast p_i is mapped to information x_i = G^-1_{k,v_i}(p_i), where v_i is
the variance of the noise in that expert's information not shared with the others. The
pool is P(y=1) = F_k(b_0 + sum b_i x_i). The variances are found by walking up a grid of
powers: at each power the GLM is fitted with the previous step's variances, and the new
v_i is the residual variance of the regression of the other experts' weighted terms on
expert i's term. All training sets (for instance the ten "rows outside fold q") take each
step together, in the same passes over the data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exppower import ExpPower, noisy_cdf, noisy_quantile
from .glm import GLMFit, TrainingSet, fit_link_glm
from .repair import RepairModel

PRIOR_EPS = 1e-9
# When a fit on the way up the powers has converged: its last step leaves an error of about this share.
PATH_TOL = 1e-10


def power_grid(start: float, stop: float, step: float) -> list[float]:
    count = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 10) for i in range(count)]


def prepared(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Narrow, cached copy with enough partitions that every pass runs in parallel."""
    spark = df.sparkSession
    narrow = df.select(*columns)
    target = spark.sparkContext.defaultParallelism
    if narrow.rdd.getNumPartitions() < target:
        narrow = narrow.repartition(target)
    return narrow.persist()


def term_variances(fit: GLMFit) -> tuple[float, np.ndarray]:
    """v_0 = var(sum t_i) and v_i = RSS/(n-2) of sum_{j != i} t_j on t_i, with t_i = b_i x_i.

    Both come from C, the sample covariance of the terms: v_0 = sum C and
    v_i = (sum C - (sum_j C_ij)^2 / C_ii) (n - 1) / (n - 2).
    """
    b = fit.slopes
    c = b[:, None] * fit.x_cov * b[None, :]
    total = float(c.sum())
    row = c.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        v = (total - row**2 / np.diag(c)) * (fit.n - 1) / (fit.n - 2)
    return total, v


def implied_prior(power: float, fit: GLMFit, v: np.ndarray, v0: float, rescale: bool) -> tuple[float, float | None]:
    """Weight left for the prior, beta_0 = 1 - sum beta_i, and p_0 = G_{k,v_0}(b_0 / beta_0)."""
    b = fit.slopes
    weights = b / np.sqrt(1.0 + v) if rescale else b
    beta0 = float(1.0 - weights.sum())
    if abs(beta0) < PRIOR_EPS or not math.isfinite(beta0):
        return beta0, None
    return beta0, float(noisy_cdf(power, v0, np.array([fit.intercept / beta0]))[0])


@dataclass
class PathStep:
    key: int
    power: float
    v: np.ndarray
    v0: float
    coefficients: np.ndarray
    beta0: float
    p0: float | None


def variance_path(
    df: DataFrame,
    experts: Sequence[str],
    powers: Sequence[float],
    sets: Sequence[tuple[int, int | None]],
    label: str = "y",
    fold: str | None = "fold",
) -> list[PathStep]:
    """Walk the power grid for every training set (key, excluded fold) together.

    Coefficients change smoothly with the power, so each fit starts where the last ones point.
    """
    v = {key: np.zeros(len(experts)) for key, _ in sets}
    found: dict[int, list[np.ndarray]] = {key: [] for key, _ in sets}
    steps: list[PathStep] = []
    first = powers[0]
    for k in powers:
        tsets = [TrainingSet(key, excl, tuple(float(x) for x in v[key])) for key, excl in sets]
        start = {key: _continued(powers, found[key]) for key, _ in sets}
        fits = fit_link_glm(df, experts, k, tsets, label=label, fold=fold, start=start, tol=PATH_TOL)
        for key, _ in sets:
            fit = fits[key]
            v0, v_new = term_variances(fit)
            beta0, p0 = implied_prior(k, fit, v_new, v0, rescale=(k == first and k == 2))
            steps.append(PathStep(key, k, v_new, v0, fit.coefficients.copy(), beta0, p0))
            v[key] = v_new
            found[key].append(fit.coefficients)
    return steps


def _continued(powers: Sequence[float], found: Sequence[np.ndarray]) -> np.ndarray | None:
    """Coefficients at the next power, on the curve through those at the last ones."""
    if not found:
        return None
    at, last = len(found), range(max(0, len(found) - 3), len(found))
    share = lambda i: math.prod((powers[at] - powers[j]) / (powers[i] - powers[j]) for j in last if j != i)
    return sum(share(i) * found[i] for i in last)


def steps_at(steps: Sequence[PathStep], power: float) -> dict[int, PathStep]:
    found = {s.key: s for s in steps if abs(s.power - power) < 1e-9}
    if not found:
        raise ValueError(f"power {power} is not on the grid")
    return found


INSIDE_LOW = float(np.finfo(float).tiny)
INSIDE_HIGH = float(np.nextafter(1.0, 0.0))


def predict_column(
    columns: Sequence[str],
    power: float,
    params: dict,
    fit_intercept: bool = True,
    fold: str | None = None,
) -> F.Column:
    """p = F_k(b_0 + sum b_i G^-1_{k,v_i}(p_i)) as an Arrow-batched column.

    ``params`` maps a fold value (or None for one model) to (coefficients, variances);
    each row uses the parameters of its fold. The value of a row depends on that row and
    the parameters only, never on its batch.
    """
    cols = list(columns)
    table = {k: (np.asarray(b, dtype=float), tuple(float(x) for x in v)) for k, (b, v) in params.items()}

    @F.pandas_udf(T.DoubleType())
    def pooled(block: pd.DataFrame) -> pd.Series:
        law = ExpPower(power)
        p = block[cols].to_numpy(dtype=float)
        out = np.full(len(block), np.nan)
        keys = block["_fold"].to_numpy() if fold else None
        for key, (b, v) in table.items():
            rows = np.ones(len(block), dtype=bool) if fold is None else (keys == key)
            if not rows.any():
                continue
            x = np.column_stack([noisy_quantile(power, v[j], p[rows, j]) for j in range(len(cols))])
            eta = x @ (b[1:] if fit_intercept else b) + (b[0] if fit_intercept else 0.0)
            out[rows] = np.exp(law.log_cdf_pair(eta)[0])
        # The true probability is strictly inside (0, 1); where exp underflows or rounds
        # to 1, return the nearest double on the inside.
        return pd.Series(np.clip(out, INSIDE_LOW, INSIDE_HIGH))

    fields = [F.col(c) for c in cols]
    if fold:
        fields.append(F.col(fold).alias("_fold"))
    return pooled(F.struct(*fields))


@dataclass
class EnsembleModel:
    """A fitted pool: power, variances, coefficients (b_0 first) and the repair values."""

    power: float
    experts: list[str]
    variances: list[float]
    coefficients: list[float]
    repair: RepairModel

    def transform(self, df: DataFrame, out: str = "p_hat") -> DataFrame:
        repaired = self.repair.transform(df)
        col = predict_column(self.experts, self.power, {None: (self.coefficients, self.variances)})
        return repaired.withColumn(out, col)

    def to_json(self) -> str:
        return json.dumps(
            {
                "power": self.power,
                "experts": self.experts,
                "variances": self.variances,
                "coefficients": self.coefficients,
                "repair": json.loads(self.repair.to_json()),
            }
        )

    @staticmethod
    def from_json(text: str) -> "EnsembleModel":
        d = json.loads(text)
        return EnsembleModel(d["power"], d["experts"], d["variances"], d["coefficients"], RepairModel.from_json(json.dumps(d["repair"])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as one JSON text file through Spark, so any shared store works."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EnsembleModel":
        return EnsembleModel.from_json(spark.read.text(path).first()["value"])


def fit_ensemble(
    df: DataFrame,
    experts: Sequence[str],
    power: float,
    variances: Sequence[float],
    repair: RepairModel,
    label: str = "y",
    start: np.ndarray | None = None,
) -> tuple[EnsembleModel, GLMFit]:
    """Final fit on all rows of already repaired forecasts ``df`` at one power."""
    tset = TrainingSet(0, None, tuple(float(v) for v in variances))
    fit = fit_link_glm(df, experts, power, [tset], label=label, fold=None, start=None if start is None else {0: start})[0]
    model = EnsembleModel(float(power), list(experts), [float(v) for v in variances], [float(b) for b in fit.coefficients], repair)
    return model, fit
