"""Forecast-combination jobs: information transform, GLM fits, variance paths, the
cross-validated scoreboard of six forecasts, the final pool and its diagnostics."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import EXPERTS
from ..functions.exppower import noisy_cdf, noisy_quantile
from ..operators import scoring
from ..operators.ensemble import (
    EnsembleModel,
    fit_ensemble,
    implied_prior,
    power_grid,
    predict_column,
    prepared,
    steps_at,
    term_variances,
    variance_path,
)
from ..operators.glm import TrainingSet, fit_link_glm
from ..operators.ranking import running_totals
from ..operators.repair import fit_repair
from ..session import new_output_dir, shared_dir
from ..sources.files import lookup_variances, read_variance_grids, write_predictions, write_variance_grids
from ..sources.tables import read_table
from .forecast_scores import FORECASTS, NEW_FORECASTS, forecasts, with_mean_pool

FOLDS = tuple(range(1, 11))
FOLD_POWERS = power_grid(2.0, 6.0, 0.25)
FULL_POWERS = power_grid(2.0, 4.5, 0.25)
CHOSEN_POWER = 4.25


class Study:
    """Repaired, cached forecast table with the expensive steps computed once on demand."""

    def __init__(
        self, spark: SparkSession, data_dir: str | None, table: str = FORECASTS, experts=EXPERTS, label: str = "y", key: str = "row_id",
        frame: DataFrame | None = None, fold_powers=FOLD_POWERS, full_powers=FULL_POWERS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.experts = list(experts)
        self.label = label
        self.key = key
        self.fold_powers = list(fold_powers)
        self.full_powers = list(full_powers)
        source = frame if frame is not None else read_table(spark, data_dir, table)
        raw = source.select(key, "fold", label, *self.experts)
        self.repair = fit_repair(raw, self.experts)
        self.table = prepared(self.repair.transform(raw), [key, "fold", label, *self.experts])
        self.folds = [r[0] for r in self.table.select("fold").distinct().orderBy("fold").collect()]
        self._fold_path = {}
        self._full_path = {}
        self._probit = None

    def fold_path(self, powers=None):
        powers = self.fold_powers if powers is None else powers
        key = tuple(powers)
        if key not in self._fold_path:
            sets = [(int(q), int(q)) for q in self.folds]
            self._fold_path[key] = variance_path(self.table, self.experts, powers, sets, self.label, "fold")
        return self._fold_path[key]

    def full_path(self, powers=None):
        powers = self.full_powers if powers is None else powers
        key = tuple(powers)
        if key not in self._full_path:
            self._full_path[key] = variance_path(self.table, self.experts, powers, [(0, None)], self.label, None)
        return self._full_path[key]

    def final_model(self, power=CHOSEN_POWER, powers=None):
        step = steps_at(self.full_path(powers), power)[0]
        return fit_ensemble(self.table, self.experts, power, step.v, self.repair, self.label, start=step.coefficients)

    def probit(self):
        """The probit benchmark of every fold, which no power changes."""
        if self._probit is None:
            sets = [TrainingSet(int(q), int(q), tuple(0.0 for _ in self.experts)) for q in self.folds]
            self._probit = fit_link_glm(self.table, self.experts, 2.0, sets, self.label, "fold", fit_intercept=False)
        return self._probit

    def cross_validated(self, power=CHOSEN_POWER, powers=None, grid_dir: str | None = None) -> DataFrame:
        """Held-out p_hat (fold variances at ``power``), p_prob_no_int and p_bar per row.

        ``grid_dir`` names a folder of saved variance grids to take the variances from,
        instead of walking up the powers again.
        """
        folds = [int(q) for q in self.folds]
        if grid_dir:
            saved = lookup_variances(read_variance_grids(self.spark, grid_dir, self.experts, folds), power, folds)
            variances, start = {q: [saved[q][e] for e in self.experts] for q in folds}, None
        else:
            at = steps_at(self.fold_path(powers), power)
            variances, start = {q: at[q].v for q in folds}, {q: at[q].coefficients for q in folds}
        sets = [TrainingSet(q, q, tuple(float(x) for x in variances[q])) for q in folds]
        pool = fit_link_glm(self.table, self.experts, power, sets, self.label, "fold", start=start)
        probit = self.probit()
        pool_params = {q: (pool[q].coefficients, pool[q].variances) for q in pool}
        probit_params = {q: (probit[q].coefficients, probit[q].variances) for q in probit}
        out = with_mean_pool(self.table, self.experts)
        out = out.withColumn("p_prob_no_int", predict_column(self.experts, 2.0, probit_params, fit_intercept=False, fold="fold"))
        out = out.withColumn("p_hat", predict_column(self.experts, power, pool_params, fold="fold"))
        return out

    def scoreboard(self, power=CHOSEN_POWER, models=None) -> DataFrame:
        """Scores of the named forecasts, or of all six, per fold and (as fold 0) on average."""
        shared_dir(self.spark)
        models = models or (*self.experts, "p_bar", "p_prob_no_int", "p_hat")
        # Kept, so that ranking and scoring do not pool the forecasts again.
        cv = self.cross_validated(power).select(self.key, "fold", self.label, *models).checkpoint(eager=True)
        long = scoring.long_forecasts(cv, models, keep=(self.key, "fold", self.label))
        per_fold = scoring.fold_scores(long, scoring.training_base_rates(self.table, "fold", self.label), label=self.label, key=self.key)
        means = scoring.scoreboard(per_fold).select(F.lit(0).alias("fold"), "model", "log_loss", "asym_score", "auc", "gini")
        return per_fold.unionByName(means)


def _none(x):
    return None if x is None or (isinstance(x, float) and not math.isfinite(x)) else float(x)


PATH_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("power", "v_rlr", "v_rf", "v_xgb", "v_0", "b_0", "b_rlr", "b_rf", "b_xgb", "beta_0", "p_0")]
)


def ensemble_variance_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power walk 2 to 4.5 on all labelled rows: variances, coefficients and implied prior."""
    study = Study(spark, data_dir)
    rows = [
        (s.power, *map(float, s.v), s.v0, *map(float, s.coefficients), s.beta0, _none(s.p0)) for s in study.full_path()
    ]
    return spark.createDataFrame(rows, PATH_SCHEMA)


FOLD_PATH_SCHEMA = T.StructType(
    [T.StructField("fold", T.IntegerType()), T.StructField("power", T.DoubleType())]
    + [T.StructField(n, T.DoubleType()) for n in ("v_rlr", "v_rf", "v_xgb", "p_0")]
)


def _fold_path_rows(study: Study):
    return [(int(s.key), s.power, *map(float, s.v), _none(s.p0)) for s in study.fold_path()]


def ensemble_variance_path_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power walk 2 to 6 once per fold, on the rows outside that fold."""
    return spark.createDataFrame(_fold_path_rows(Study(spark, data_dir)), FOLD_PATH_SCHEMA)


def variance_grid_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide power-by-fold grid per expert, then read the grids back."""
    path = spark.createDataFrame(_fold_path_rows(Study(spark, data_dir)), FOLD_PATH_SCHEMA)
    out = new_output_dir(spark, "variance-grids")
    write_variance_grids(path, out, EXPERTS, FOLDS)
    return read_variance_grids(spark, out, EXPERTS, FOLDS)


def ensemble_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    cv = Study(spark, data_dir).cross_validated()
    return cv.select("row_id", F.col("fold").cast("int"), F.col("y").cast("int"), "p_bar", "p_prob_no_int", "p_hat")


def ensemble_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).scoreboard()


def ensemble_expert_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the pool with all experts and without each, from variances and fits of the remaining ones alone."""
    parts = []
    for left_out in ("none", *EXPERTS):
        study = Study(spark, data_dir, experts=[e for e in EXPERTS if e != left_out])
        pooled = study.scoreboard(models=["p_hat"]).where("fold = 0")
        parts.append(pooled.select(F.lit(left_out).alias("left_out"), "log_loss", "asym_score", "auc", "gini").checkpoint())
        study.table.unpersist()
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def expert_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast and observed rate per tenth of each model's forecasts, from the lowest to the highest."""
    study = Study(spark, data_dir)
    models = (*study.experts, "p_bar", "p_prob_no_int", "p_hat")
    shared_dir(spark)
    long = scoring.long_forecasts(study.cross_validated().checkpoint(), models, keep=("row_id", "y"))
    ranked = running_totals(long.withColumn("_one", F.lit(1)), ["model"], [F.col("p").asc(), F.col("row_id").asc()], ["_one"])
    decile = F.floor(10 * (F.col("cum__one") - 1) / F.lit(study.table.count())) + 1
    return ranked.groupBy("model", decile.cast("int").alias("decile")).agg(
        F.count("*").alias("rows"), F.avg("p").alias("mean_forecast"), F.avg(F.col("y").cast("double")).alias("observed_rate"))


def ensemble_new_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final pool at 4.25, save it, score every unlabelled row and write the scores."""
    study = Study(spark, data_dir)
    model, _ = study.final_model()
    out = new_output_dir(spark, "ensemble")
    model.save(spark, os.path.join(out, "model"))
    scored = model.transform(read_table(spark, data_dir, NEW_FORECASTS).select("row_id", *EXPERTS)).select("row_id", "p_hat")
    write_predictions(scored, os.path.join(out, "p_hat"), "row_id", "p_hat")
    return spark.read.csv(os.path.join(out, "p_hat"), header=True, schema="row_id bigint, p_hat double")


def final_ensemble_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    model, fit = study.final_model()
    v0, _ = term_variances(fit)
    beta0, p0 = implied_prior(CHOSEN_POWER, fit, np.zeros(len(EXPERTS)), v0, rescale=False)
    b = fit.coefficients
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in ("power", "b_0", "b_rlr", "b_rf", "b_xgb", "beta_0", "v_0", "p_0")])
    return spark.createDataFrame([(CHOSEN_POWER, *map(float, b), beta0, v0, _none(p0))], schema)


def extremizing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of rows where the pool moves the mean forecast further from the base rate."""
    return _extremizing(Study(spark, data_dir))


def _extremizing(study: Study) -> DataFrame:
    model, _ = study.final_model()
    col = predict_column(study.experts, model.power, {None: (model.coefficients, model.variances)})
    scored = with_mean_pool(study.table.withColumn("p_hat", col))
    rate = scored.agg(F.avg(F.col("y").cast("double"))).first()[0]
    c = F.lit(rate)
    down = (F.col("p_hat") < F.col("p_bar")) & (F.col("p_bar") < c)
    up = (F.col("p_hat") > F.col("p_bar")) & (F.col("p_bar") > c)
    return scored.agg(
        F.avg(down.cast("double")).alias("down_share"), F.avg(up.cast("double")).alias("up_share")
    ).withColumn("total_share", F.col("down_share") + F.col("up_share"))


def probit_pool_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probit regression without intercept on the probit-transformed forecasts (all rows)."""
    study = Study(spark, data_dir)
    tset = TrainingSet(0, None, tuple(0.0 for _ in EXPERTS))
    fit = fit_link_glm(study.table, study.experts, 2.0, [tset], fold=None, fit_intercept=False)[0]
    se = fit.std_errors(observed=True)
    rows = [(e, float(b), float(s)) for e, b, s in zip(EXPERTS, fit.coefficients, se)]
    return spark.createDataFrame(rows, "expert string, coefficient double, std_error double")


def link_glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the exponential-power GLM at 4.25 with all variances zero."""
    study = Study(spark, data_dir)
    tset = TrainingSet(0, None, tuple(0.0 for _ in EXPERTS))
    fit = fit_link_glm(study.table, study.experts, CHOSEN_POWER, [tset], fold=None)[0]
    se = fit.std_errors()
    terms = ["intercept", *EXPERTS]
    aic = fit.deviance + 2 * len(terms)
    rows = []
    for t, b, s in zip(terms, fit.coefficients, se):
        z = float(b / s)
        rows.append((t, float(b), float(s), z, math.erfc(abs(z) / math.sqrt(2.0)), float(fit.deviance), float(fit.null_deviance), float(aic)))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double, deviance double, null_deviance double, aic double"
    )


def information_transform(spark: SparkSession, data_dir: str, power: float = 4.25, variances=(0.05, 0.1, 0.02)) -> DataFrame:
    """x_e = G^-1_{k,v_e}(p_e) for every repaired forecast."""
    raw = forecasts(spark, data_dir)
    df = fit_repair(raw, EXPERTS).transform(raw)
    cols = []
    for e, v in zip(EXPERTS, variances):
        cols.append(_quantile_udf(power, float(v))(F.col(e)).alias(f"x_{e}"))
    return df.select("row_id", *cols)


def _quantile_udf(power: float, v: float):
    @F.pandas_udf(T.DoubleType())
    def information(p: pd.Series) -> pd.Series:
        return pd.Series(noisy_quantile(power, v, p.to_numpy(dtype=float)))

    return information


def information_to_probability(spark: SparkSession, data_dir: str, power: float = 4.25, variances=(0.05, 0.1, 0.02)) -> DataFrame:
    """q_e = G_{k,v_e}(4 p_e - 2) for every forecast as stored: information values back to probabilities."""
    df = forecasts(spark, data_dir)
    columns = [_probability_udf(power, float(v))(4 * F.col(e) - 2).alias(f"q_{e}") for e, v in zip(EXPERTS, variances)]
    return df.select("row_id", *columns)


def _probability_udf(power: float, v: float):
    @F.pandas_udf(T.DoubleType())
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(noisy_cdf(power, v, x.to_numpy(dtype=float)))

    return probability


def information_term_variances(spark: SparkSession, data_dir: str, power: float = 4.25, coefficients=(1.0, 0.5, 1.5)) -> DataFrame:
    """Per training set of the folds: variance of the weighted information sum and the
    residual variances, from per-fold moment sums combined as totals minus the fold."""
    raw = forecasts(spark, data_dir)
    df = fit_repair(raw, EXPERTS).transform(raw)
    t = df.select(
        "fold", *[(F.lit(b) * _quantile_udf(power, 0.0)(F.col(e))).alias(f"t_{e}") for e, b in zip(EXPERTS, coefficients)]
    )
    names = [f"t_{e}" for e in EXPERTS]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s_{c}") for c in names]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"ss_{a}_{b}") for i, a in enumerate(names) for b in names[i:]]
    per = {r["fold"]: r for r in t.groupBy("fold").agg(*aggs).collect()}
    m = len(names)

    def moments(rows):
        n = sum(r["n"] for r in rows)
        s = np.array([sum(r[f"s_{c}"] for r in rows) for c in names])
        ss = np.zeros((m, m))
        for i, a in enumerate(names):
            for j in range(i, m):
                val = sum(r[f"ss_{a}_{names[j]}"] for r in rows)
                ss[i, j] = ss[j, i] = val
        return n, s, ss

    out = []
    for q in sorted(per):
        n, s, ss = moments([r for f, r in per.items() if f != q])
        mean = s / n
        c = (ss - n * np.outer(mean, mean)) / (n - 1)
        total = float(c.sum())
        row = c.sum(axis=1)
        v = (total - row**2 / np.diag(c)) * (n - 1) / (n - 2)
        out.append((int(q), int(n), total, *map(float, v)))
    return spark.createDataFrame(out, "fold int, n bigint, v_0 double, v_rlr double, v_rf double, v_xgb double")


def combined_predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write (row_id, probability) files for each expert and the pool, never overwriting."""
    study = Study(spark, data_dir)
    model, _ = study.final_model()
    new = read_table(spark, data_dir, NEW_FORECASTS).select("row_id", *EXPERTS)
    scoring_repair = fit_repair(read_table(spark, data_dir, FORECASTS), ["rf"], mode="negative")
    raised = scoring_repair.transform(new)
    out = new_output_dir(spark, "predictions")
    named = {e: raised.select("row_id", F.col(e).alias("probability")) for e in EXPERTS}
    named["ensemble"] = model.transform(new).select("row_id", F.col("p_hat").alias("probability"))
    parts = []
    for name, frame in named.items():
        path = os.path.join(out, name)
        write_predictions(frame, path, "row_id", "probability")
        back = spark.read.csv(path, header=True, schema="row_id bigint, probability double")
        parts.append(back.select(F.lit(name).alias("forecast"), "row_id", "probability"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def power_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated scores of the pool at every power of the fold grid; the least mean
    log loss is chosen. One row per power."""
    study = Study(spark, data_dir)
    frames = []
    for k in FOLD_POWERS:
        cv = study.cross_validated(power=k).select(study.key, "fold", study.label, F.lit(str(k)).alias("model"), F.col("p_hat").alias("p"))
        frames.append(cv.checkpoint(eager=True))
    long = frames[0]
    for f in frames[1:]:
        long = long.unionByName(f)
    per_fold = scoring.fold_scores(long, scoring.training_base_rates(study.table), key=study.key)
    board = scoring.scoreboard(per_fold).withColumn("power", F.col("model").cast("double")).drop("model")
    rows = board.collect()
    best = min(rows, key=lambda r: (r["log_loss"], r["power"]))["power"]
    return board.withColumn("chosen", F.col("power") == F.lit(best)).select("power", "log_loss", "asym_score", "auc", "gini", "chosen")


def forecast_combination_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study on one forecast table, reported as (section, item, value) rows:
    fold-grid variances at the chosen power, the scoreboard, the final pool, its prior and
    the extremizing shares. The fold grid is also written out as wide tables."""
    study = Study(spark, data_dir)
    report = []
    fold_rows = _fold_path_rows(study)
    grid = spark.createDataFrame(fold_rows, FOLD_PATH_SCHEMA)
    write_variance_grids(grid, new_output_dir(spark, "study-grids"), EXPERTS, FOLDS)
    for fold, power, v1, v2, v3, p0 in fold_rows:
        if abs(power - CHOSEN_POWER) < 1e-9:
            for e, v in zip(EXPERTS, (v1, v2, v3)):
                report.append(("fold_variance", f"fold_{fold}.v_{e}", v))
    for r in study.scoreboard().where(F.col("fold") == 0).collect():
        for metric in ("log_loss", "asym_score", "auc", "gini"):
            report.append(("scoreboard", f"{r['model']}.{metric}", _none(r[metric])))
    model, fit = study.final_model()
    for name, b in zip(["b_0", *[f"b_{e}" for e in EXPERTS]], fit.coefficients):
        report.append(("final_model", name, float(b)))
    for e, v in zip(EXPERTS, model.variances):
        report.append(("final_model", f"v_{e}", float(v)))
    v0, _ = term_variances(fit)
    beta0, p0 = implied_prior(CHOSEN_POWER, fit, np.zeros(len(EXPERTS)), v0, rescale=False)
    report += [("prior", "v_0", v0), ("prior", "beta_0", beta0), ("prior", "p_0", _none(p0))]
    shares = _extremizing(study).first()
    report += [("extremizing", k, float(shares[k])) for k in ("down_share", "up_share", "total_share")]
    return spark.createDataFrame(report, "section string, item string, value double")
