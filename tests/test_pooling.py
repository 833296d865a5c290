"""The exponential-power GLM and the forecast pool built on it."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from forecastpool.functions.exppower import ExpPower
from forecastpool.functions.probit import normal_quantile
from forecastpool.operators import glm
from forecastpool.operators.ensemble import (
    EnsembleModel,
    fit_ensemble,
    power_grid,
    predict_column,
    prepared,
    steps_at,
    term_variances,
    variance_path,
)
from forecastpool.operators.glm import TrainingSet, fit_link_glm, information_matrix
from forecastpool.operators.repair import fit_repair
from forecastpool.plans import ensemble_jobs as ej
from forecastpool.plans.forecast_scores import forecasts
from forecastpool.session import new_output_dir
from forecastpool.sources.files import write_variance_grids

EXPERTS = ["rlr", "rf", "xgb"]


@pytest.fixture(scope="module")
def table(spark, mid_dir):
    raw = forecasts(spark, mid_dir)
    repair = fit_repair(raw, EXPERTS)
    return prepared(repair.transform(raw), ["row_id", "fold", "y", *EXPERTS]), repair


def _loglik(p, y, k, variances, beta, intercept=True):
    x = information_matrix(p, k, variances)
    design = np.column_stack([np.ones(len(y)), x]) if intercept else x
    lm, lr = ExpPower(k).log_cdf_pair(design @ beta)
    return float(np.sum(y * lm + (1 - y) * lr))


@pytest.mark.parametrize("k,variances", [(2.0, (0.0, 0.0, 0.0)), (4.25, (0.05, 0.1, 0.02)), (16.0, (0.004, 0.016, 0.001))])
def test_fit_is_a_maximum(table, k, variances):
    df, _ = table
    fit = fit_link_glm(df, EXPERTS, k, [TrainingSet(0, None, variances)], fold=None)[0]
    pdf = df.toPandas()
    p, y = pdf[EXPERTS].to_numpy(), pdf["y"].to_numpy(dtype=float)
    best = _loglik(p, y, k, variances, fit.coefficients)
    assert -2 * best == pytest.approx(fit.deviance, rel=1e-9)
    for j in range(4):
        for h in (1e-4, -1e-4):
            moved = fit.coefficients.copy()
            moved[j] += h
            assert _loglik(p, y, k, variances, moved) <= best + 1e-9
        step = np.zeros(4)
        step[j] = 1e-5
        grad = (_loglik(p, y, k, variances, fit.coefficients + step) - _loglik(p, y, k, variances, fit.coefficients - step)) / 2e-5
        assert abs(grad) < 1e-3


def test_power_two_matches_mllib_probit(spark, table):
    df, _ = table
    ours = fit_link_glm(df, EXPERTS, 2.0, [TrainingSet(0, None, (0.0, 0.0, 0.0))], fold=None, fit_intercept=False)[0]
    z = df.select("y", *[normal_quantile(F.col(e)).alias(f"z_{e}") for e in EXPERTS])
    data = VectorAssembler(inputCols=[f"z_{e}" for e in EXPERTS], outputCol="features").transform(z).withColumn("label", F.col("y").cast("double"))
    model = GeneralizedLinearRegression(family="binomial", link="probit", fitIntercept=False, tol=1e-10, maxIter=50).fit(data)
    assert list(model.coefficients) == pytest.approx(list(ours.coefficients), abs=1e-6)
    assert list(model.summary.coefficientStandardErrors) == pytest.approx(list(ours.std_errors()), rel=1e-4)


def test_folds_fit_together_as_alone(table):
    df, _ = table
    sets = [TrainingSet(q, q, (0.05, 0.1, 0.02)) for q in (1, 2, 3)]
    together = fit_link_glm(df, EXPERTS, 4.25, sets)
    alone = fit_link_glm(df.where(F.col("fold") != 2), EXPERTS, 4.25, [TrainingSet(0, None, (0.05, 0.1, 0.02))], fold=None)[0]
    assert together[2].coefficients == pytest.approx(alone.coefficients, abs=1e-7)


def test_term_variances_match_regressions(table):
    df, _ = table
    fit = fit_link_glm(df, EXPERTS, 4.25, [TrainingSet(0, None, (0.0, 0.0, 0.0))], fold=None)[0]
    v0, v = term_variances(fit)
    pdf = df.toPandas()
    t = information_matrix(pdf[EXPERTS].to_numpy(), 4.25, (0.0, 0.0, 0.0)) * fit.slopes
    n = len(t)
    assert v0 == pytest.approx(np.var(t.sum(axis=1), ddof=1), rel=1e-8)
    for i in range(3):
        others = t.sum(axis=1) - t[:, i]
        design = np.column_stack([np.ones(n), t[:, i]])
        resid = others - design @ np.linalg.lstsq(design, others, rcond=None)[0]
        assert v[i] == pytest.approx(resid @ resid / (n - 2), rel=1e-8)


def test_path_variances_fall_with_power(table):
    df, _ = table
    steps = variance_path(df, EXPERTS, power_grid(2.0, 3.0, 0.5), [(0, None)], fold=None)
    vs = np.array([s.v for s in steps])
    assert np.all(vs > 0) and np.all(np.diff(vs, axis=0) < 0)


def test_model_round_trip_and_batch_independence(spark, table, mid_dir):
    df, repair = table
    model, _ = fit_ensemble(df, EXPERTS, 4.25, [0.05, 0.02, 0.006], repair)
    path = os.path.join(new_output_dir(spark, "model-test"), "model")
    model.save(spark, path)
    again = EnsembleModel.load(spark, path)
    assert again.to_json() == model.to_json()
    new = spark.read.parquet(os.path.join(mid_dir, "new_forecasts.parquet"))
    whole = {r[0]: r[1] for r in again.transform(new).select("row_id", "p_hat").collect()}
    part = new.orderBy("row_id").limit(37)
    some = {r[0]: r[1] for r in again.transform(part).select("row_id", "p_hat").collect()}
    assert all(whole[k] == pytest.approx(v, abs=0) for k, v in some.items())
    assert all(0 < v < 1 for v in whole.values())


def test_saved_grid_gives_the_same_forecasts(spark, small_dir):
    study = ej.Study(spark, small_dir, fold_powers=[2.0, 3.0])
    rows = spark.createDataFrame(ej._fold_path_rows(study), ej.FOLD_PATH_SCHEMA)
    grid_dir = new_output_dir(spark, "grids-test")
    write_variance_grids(rows, grid_dir, EXPERTS, [int(q) for q in study.folds])
    at = steps_at(study.fold_path(), 3.0)
    fits = fit_link_glm(study.table, EXPERTS, 3.0, [TrainingSet(q, q, tuple(map(float, at[q].v))) for q in at])
    column = predict_column(EXPERTS, 3.0, {q: (f.coefficients, f.variances) for q, f in fits.items()}, fold="fold")
    walked = {r["row_id"]: r["p"] for r in study.table.select("row_id", column.alias("p")).collect()}
    reused = {r["row_id"]: r["p_hat"] for r in study.cross_validated(3.0, grid_dir=grid_dir).collect()}
    assert reused == pytest.approx(walked, abs=1e-7)
    with pytest.raises(ValueError, match="not on the variance grid"):
        study.cross_validated(3.1, grid_dir=grid_dir)


def test_scoreboard_matches_scores_worked_out_by_row(spark, small_dir):
    study = ej.Study(spark, small_dir, fold_powers=[2.0, 3.0])
    board = {(r["fold"], r["model"]): r for r in study.scoreboard(3.0).collect()}
    rows = study.cross_validated(3.0).toPandas()
    for q in sorted(rows["fold"].unique())[:3]:
        own, rest = rows[rows["fold"] == q], rows[rows["fold"] != q]
        y, c = own["y"].to_numpy(), rest["y"].mean()
        for model in ("p_hat", "p_bar", "rf"):
            p = own[model].to_numpy()
            got = board[int(q), model]
            right = np.where(y == 1, p, 1 - p)
            gain = np.log(right / np.where(y == 1, c, 1 - c)) / np.where(p <= c, -np.log(1 - c), -np.log(c))
            wins = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
            rank = np.empty(len(own))
            rank[np.lexsort((own["row_id"], -p))] = np.arange(1, len(own) + 1)
            index = ((len(own) + 1) / 2 - (y * rank).sum() / y.sum()) / len(own)
            want = (-np.log(right).mean(), gain.mean(), wins.mean(), index)
            assert (got["log_loss"], got["asym_score"], got["auc"], got["gini"]) == pytest.approx(want, abs=1e-7)


def test_cross_validation_covers_every_row(spark, small_dir):
    cv = ej.ensemble_cross_validation(spark, small_dir)
    total = spark.read.parquet(os.path.join(small_dir, "expert_forecasts.parquet")).count()
    assert cv.count() == total and cv.where(F.col("p_hat").isNull() | F.col("p_prob_no_int").isNull()).count() == 0


def test_training_sets_share_columns_of_equal_variance(monkeypatch):
    looked_up = []
    exact = glm.noisy_quantile
    monkeypatch.setattr(glm, "noisy_quantile", lambda k, v, p: looked_up.append(v) or exact(k, v, p))
    p = np.random.default_rng(4).uniform(0.01, 0.99, (500, 3))
    information = glm._Information(p, 4.25)
    for variances in ((0.0, 0.0, 0.0), (0.0, 0.1, 0.0), (0.0, 0.1, 0.0)):
        assert np.array_equal(information.matrix(variances), information_matrix(p, 4.25, variances))
    assert len(looked_up) == 4 + 9


def test_probit_benchmark_is_fitted_once_for_all_powers(spark, small_dir, monkeypatch):
    fitted = []
    fit = ej.fit_link_glm
    monkeypatch.setattr(ej, "fit_link_glm", lambda *args, **more: fitted.append(more.get("fit_intercept", True)) or fit(*args, **more))
    study = ej.Study(spark, small_dir, fold_powers=[2.0, 3.0])
    for power in (2.0, 3.0):
        study.cross_validated(power)
    assert fitted.count(False) == 1 and fitted.count(True) == 2


def test_walk_up_the_powers_takes_few_passes_and_ends_at_the_maximum(table, monkeypatch):
    df, _ = table
    passes, one_pass = [], glm._pass
    monkeypatch.setattr(glm, "_pass", lambda *args: passes.append(args) or one_pass(*args))
    powers = power_grid(2.0, 4.0, 0.25)
    before, last = variance_path(df, EXPERTS, powers, [(1, 1)])[-2:]
    assert len(passes) <= 3.5 * len(powers)
    fit = fit_link_glm(df, EXPERTS, 4.0, [TrainingSet(1, 1, tuple(before.v))], start={1: last.coefficients})[1]
    assert last.coefficients == pytest.approx(fit.coefficients, rel=1e-9)


def test_scoreboard_of_one_forecast_equals_its_rows_among_all(spark, mid_dir):
    study = ej.Study(spark, mid_dir, fold_powers=power_grid(2.0, 2.5, 0.25))
    rows = lambda board: {r["fold"]: tuple(r) for r in board.collect()}
    whole = rows(study.scoreboard(2.5).where("model = 'p_hat'"))
    alone = rows(study.scoreboard(2.5, ["p_hat"]))
    assert len(alone) == 11 and alone.keys() == whole.keys()
    for fold, row in alone.items():
        assert row[1] == "p_hat" and row[2:] == pytest.approx(whole[fold][2:], rel=1e-12)
