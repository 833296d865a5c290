"""Scores and forecast-table jobs: hand-worked answers, DuckDB statements, laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comparison import assert_same, duck
from forecastpool.operators import scoring
from forecastpool.operators.repair import fit_repair
from forecastpool.plans import forecast_scores as fs

SMALL_Y = [1, 0, 1, 0, 0, 1, 0, 0]
SMALL_P = [0.9, 0.6, 0.6, 0.4, 0.25, 0.2, 0.1, 0.05]


@pytest.fixture(scope="module")
def small_long(spark):
    rows = [(i + 1, 1, y, "m", p) for i, (y, p) in enumerate(zip(SMALL_Y, SMALL_P))]
    return spark.createDataFrame(rows, "row_id long, fold int, y int, model string, p double")


def test_known_scores(spark, small_long):
    by = ["fold", "model"]
    ll = scoring.log_loss(small_long, by).first()["log_loss"]
    base = spark.createDataFrame([(1, 0.25)], "fold int, c double")
    asym = scoring.asymmetric_score(small_long, base, by, ["fold"]).first()["asym_score"]
    auc = scoring.auc(small_long, by).first()["auc"]
    gini = scoring.gini(small_long, by).first()["gini"]
    ng = scoring.normalized_gini(small_long, by).first()
    assert ll == pytest.approx(0.512135, abs=1e-6)
    assert asym == pytest.approx(0.202614, abs=1e-6)
    assert auc == pytest.approx(0.766667, abs=1e-6)
    assert gini == pytest.approx(0.145833, abs=1e-6)
    assert ng["normalized_gini"] == pytest.approx(0.466667, abs=1e-6)
    # The tie at 0.6 breaks the identity normalized Gini = 2 AUC - 1.
    assert ng["implied_auc"] != pytest.approx(auc, abs=1e-4)


def test_certain_miss_and_out_of_range(spark):
    rows = [(1, 1, 1, "a", 0.0), (2, 1, 0, "a", 0.5), (3, 1, 0, "b", 1.2), (4, 1, 1, "b", 0.5)]
    long = spark.createDataFrame(rows, "row_id long, fold int, y int, model string, p double")
    got = {r["model"]: r["log_loss"] for r in scoring.log_loss(long, ["fold", "model"]).collect()}
    assert math.isinf(got["a"]) and got["a"] > 0
    assert got["b"] is None


def test_auc_null_for_one_class(spark):
    long = spark.createDataFrame([(1, 1, 1, "a", 0.3), (2, 1, 1, "a", 0.4)], "row_id long, fold int, y int, model string, p double")
    assert scoring.auc(long, ["fold", "model"]).first()["auc"] is None
    assert scoring.normalized_gini(long, ["fold", "model"]).first()["normalized_gini"] is None


def test_ranking_ignores_partitioning(spark, mid_dir):
    long = scoring.long_forecasts(fs.forecasts(spark, mid_dir), ("rlr", "rf"), model_col="expert")
    a = {(r[0], r[1]): r[2] for r in scoring.auc(long, ["fold", "expert"]).collect()}
    b = {(r[0], r[1]): r[2] for r in scoring.auc(long.repartition(13, "row_id"), ["fold", "expert"]).collect()}
    g1 = {(r[0], r[1]): r[2] for r in scoring.gini(long, ["fold", "expert"]).collect()}
    g2 = {(r[0], r[1]): r[2] for r in scoring.gini(long.repartition(5), ["fold", "expert"]).collect()}
    assert a == pytest.approx(b) and g1 == pytest.approx(g2)


def test_auc_unchanged_by_increasing_map(spark, small_dir):
    long = scoring.long_forecasts(fs.forecasts(spark, small_dir), ("xgb",), model_col="expert")
    squashed = long.withColumn("p", F.col("p") * F.col("p") * 3 + 1)
    a = sorted(tuple(r) for r in scoring.auc(long, ["fold", "expert"]).collect())
    b = sorted(tuple(r) for r in scoring.auc(squashed, ["fold", "expert"]).collect())
    assert [x[2] for x in a] == pytest.approx([x[2] for x in b])


def test_repair_modes(spark):
    df = spark.createDataFrame([(v,) for v in (-0.1, 0.0, 0.2, 0.7, 1.0)], "p double")
    expected = {
        "both": [0.2, 0.2, 0.2, 0.7, 0.7],
        "least": [0.2, 0.2, 0.2, 0.7, 0.2],
        "lower": [0.2, 0.2, 0.2, 0.7, 1.0],
        "negative": [0.0, 0.0, 0.2, 0.7, 1.0],
    }
    for mode, want in expected.items():
        model = fit_repair(df, ["p"], mode)
        if mode == "negative":
            model.lower["p"] = 0.0
        got = [r[0] for r in model.transform(df).collect()]
        assert got == pytest.approx(want), mode


def test_repair_fails_without_valid_value(spark):
    df = spark.createDataFrame([(0.0,), (1.0,)], "p double")
    with pytest.raises(ValueError):
        fit_repair(df, ["p"])


ORACLE = {
    "forecast_repair": fs.FORECAST_REPAIR_SQL,
    "training_base_rates": fs.TRAINING_BASE_RATES_SQL,
    "forecast_log_loss": fs.FORECAST_LOG_LOSS_SQL,
    "forecast_asymmetric_score": fs.FORECAST_ASYMMETRIC_SCORE_SQL,
    "forecast_auc": fs.FORECAST_AUC_SQL,
    "forecast_gini": fs.FORECAST_GINI_SQL,
    "forecast_normalized_gini": fs.FORECAST_NORMALIZED_GINI_SQL,
    "expert_fold_scores": fs.EXPERT_FOLD_SCORES_SQL,
    "expert_scoreboard": fs.EXPERT_SCOREBOARD_SQL,
    "cumulative_gains_curve": fs.CUMULATIVE_GAINS_CURVE_SQL,
    "forecast_mean_pool": fs.FORECAST_MEAN_POOL_SQL,
    "forecast_ecdf": fs.FORECAST_ECDF_SQL,
    "forecast_summary": fs.FORECAST_SUMMARY_SQL,
    "forecast_fold_files_roundtrip": fs.FORECAST_FOLD_FILES_ROUNDTRIP_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(fs, name)(spark, data_dir), duck(data_dir), ORACLE[name])


def test_quantiles_within_rank_error(spark, mid_dir):
    got = fs.forecast_quantiles_approx(spark, mid_dir).where(F.col("expert") == "rlr").collect()
    values = sorted(r[0] for r in fs.forecasts(spark, mid_dir).select("rlr").collect())
    n = len(values)
    last = -1.0
    for r in sorted(got, key=lambda r: r["p"]):
        at_most = sum(1 for v in values if v <= r["value"])
        at_least = sum(1 for v in values if v >= r["value"])
        assert at_most >= (r["p"] - 0.001) * n and at_least >= (1 - r["p"] - 0.001) * n
        assert r["value"] >= last
        last = r["value"]


def test_binned_auc_close_to_exact(spark, small_dir):
    approx = {(r[0], r[1]): r[2] for r in fs.binned_auc_approx(spark, small_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in fs.forecast_auc(spark, small_dir).collect()}
    for key, value in exact.items():
        assert approx[key] == pytest.approx(value, abs=0.002)


def test_probit_information_laws(spark, small_dir):
    from statistics import NormalDist

    rows = fs.probit_information(spark, small_dir).join(fs.repaired_forecasts(spark, small_dir), "row_id").collect()
    nd = NormalDist()
    for r in rows[:300]:
        assert r["z_rlr"] == pytest.approx(nd.inv_cdf(r["rlr"]), abs=1e-12)
        assert r["z_rf"] == pytest.approx(nd.inv_cdf(r["rf"]), abs=1e-12)
