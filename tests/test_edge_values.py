"""Odd values on built rows: numbers that overflow, groups that are empty, keys that two tables share."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forecastpool.functions.text import clean_text
from forecastpool.operators.glm import TrainingSet, fit_link_glm
from forecastpool.plans import ensemble_jobs, forecast_scores, loan_jobs
from forecastpool.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small loan tables as folders of part files, with an age and a status that overflow."""
    out = str(tmp_path_factory.mktemp("loans"))
    performance = read_table(spark, small_dir, "loan_performance")
    huge = performance.limit(1).withColumns({"loan_age": F.lit("99999999999"), "current_loan_delinquency_status": F.lit("99999999999")})
    performance.union(huge).repartition(3).write.parquet(os.path.join(out, "loan_performance.parquet"))
    acquisitions = read_table(spark, small_dir, "loan_acquisitions").withColumn("borrower_credit_score", F.lit("700"))
    acquisitions.repartition(2).write.parquet(os.path.join(out, "loan_acquisitions.parquet"))
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_overflowing_age_is_ignored(spark, folder, small_dir):
    keys = ["loan_identifier", "last_loan_age", "zero_balance_code"]
    assert rows(loan_jobs.loan_outcome_table(spark, folder).select(keys)) == rows(loan_jobs.loan_outcome_table(spark, small_dir).select(keys))
    assert 99999999999 in [r.loan_age for r in loan_jobs.loan_latest_status(spark, folder).collect()]


def test_histogram_has_a_row_for_no_score(spark, folder):
    found = loan_jobs.credit_score_histogram(spark, folder).collect()
    assert [r.loans for r in found if r.bin_low is None] == [0] and len(found) == 12


def test_transitions_and_vintages_add_up(spark, small_dir):
    shares = loan_jobs.loan_delinquency_transitions(spark, small_dir).groupBy("from_state").agg(F.sum("share").alias("s")).collect()
    assert shares and all(r.s == pytest.approx(1) for r in shares)
    curves = loan_jobs.loan_default_vintages(spark, small_dir)
    last = curves.groupBy("vintage").agg(F.max("loans").alias("n"), F.max("defaults").alias("d")).agg(F.sum("n"), F.sum("d")).first()
    table = loan_jobs.loan_model_table(spark, small_dir).agg(F.count("*"), F.sum("default_flag")).first()
    assert tuple(last) == tuple(table)


def test_information_returns_to_its_probability(spark, small_dir):
    forth = ensemble_jobs.information_to_probability(spark, small_dir).toPandas().set_index("row_id")
    given = read_table(spark, small_dir, "expert_forecasts").toPandas().set_index("row_id").loc[forth.index]
    assert (forth.q_xgb[given.xgb > 0.5] > 0.5).all() and (forth.q_xgb[given.xgb < 0.5] < 0.5).all()
    back = ensemble_jobs.noisy_quantile(4.25, 0.02, forth.q_xgb.to_numpy())
    assert abs(back - (4 * given.xgb - 2)).max() < 1e-4


def test_separable_forecasts_are_an_error(spark):
    df = spark.createDataFrame([(k % 10 + 1, int(k >= 50), 0.2 + 0.6 * (k >= 50) + k / 1000) for k in range(100)], "fold int, y int, p double")
    with pytest.raises(RuntimeError, match="training set 0"):
        fit_link_glm(df, ["p"], 4.25, [TrainingSet(0, None, (0.0,))])


def test_approximate_auc_of_tiny_forecasts(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "expert_forecasts")
    table.withColumns({e: F.col(e) / 10_000 for e in ("rlr", "rf", "xgb")}).write.parquet(str(tmp_path / "expert_forecasts.parquet"))
    exact = {(r.fold, r.expert): r.auc for r in forecast_scores.forecast_auc(spark, small_dir).collect()}
    near = {(r.fold, r.expert): r.auc for r in forecast_scores.binned_auc_approx(spark, str(tmp_path)).collect()}
    assert near.keys() == exact.keys() and all(abs(near[k] - exact[k]) < 0.002 for k in exact)


def test_white_space_of_every_kind_is_trimmed(spark):
    df = spark.createDataFrame([("\t a b\r\n",), (" \t ",)], "c string").select(clean_text("c").alias("c"))
    assert [r.c for r in df.collect()] == ["a b", None]
