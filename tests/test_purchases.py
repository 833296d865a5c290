"""Vehicle purchase jobs: DuckDB statements, calendar blocks, level codes, folds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparison import assert_same, duck
from forecastpool.functions.dates import week_block
from forecastpool.plans import purchase_jobs as pj

ORACLE = {
    name: getattr(pj, name.upper() + "_SQL")
    for name in (
        "purchase_calendar_parts", "purchase_base_rate", "transmission_frequency", "purchase_mean_fill",
        "purchase_train_test_stack", "purchase_cell_errors", "purchase_column_profile", "purchase_model_table",
        "purchase_ordinal_codes",
    )
}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(pj, name)(spark, data_dir), duck(data_dir), ORACLE[name])


def test_week_blocks_from_first_of_january(spark):
    days = [dt.date(2010, 1, 1), dt.date(2010, 1, 7), dt.date(2010, 1, 8), dt.date(2010, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_block(F.col("d"))).collect()] == [1, 1, 2, 53]
