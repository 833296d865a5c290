"""Delivered files with awkward values, the design matrix, and white space other than blanks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forecastpool.functions.dates import parse_mdy, parse_month
from forecastpool.operators import loans
from forecastpool.operators.design import DesignSpec, design_columns, design_matrix
from forecastpool.plans.loan_jobs import load_loan_files, outcome
from forecastpool.session import new_output_dir
from forecastpool.sources.files import read_headed, read_records, write_records

# Made up to hold every character with a meaning in these files.
ODD = ["a|b", "line\nbreak", "\r\n", "back\\slash", "\\n", "\\\\|", "\\", "", " x ", '"quoted"', "é|\\\n"]


def test_records_come_back_unchanged(spark):
    rows = [(v, w, f) for v in ODD for w in ("", "end\\") for f in ("a/2007 Q1+x.txt", "b%41=.txt")]
    table = spark.createDataFrame(rows, "a string, b string, source_file string")
    path = new_output_dir(spark, "records")
    write_records(table, path, ["a", "b"])
    assert sorted(map(tuple, read_records(spark, path, ["a", "b"]).collect())) == sorted(rows)
    short = read_records(spark, path, ["a", "b", "c"]).select("c").distinct().collect()
    assert [r.c for r in short] == [None]


def test_headed_columns_are_found_by_name(spark, tmp_path):
    body = 'n,text,"when, then"\n1,"a, ""b""\nc",NULL\n,NULL,""\n3, NULL,NA\n'
    (tmp_path / "x.csv").write_text(body)
    got = read_headed(spark, str(tmp_path), "`when, then` string, text string, n bigint").collect()
    assert [tuple(r) for r in got] == [(None, 'a, "b"\nc', 1), (None, None, None), ("NA", " NULL", 3)]
    with pytest.raises(AnalysisException):
        read_headed(spark, str(tmp_path), "other string")


def test_loaded_loans_give_the_same_outcome(spark, small_dir):
    out = new_output_dir(spark, "loading")
    tables = {}
    for kind, layout in (("acquisitions", loans.ACQUISITION_LAYOUT), ("performance", loans.PERFORMANCE_LAYOUT)):
        tables[kind] = spark.read.parquet(f"{small_dir}/loan_{kind}.parquet")
        write_records(tables[kind], f"{out}/{kind}", [name for name, _ in layout])
    loaded = load_loan_files(spark, f"{out}/acquisitions", f"{out}/performance", f"{out}/loaded")
    expected = outcome(spark, small_dir)
    saved = spark.read.parquet(f"{out}/loaded/outcome")
    assert saved.exceptAll(expected).count() == expected.exceptAll(saved).count() == 0
    plain = tables["acquisitions"].groupBy("source_file").agg(
        F.count("*").alias("records"), F.count_distinct("loan_identifier").alias("loans"),
        F.sum(F.expr("try_cast(trim(original_unpaid_principal_balance) as decimal(11,2))")).alias("b"))
    got = {(r.source_file, r.records, r.loans, r.balance_total) for r in loaded.totals.where("record_type = 'acquisition'").collect()}
    assert got == {(r.source_file, r.records, r.loans, r.b) for r in plain.collect()}


def test_design_matrix_rows(spark):
    rows = [(1, "b", 10, 0.0, "low"), (2, "NA", 9, 2.5, "high"), (3, None, None, None, "high"), (4, "a", 10, 1.0, "low")]
    table = spark.createDataFrame(rows, "id long, kind string, week int, price double, grade string")
    spec = DesignSpec(["kind", "week", "price", "grade"], ["kind", "week", "grade"], ["week"], {"grade": ["low", "mid", "high"]})
    columns = [tuple(r) for r in design_columns(table, spec).orderBy("col_index").collect()]
    assert columns == [(1, "kind", "a"), (2, "kind", "b"), (3, "kind", "NA"), (4, "week", "10"), (5, "week", "NA"), (6, "price", None), (7, "grade", "mid"), (8, "grade", "high")]
    cells = sorted(map(tuple, design_matrix(table, "id", spec).collect()), key=lambda r: r[:2])
    assert cells == [(1, 2, 1.0), (1, 4, 1.0), (2, 3, 1.0), (2, 6, 2.5), (2, 8, 1.0), (3, 3, 1.0), (3, 5, 1.0), (3, 6, None), (3, 8, 1.0), (4, 1, 1.0), (4, 4, 1.0), (4, 6, 1.0)]


def test_tabs_and_line_ends_are_white_space(spark):
    row = spark.sql("select '01/2007\t' m, '\r 7/15/2010 \n' d").select(parse_month(F.col("m")).alias("m"), parse_mdy(F.col("d")).alias("d")).first()
    assert tuple(row) == (datetime.date(2007, 1, 1), datetime.date(2010, 7, 15))
    layout = [("amount", (5, 2)), ("month", "month")]
    cells = spark.createDataFrame([("\t", "01/2007\r"), ("x\t", "13/2007")], "amount string, month string")
    assert {(r.column_name, r.value) for r in loans.cell_errors(cells, layout, ()).collect()} == {("amount", "x\t"), ("month", "13/2007")}


def test_unreadable_months_are_told_apart_last(spark):
    """Two records of one age and file with unreadable months: the servicer decides, not the month's text."""
    rows = [("1", "5", "f", "zz", "A", None, None, None), ("1", "5", "f", "aa", "B", None, None, None)]
    columns = ("loan_identifier", "loan_age", "source_file", *loans.LATEST_STATUS_COLUMNS)
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert loans.latest_records(loans.usable_history(table)).first().servicer_name == "B"
