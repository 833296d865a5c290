"""Loan outcome pipeline: DuckDB statements of every job, and hand-worked edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from comparison import assert_same, duck
from forecastpool.functions.dates import parse_month, parse_reporting_month
from forecastpool.operators import loans
from forecastpool.operators.features import band
from forecastpool.plans import loan_jobs as lj
from forecastpool.session import new_output_dir
from forecastpool.sources.files import read_delimited

ORACLE = {
    name: getattr(lj, name.upper() + "_SQL")
    for name in (
        "loan_last_age", "loan_latest_status", "loan_outcome_table", "loan_outcome_preview", "acquisition_cell_errors",
        "performance_cell_errors", "acquisition_duplicate_keys", "performance_duplicate_keys", "days_to_first_payment",
        "credit_score_histogram", "loan_band_counts", "loan_category_levels", "loan_numeric_ranges",
        "zero_balance_code_frequency", "loan_model_table",
    )
}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(lj, name)(spark, data_dir), duck(data_dir), ORACLE[name])


def test_latest_record_keeps_null_status(spark):
    # (id, age, code): the last row's NULL code is reported, never filled from an earlier row.
    rows = [("a", "1", None), ("a", "2", "03"), ("b", "1", "09"), ("b", "2", None), ("c", None, "03")]
    perf = spark.createDataFrame(
        [(i, a, c, "perf/q1.txt", "01/01/2007", "S", "0", "00000") for i, a, c in rows],
        "loan_identifier string, loan_age string, zero_balance_code string, source_file string, "
        "monthly_reporting_period string, servicer_name string, current_loan_delinquency_status string, "
        "metropolitan_statistical_area string",
    )
    got = {r["loan_identifier"]: (r["loan_age"], r["zero_balance_code"]) for r in loans.latest_records(loans.usable_history(perf)).collect()}
    assert got == {"a": (2, "03"), "b": (2, None)}


def test_restatement_of_last_month_wins(spark):
    perf = spark.createDataFrame(
        [
            ("a", "5", None, "perf/2007Q1.txt", "05/01/2007"),
            ("a", "5", "09", "perf/restated/2007Q1.txt", "05/01/2007"),
            ("a", "4", "01", "perf/restated/2007Q1.txt", "04/01/2007"),
        ],
        "loan_identifier string, loan_age string, zero_balance_code string, source_file string, monthly_reporting_period string",
    ).withColumns({"servicer_name": F.lit("S"), "current_loan_delinquency_status": F.lit("0"), "metropolitan_statistical_area": F.lit("1")})
    row = loans.latest_records(loans.usable_history(perf)).first()
    assert (row["loan_age"], row["zero_balance_code"]) == (5, "09")


def _made_up_history(spark):
    """Made-up months of four loans, with restatements, unreadable months, and ages out of step with them or huge."""
    months = ("01/01/2007", "02/01/2007", "12/01/2006", "13/01/2007", "2007", None)
    ages = ("0", "1", "2", "3", "-1", str(2**63 - 1), str(-(2**63)))
    rows = [
        (f"L{i % 4}", ages[i % (7 if i % 4 == 3 else 5)], ("f1", "f2", None)[i % 3], months[i * i % 6], f"S{i % 2}", str(i % 3), ("03", None)[i // 5 % 2])
        for i in range(400)
    ]
    return loans.usable_history(spark.createDataFrame(
        rows, "loan_identifier string, loan_age string, source_file string, monthly_reporting_period string, servicer_name string, "
        "current_loan_delinquency_status string, zero_balance_code string"
    ).withColumn("metropolitan_statistical_area", F.lit("1")))


def test_latest_record_is_the_greatest_of_all_months(spark):
    history = _made_up_history(spark)
    order = F.struct("loan_age", "source_file", parse_reporting_month(F.col("monthly_reporting_period")).alias("_month"), *loans.TIE_ORDER)
    want = history.groupBy("loan_identifier").agg(F.max(order).alias("best"))
    assert sorted(loans.best_records(history).collect(), key=lambda r: r[0]) == sorted(want.collect(), key=lambda r: r[0])


def test_months_are_reduced_without_sorting_them(spark, capsys):
    """A task may read millions of months, so it must not hold them all to sort them."""
    loans.latest_records(_made_up_history(spark)).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line or "Sort " in line]
    assert "HashAggregate(" in steps[-1]


def test_transitions_follow_the_last_record_of_each_month(spark, capsys):
    """Made-up months with restatements, ties, gaps and missing values, compared with plain Python; tasks do not sort what they read."""
    months = ("01/01/2007", "02/01/2007", "13/01/2007", "2007", None)
    rows = [
        (f"L{i % 5}" if i % 11 else None, (str(i * 7 % 13), f" {i % 9} ", None, "x")[(i % 17 == 0) + (i % 19 == 0) + (i % 23 == 0)], ("f1", "f2", None)[i % 3],
         months[i * i % 5], (None, "S1", "S2")[i // 3 % 3], ("0", "1", None, " 2")[i // 2 % 4], ("10", None)[i // 7 % 2], (None, None, None, "03", "01", "9")[i // 4 % 6])
        for i in range(300)
    ]
    schema = ("loan_identifier", "loan_age", "source_file", "monthly_reporting_period", *loans.TIE_ORDER[:-1])
    folder = new_output_dir(spark, "made-up-months")
    spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in schema)).write.parquet(f"{folder}/loan_performance.parquet")

    best = {}
    for loan, age, source, month, *ties in rows:
        if loan is None or age in (None, "x"):
            continue
        date = f"{month[6:]}{month[:2]}" if month in months[:2] else None
        rank = [(v is not None, v and v.strip()) for v in (source, date, *ties, month)]
        key = loan, int(age)
        best[key] = max(best.get(key, rank), rank)
    state = {k: "default" if r[5][1] in ("03", "9") else "closed" if r[5][1] else r[3][1] for k, r in best.items()}
    want = Counter((s, state[loan, age + 1]) for (loan, age), s in state.items() if (loan, age + 1) in state)
    got = lj.loan_delinquency_transitions(spark, folder)
    assert {(r["from_state"], r["to_state"]): r["transitions"] for r in got.collect()} == want
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.rindex("Exchange"):]


def test_default_flag_reads_codes_as_integers(spark):
    df = spark.createDataFrame([("03",), ("9",), ("01",), ("",), (None,), (" 09",)], "z string")
    assert [r[0] for r in df.select(loans.default_flag(F.col("z"))).collect()] == [1, 1, 0, 0, 0, 1]


def test_month_parsing_and_days(spark):
    df = spark.createDataFrame([("01/2007", "03/2007"), ("13/2007", "01/2008"), (" 02/2008", "3/2008")], "a string, b string")
    rows = df.select(parse_month(F.col("a")).alias("a"), F.datediff(parse_month(F.col("b")), parse_month(F.col("a"))).alias("d")).collect()
    assert rows[0]["d"] == 59 and rows[0]["a"] == dt.date(2007, 1, 1)
    assert rows[1]["a"] is None and rows[1]["d"] is None
    assert rows[2]["a"] == dt.date(2008, 2, 1) and rows[2]["d"] is None


def test_credit_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (300, 301, 550, 551, 850, 851, None)], "s int")
    got = [r[0] for r in df.select(band(F.col("s"), lj.CREDIT_BANDS)).collect()]
    assert got == ["NA", "Poor", "Poor", "Subprime", "Excellent", "NA", "NA"]


def test_decimal_cells_checked_against_type(spark):
    acq = spark.createDataFrame(
        [("1", "6.25", "360", "N/A", "f"), ("2", " 7.5", "1200", "", "f"), ("3", "12345.1", "36", None, "f")],
        "loan_identifier string, original_interest_rate string, original_loan_term string, borrower_credit_score string, source_file string",
    )
    layout = [(n, k) for n, k in loans.ACQUISITION_LAYOUT if n in ("original_interest_rate", "original_loan_term", "borrower_credit_score")]
    got = sorted((r[0], r[2]) for r in loans.cell_errors(acq, layout, ("loan_identifier", "source_file")).select("loan_identifier", "source_file", "column_name").collect())
    assert got == [("1", "borrower_credit_score"), ("2", "original_loan_term"), ("3", "original_interest_rate")]


def test_only_doubtful_rows_are_checked_in_full(spark, capsys):
    """Made-up cells, among them odd spellings, one in each row: those that fail are found, and clean rows are left out early."""
    numbers = (None, "", " ", "5", "+5", "-0005.25", "1234", "12345", "00012345", ".5", "5.", "1e3", "N/A", " 7 ", "7\n", "7\u0085", "\u0085", "\t12345")
    months = (None, "", "01/01/2007", " 01/01/2007", "01/01/2007\r\n", "13/01/2007", "1/1/2007", "01/02/2007", "01/01/2007\u2028", "2007")
    rows = [(str(i), "01/01/2007", v) for i, v in enumerate(numbers)] + [(f"m{i}", m, "5") for i, m in enumerate(months)]
    df = spark.createDataFrame(rows * 2, "loan_identifier string, monthly_reporting_period string, current_interest_rate string")
    layout = [(n, k) for n, k in loans.PERFORMANCE_LAYOUT if n in df.columns]
    got = loans.cell_errors(df, layout, ("loan_identifier",))
    want = df.select("loan_identifier", F.inline(loans.failed_cells(layout))).distinct()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r["value"] for r in got.collect()} >= {"12345", "N/A", "\u0085", "13/01/2007"}
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "Filter" in plan[plan.index("Generate"):]


def test_outcome_from_raw_files(spark, odd_dir):
    acq, perf = lj._tables(spark, odd_dir)
    root = new_output_dir(spark, "raw")
    for name, df, layout in (("acq", acq, loans.ACQUISITION_LAYOUT), ("perf", perf, loans.PERFORMANCE_LAYOUT)):
        # One folder per source file, whose names sort as the stored names do.
        named = df.withColumn("file", F.regexp_replace(F.coalesce("source_file", F.lit("")), "/", "_"))
        named.select("file", *[n for n, _ in layout]).write.partitionBy("file").csv(f"{root}/{name}", sep="|", quote="", emptyValue="")
    out = new_output_dir(spark, "from-raw")
    got = lj.outcome_from_files(spark, f"{root}/acq", f"{root}/perf", out)
    want = lj.outcome(spark, odd_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    with pytest.raises(AnalysisException):
        lj.outcome_from_files(spark, f"{root}/acq", f"{root}/perf", out)


def test_headed_file_with_two_missing_tokens(spark):
    path = new_output_dir(spark, "headed")
    spark.createDataFrame([("a|b|c",), ("1|NULL|x",), ("||NULL",), ("3|2.5|",)], "value string").coalesce(1).write.text(path)
    got = read_delimited(spark, path, "a int, b double, c string").collect()
    assert [tuple(r) for r in got] == [(1, None, "x"), (None, None, None), (3, 2.5, None)]


def test_stage_counts_are_consistent(spark, small_dir):
    stages = {r["stage"]: (r["rows"], r["columns"]) for r in lj.stage_row_counts(spark, small_dir).collect()}
    assert stages["outcome"][1] == 27 and stages["latest_records"][1] == 4
    assert stages["outcome"][0] <= stages["latest_records"][0] == stages["last_ages"][0]
    assert stages["outcome"][0] == lj.outcome(spark, small_dir).count()
