"""Loan jobs: from raw acquisition and performance text to the outcome and model tables,
with the load checks (quarantine, duplicate keys, stage counts) and column profiles."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_month, parse_reporting_month
from ..operators import loans
from ..operators.design import DesignSpec, design_columns
from ..operators.features import band, fit_mean_fill
from ..session import new_output_dir
from ..sources.files import export_delimited, read_records
from ..sources.tables import read_table

ACQUISITIONS = "loan_acquisitions"
PERFORMANCE = "loan_performance"

# Right-closed credit-score bands and their names.
CREDIT_BANDS = ((300, 550, "Poor"), (550, 620, "Subprime"), (620, 680, "Acceptable"), (680, 740, "Good"), (740, 850, "Excellent"))
CREDIT_LEVELS = (*(name for *_, name in CREDIT_BANDS), "NA")
# Right-closed mortgage-insurance percentage bands, named by their interval.
MI_BANDS = ((1, 10, "(1,10]"), (10, 20, "(10,20]"), (20, 25, "(20,25]"), (25, 30, "(25,30]"), (30, 40, "(30,40]"))
CATEGORY_COLUMNS = (
    "channel", "seller_name", "first_time_home_buyer_indicator", "loan_purpose", "property_type",
    "occupancy_status", "property_state", "zip_3_digit", "product_type",
)
NUMERIC_COLUMNS = (*loans.ACQUISITION_DECIMALS, "last_loan_age")
MEAN_FILLED = (
    "original_interest_rate", "original_loan_to_value", "original_combined_loan_to_value",
    "number_of_borrowers", "debt_to_income_ratio", "borrower_credit_score",
)


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, ACQUISITIONS), read_table(spark, data_dir, PERFORMANCE)


def outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    acq, perf = _tables(spark, data_dir)
    return loans.outcome_table(acq, perf)


def loan_last_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.last_ages(read_table(spark, data_dir, PERFORMANCE))


def loan_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = loans.usable_history(read_table(spark, data_dir, PERFORMANCE))
    latest = loans.latest_records(hist)
    return latest.select("loan_identifier", F.col("loan_age").cast("long"), *loans.LATEST_STATUS_COLUMNS)


def save_outcome(acq: DataFrame, perf: DataFrame, out: str) -> DataFrame:
    """Build, check, save and export the outcome table below the folder ``out``.

    Failing cells of both inputs go to ``quarantine``; a repeated identifier in the
    result stops the job; ``export`` is pipe-delimited with a header and NULL markers. A
    folder that already holds a result is an error. Returns the saved table.
    """
    quarantine = loans.cell_errors(acq, loans.ACQUISITION_LAYOUT, ("loan_identifier", "source_file")).select(
        "loan_identifier", F.lit(None).cast("string").alias("monthly_reporting_period"), "source_file", "column_name", "value"
    ).withColumn("table", F.lit(ACQUISITIONS)).unionByName(
        loans.cell_errors(perf, loans.PERFORMANCE_LAYOUT, ("loan_identifier", "monthly_reporting_period", "source_file"))
        .withColumn("table", F.lit(PERFORMANCE))
    )
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    table_path = os.path.join(out, "outcome")
    loans.outcome_table(acq, perf).write.mode("errorifexists").parquet(table_path)
    saved = acq.sparkSession.read.parquet(table_path)
    repeated = saved.groupBy("loan_identifier").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("loan_identifier is not unique in the outcome table")
    export_delimited(saved, os.path.join(out, "export"), sep="|", null_token="NULL")
    return saved


def outcome_from_files(spark: SparkSession, acquisition_files: str, performance_files: str, out: str) -> DataFrame:
    """The outcome table from folders of raw record files, saved below ``out``."""
    acq = read_records(spark, acquisition_files, loans.ACQUISITION_COLUMNS)
    perf = read_records(spark, performance_files, [name for name, _ in loans.PERFORMANCE_LAYOUT])
    return save_outcome(acq, perf, out)


def loan_outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome table of the stored records, saved in a new folder with its quarantine and export."""
    return save_outcome(*_tables(spark, data_dir), new_output_dir(spark, "loan-outcome"))


def loan_outcome_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest identifiers of the outcome table (a top-k report)."""
    return outcome(spark, data_dir).select(
        "loan_identifier", "seller_name", "original_interest_rate", "zero_balance_code", "last_loan_age"
    ).orderBy("loan_identifier").limit(10)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts after each stage of the outcome build, from one scan of the history."""
    acq, perf = _tables(spark, data_dir)
    known = loans.latest_acquisitions(acq).select("loan_identifier")
    months = loans.usable_history(perf, ()).groupBy("loan_identifier", "loan_age").agg(F.count(F.lit(1)).alias("n"))
    # An age beyond decimal(10,0) is a usable age but has no place in the outcome table.
    fits = F.max(F.abs("loan_age") < 10**10).alias("fits")
    per_loan = months.groupBy("loan_identifier").agg(F.count(F.lit(1)).alias("ages"), fits)
    both = per_loan.join(known.withColumn("known", F.lit(True)), "loan_identifier", "full")
    n = both.agg(
        F.count_if("known").alias("acquisitions"), F.coalesce(F.sum("ages"), F.lit(0)).alias("ages"),
        F.count("ages").alias("loans"), F.count_if(F.col("known") & F.col("fits")).alias("outcome"),
    ).first()
    stages = [
        ("acquisitions_read", acq.count(), len(acq.columns)),
        ("performance_read", perf.count(), len(perf.columns)),
        ("acquisitions_clean", n["acquisitions"], len(loans.ACQUISITION_COLUMNS)),
        ("performance_clean", n["ages"], len(perf.columns) - 1),
        ("last_ages", n["loans"], 2),
        ("latest_records", n["loans"], 4),
        ("outcome", n["outcome"], len(loans.ACQUISITION_COLUMNS) + 3),
    ]
    return spark.createDataFrame(stages, "stage string, rows bigint, columns int")


def acquisition_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition cells that fail their declared type, written to a quarantine table."""
    acq = read_table(spark, data_dir, ACQUISITIONS)
    errors = loans.cell_errors(acq, loans.ACQUISITION_LAYOUT, ("loan_identifier", "source_file"))
    out = new_output_dir(spark, "acquisition-quarantine")
    errors.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def performance_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = read_table(spark, data_dir, PERFORMANCE)
    errors = loans.cell_errors(perf, loans.PERFORMANCE_LAYOUT, ("loan_identifier", "monthly_reporting_period", "source_file"))
    out = new_output_dir(spark, "performance-quarantine")
    errors.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def acquisition_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers (as stored) with two or more rows, and their count of distinct records."""
    acq = read_table(spark, data_dir, ACQUISITIONS)
    per_record = acq.groupBy("loan_identifier", loans.row_fingerprint(acq).alias("_record")).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("loan_identifier").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_records")
    ).where(F.col("rows") > 1)


def performance_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan, integer age) pairs with two or more rows; rows without a usable age are exempt.

    Distinct records are counted through a row fingerprint, so only four narrow columns
    are shuffled rather than whole history rows.
    """
    perf = read_table(spark, data_dir, PERFORMANCE)
    keyed = perf.select("loan_identifier", loans.to_integer(F.col("loan_age")).alias("_age"), loans.row_fingerprint(perf).alias("_record"))
    per_record = keyed.where(F.col("_age").isNotNull()).groupBy("loan_identifier", "_age", "_record").agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("loan_identifier", F.col("_age").cast("long").alias("loan_age")).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_records")
    ).where(F.col("rows") > 1)


def days_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = read_table(spark, data_dir, ACQUISITIONS).select("loan_identifier", "origination_date", "first_payment_date").distinct()
    start, end = parse_month(F.col("origination_date")), parse_month(F.col("first_payment_date"))
    return acq.select(
        "loan_identifier", "origination_date", "first_payment_date",
        start.alias("origination_month"), end.alias("first_payment_month"), F.datediff(end, start).cast("int").alias("days"),
    )


def credit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per fifty-point score bin over [300, 850]; other and NULL scores in one row."""
    score = F.col("borrower_credit_score").cast("double")
    inside = (score >= 300) & (score <= 850)
    index = F.when(inside, F.greatest(F.ceil((score - 300) / 50) - 1, F.lit(0)))
    counts = outcome(spark, data_dir).groupBy(index.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("loans"))
    # Bin 11 stands for no bin, so that its row is there even when no score is missing.
    counts = counts.withColumn("bin", F.coalesce("bin", F.lit(11)))
    bins = spark.range(12).select(F.col("id").cast("int").alias("bin"))
    declared = F.col("bin") < 11
    return bins.join(counts, "bin", "left").select(
        F.when(declared, 300 + F.col("bin") * 50).cast("int").alias("bin_low"),
        F.when(declared, 350 + F.col("bin") * 50).cast("int").alias("bin_high"),
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
    )


def loan_default_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each origination quarter's loans that had defaulted by each age.

    Loans are first counted per quarter and age, so the running sums see a few rows each.
    """
    month = parse_month(F.col("origination_date"))
    vintage = F.concat(F.year(month).cast("string"), F.lit("Q"), F.quarter(month).cast("string"))
    ages = outcome(spark, data_dir).groupBy(vintage.alias("vintage"), "last_loan_age").agg(
        F.count(F.lit(1)).alias("n"), F.sum(loans.default_flag(F.col("zero_balance_code"))).alias("d")
    )
    whole = Window.partitionBy("vintage")
    so_far = whole.orderBy("last_loan_age").rowsBetween(Window.unboundedPreceding, 0)
    out = ages.select("vintage", "last_loan_age", F.sum("n").over(whole).alias("loans"), F.sum("d").over(so_far).alias("defaults"))
    return out.withColumn("default_share", F.col("defaults") / F.col("loans"))


def loan_delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often loans in one delinquency state are in another the month after.

    One record counts per loan and age, the one that :func:`loans.latest_records` would
    take. States meet within one loan's months, at most a few hundred rows.
    """
    history = loans.usable_history(read_table(spark, data_dir, PERFORMANCE))
    # Few months have several records, so reducing them before the exchange would only sort all that a task reads.
    dated = history.withColumn("_month", parse_reporting_month(F.col("monthly_reporting_period"))).repartition("loan_identifier", "loan_age")
    # Records that differ in the text of their month alone, the last thing compared, are in the same state.
    best = F.max(F.struct("source_file", "_month", *loans.TIE_ORDER[:-1])).alias("best")
    months = dated.groupBy("loan_identifier", "loan_age").agg(best)
    code = F.col("best.zero_balance_code")
    state = F.when(loans.default_flag(code) == 1, "default").when(code.isNotNull(), "closed").otherwise(F.col("best.current_loan_delinquency_status"))
    following = Window.partitionBy("loan_identifier").orderBy("loan_age")
    steps = months.select("loan_identifier", "loan_age", state.alias("from_state")).select(
        "from_state", F.lead("from_state").over(following).alias("to_state"), (F.lead("loan_age").over(following) - F.col("loan_age")).alias("months")
    )
    counts = steps.where("months = 1").groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_state")))


def loan_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per band for the two credit scores and the insurance percentage, empty bands kept."""
    df = outcome(spark, data_dir)
    kinds = (
        ("borrower_credit", "borrower_credit_score", CREDIT_BANDS),
        ("co_borrower_credit", "co_borrower_credit_score", CREDIT_BANDS),
        ("mi_percentage", "mortgage_insurance_percentage", MI_BANDS),
    )
    pairs = F.array(*[F.struct(F.lit(kind).alias("band_kind"), band(F.col(col), bands).alias("band")) for kind, col, bands in kinds])
    counts = df.select(F.inline(pairs)).groupBy("band_kind", "band").agg(F.count(F.lit(1)).alias("loans"))
    declared = spark.createDataFrame(
        [(kind, name) for kind, _, bands in kinds for name in [b[2] for b in bands] + ["NA"]], "band_kind string, band string"
    )
    return declared.join(counts, ["band_kind", "band"], "left").select(
        "band_kind", "band", F.coalesce("loans", F.lit(0)).cast("long").alias("loans")
    )


def loan_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    df = outcome(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CATEGORY_COLUMNS])
    return df.select(F.inline(pairs)).groupBy("column_name", "level").agg(F.count(F.lit(1)).cast("long").alias("loans"))


def loan_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = outcome(spark, data_dir)
    aggs = []
    for c in NUMERIC_COLUMNS:
        aggs += [
            F.min(F.col(c).cast("double")).alias(f"min_{c}"),
            F.max(F.col(c).cast("double")).alias(f"max_{c}"),
            F.count_if(F.col(c).isNull()).cast("long").alias(f"nulls_{c}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"), F.col(f"nulls_{c}").alias("nulls"))
        for c in NUMERIC_COLUMNS
    ])
    return wide.select(F.inline(rows))


def zero_balance_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    df = outcome(spark, data_dir)
    return df.groupBy("zero_balance_code").agg(F.count(F.lit(1)).cast("long").alias("loans")).withColumn(
        "default_flag", loans.default_flag(F.col("zero_balance_code"))
    )


def saved_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome table, saved first for jobs that read it several times."""
    path = new_output_dir(spark, "outcome")
    outcome(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def loan_predictors(outcomes: DataFrame, *keep: str) -> DataFrame:
    """The default label and twenty predictors of outcome rows, missing numbers not yet filled."""
    start, end = parse_month(F.col("origination_date")), parse_month(F.col("first_payment_date"))
    return outcomes.select(
        "loan_identifier",
        loans.default_flag(F.col("zero_balance_code")).alias("default_flag"),
        "channel", "seller_name", "original_unpaid_principal_balance", "original_loan_term",
        "first_time_home_buyer_indicator", "loan_purpose", "property_type", "number_of_units", "occupancy_status",
        *[F.col(c).cast("double").alias(c) for c in MEAN_FILLED],
        "zip_3_digit",
        band(F.col("mortgage_insurance_percentage"), MI_BANDS).alias("mi_band"),
        band(F.col("co_borrower_credit_score"), CREDIT_BANDS).alias("co_borrower_credit"),
        F.coalesce(F.col("mortgage_insurance_type").cast("string"), F.lit("NA")).alias("mortgage_insurance_type"),
        F.datediff(end, start).cast("int").alias("days_to_first_payment"),
        *keep,
    )


def loan_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default label and twenty predictors, one row per loan of the outcome table."""
    table = loan_predictors(saved_outcome(spark, data_dir))
    return fit_mean_fill(table, MEAN_FILLED).transform(table)


LOAN_CATEGORIES = (
    "channel", "seller_name", "first_time_home_buyer_indicator", "loan_purpose", "property_type", "occupancy_status",
    "zip_3_digit", "mi_band", "co_borrower_credit", "mortgage_insurance_type",
)


def loan_design_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each column of the loans' design matrix stands for; credit bands go from poor to excellent."""
    table = loan_model_table(spark, data_dir)
    predictors = [c for c in table.columns if c not in ("loan_identifier", "default_flag")]
    return design_columns(table, DesignSpec(predictors, LOAN_CATEGORIES, order={"co_borrower_credit": CREDIT_LEVELS}))


@dataclass(frozen=True)
class LoadedLoans:
    """Typed tables of delivered record files, and the totals of each file."""

    acquisitions: DataFrame
    performance: DataFrame
    totals: DataFrame


def load_loan_files(spark: SparkSession, acquisition_files: str, performance_files: str, out: str) -> LoadedLoans:
    """Load folders of record files below ``out``: typed tables, quarantined cells, and the outcome table built from them.

    A record is typed and checked in one pass and keeps its failing cells, so the quarantine needs no second look at the files.
    Totals per file are its records, its loans, its failing cells and the sum of its balances.
    """
    kinds = (
        ("acquisition", acquisition_files, loans.ACQUISITION_LAYOUT, "original_unpaid_principal_balance"),
        ("performance", performance_files, loans.PERFORMANCE_LAYOUT, "current_actual_unpaid_principal_balance"),
    )
    tables, totals, quarantine = [], [], []
    for kind, files, layout, balance in kinds:
        records = read_records(spark, files, [name for name, _ in layout])
        path = os.path.join(out, kind)
        loans.typed(records.withColumn("failed_cells", loans.failed_cells(layout)), layout).write.mode("errorifexists").parquet(path)
        table = spark.read.parquet(path)
        tables.append(table.drop("failed_cells"))
        quarantine.append(table.select(F.lit(kind).alias("record_type"), "source_file", "loan_identifier", F.inline("failed_cells")))
        # First per loan, so that no task counts the loans of a whole file.
        sums = (F.sum("n"), F.count("loan_identifier"), F.sum("failed"), F.sum("balance").cast("decimal(21,2)"))
        per_loan = table.groupBy("source_file", "loan_identifier").agg(
            F.count("*").alias("n"), F.sum(F.size("failed_cells")).alias("failed"), F.sum(balance).alias("balance"))
        names = ("records", "loans", "failed_cells", "balance_total")
        totals.append(per_loan.groupBy(F.lit(kind).alias("record_type"), "source_file").agg(*[s.alias(n) for s, n in zip(sums, names)]))
    quarantine[0].union(quarantine[1]).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    loans.outcome_table(*tables).write.mode("errorifexists").parquet(os.path.join(out, "outcome"))
    return LoadedLoans(*tables, totals[0].union(totals[1]))


# DuckDB statements of the same results, over views named after the tables.

_DEC = r"[+-]?[0-9]+(\.[0-9]+)?"


def _sql_decimal(col: str, p: int, s: int) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DEC}') AND length(regexp_extract({t}, '^[+-]?0*([0-9]*)', 1)) <= {p - s} "
        f"THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"
    )


def _sql_text(col: str) -> str:
    return f"NULLIF(trim({col}), '')"


def _acq_typed_sql() -> str:
    cols = []
    for name, kind in loans.ACQUISITION_LAYOUT:
        cols.append(f"{_sql_decimal(name, *kind) if isinstance(kind, tuple) else _sql_text(name)} AS {name}")
    return "SELECT " + ", ".join(cols) + ", NULLIF(trim(source_file), '') AS source_file FROM loan_acquisitions"


_OTHER_ACQ = [c for c in loans.ACQUISITION_COLUMNS if c != "loan_identifier"]

_OUTCOME_CTES = f"""
acq_typed AS ({_acq_typed_sql()}),
acq AS (
  SELECT * EXCLUDE (rn, source_file) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_identifier ORDER BY source_file DESC NULLS LAST,
      {", ".join(c + " DESC NULLS LAST" for c in _OTHER_ACQ)}) AS rn
    FROM acq_typed WHERE loan_identifier IS NOT NULL) WHERE rn = 1
),
hist AS (
  SELECT NULLIF(trim(loan_identifier), '') AS loan_identifier,
         CASE WHEN regexp_full_match(trim(loan_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(loan_age) AS BIGINT) END AS loan_age,
         NULLIF(trim(source_file), '') AS source_file,
         NULLIF(trim(monthly_reporting_period), '') AS monthly_reporting_period,
         NULLIF(trim(servicer_name), '') AS servicer_name,
         NULLIF(trim(current_loan_delinquency_status), '') AS current_loan_delinquency_status,
         NULLIF(trim(metropolitan_statistical_area), '') AS metropolitan_statistical_area,
         NULLIF(trim(zero_balance_code), '') AS zero_balance_code
  FROM loan_performance
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_identifier ORDER BY loan_age DESC, source_file DESC NULLS LAST,
      CASE WHEN regexp_full_match(monthly_reporting_period, '(0[1-9]|1[0-2])/01/[0-9]{4}')
           THEN TRY_CAST(strptime(monthly_reporting_period, '%m/%d/%Y') AS DATE) END DESC NULLS LAST,
      servicer_name DESC NULLS LAST, current_loan_delinquency_status DESC NULLS LAST, metropolitan_statistical_area DESC NULLS LAST,
      zero_balance_code DESC NULLS LAST, monthly_reporting_period DESC NULLS LAST) AS rn
    FROM hist WHERE loan_identifier IS NOT NULL AND loan_age IS NOT NULL) WHERE rn = 1
),
outcome AS (
  SELECT acq.*, latest.metropolitan_statistical_area, latest.zero_balance_code,
         CAST(latest.loan_age AS DECIMAL(10,0)) AS last_loan_age
  FROM acq JOIN latest ON acq.loan_identifier = latest.loan_identifier
)"""

LOAN_LAST_AGE_SQL = """
SELECT NULLIF(trim(loan_identifier), '') AS loan_identifier,
       max(CASE WHEN regexp_full_match(trim(loan_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(loan_age) AS BIGINT) END) AS last_loan_age
FROM loan_performance WHERE NULLIF(trim(loan_identifier), '') IS NOT NULL
GROUP BY 1 HAVING last_loan_age IS NOT NULL"""

LOAN_LATEST_STATUS_SQL = f"""WITH {_OUTCOME_CTES}
SELECT loan_identifier, loan_age, monthly_reporting_period, servicer_name, current_loan_delinquency_status,
       metropolitan_statistical_area, zero_balance_code FROM latest"""

LOAN_OUTCOME_TABLE_SQL = f"WITH {_OUTCOME_CTES} SELECT * FROM outcome"

LOAN_OUTCOME_UPSERT_SQL = f"""WITH {_OUTCOME_CTES}
SELECT loan_identifier, metropolitan_statistical_area, zero_balance_code, last_loan_age FROM outcome"""

LOAN_OUTCOME_PREVIEW_SQL = f"""WITH {_OUTCOME_CTES}
SELECT loan_identifier, seller_name, original_interest_rate, zero_balance_code, last_loan_age
FROM outcome ORDER BY loan_identifier LIMIT 10"""


def _cell_errors_sql(layout, keys: str, table: str) -> str:
    parts = []
    for name, kind in layout:
        t = f"trim({name})"
        if kind == "month":
            bad = f"NOT regexp_full_match({t}, '(0[1-9]|1[0-2])/[0-9]{{4}}')"
        elif kind == "period":
            bad = f"NOT regexp_full_match({t}, '(0[1-9]|1[0-2])/01/[0-9]{{4}}')"
        elif isinstance(kind, tuple):
            p, s = kind
            bad = f"NOT (regexp_full_match({t}, '{_DEC}') AND length(regexp_extract({t}, '^[+-]?0*([0-9]*)', 1)) <= {p - s})"
        else:
            continue
        parts.append(
            f"SELECT {keys}, '{name}' AS column_name, {name} AS value FROM {table} "
            f"WHERE {name} IS NOT NULL AND {t} <> '' AND {bad}"
        )
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


ACQUISITION_CELL_ERRORS_SQL = _cell_errors_sql(loans.ACQUISITION_LAYOUT, "loan_identifier, source_file", "loan_acquisitions")
PERFORMANCE_CELL_ERRORS_SQL = _cell_errors_sql(
    loans.PERFORMANCE_LAYOUT, "loan_identifier, monthly_reporting_period, source_file", "loan_performance"
)

_ACQ_ALL = ", ".join(loans.ACQUISITION_COLUMNS) + ", source_file"

ACQUISITION_DUPLICATE_KEYS_SQL = f"""
WITH r AS (SELECT {_ACQ_ALL}, count(*) AS n FROM loan_acquisitions GROUP BY ALL)
SELECT loan_identifier, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_records
FROM r GROUP BY loan_identifier HAVING sum(n) > 1"""

_PERF_ALL = ", ".join(name for name, _ in loans.PERFORMANCE_LAYOUT) + ", source_file"

PERFORMANCE_DUPLICATE_KEYS_SQL = f"""
WITH r AS (
  SELECT {_PERF_ALL}, count(*) AS n FROM loan_performance
  WHERE regexp_full_match(trim(loan_age), '[+-]?[0-9]+') GROUP BY ALL
)
SELECT loan_identifier, TRY_CAST(trim(loan_age) AS BIGINT) AS loan_age, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_records
FROM r GROUP BY 1, 2 HAVING sum(n) > 1"""

DAYS_TO_FIRST_PAYMENT_SQL = """
WITH d AS (SELECT DISTINCT loan_identifier, origination_date, first_payment_date FROM loan_acquisitions),
m AS (
  SELECT *, CASE WHEN regexp_full_match(trim(origination_date), '(0[1-9]|1[0-2])/[0-9]{4}')
                 THEN strptime('01/' || trim(origination_date), '%d/%m/%Y')::DATE END AS origination_month,
            CASE WHEN regexp_full_match(trim(first_payment_date), '(0[1-9]|1[0-2])/[0-9]{4}')
                 THEN strptime('01/' || trim(first_payment_date), '%d/%m/%Y')::DATE END AS first_payment_month
  FROM d
)
SELECT *, CAST(date_diff('day', origination_month, first_payment_month) AS INT) AS days FROM m"""

CREDIT_SCORE_HISTOGRAM_SQL = f"""WITH {_OUTCOME_CTES},
b AS (SELECT CASE WHEN borrower_credit_score BETWEEN 300 AND 850
                  THEN greatest(CAST(ceil((borrower_credit_score - 300) / 50.0) AS INT) - 1, 0) END AS bin FROM outcome),
c AS (SELECT bin, count(*) AS loans FROM b GROUP BY bin)
SELECT CAST(300 + 50 * i AS INT) AS bin_low, CAST(350 + 50 * i AS INT) AS bin_high, coalesce(c.loans, 0)::BIGINT AS loans
FROM range(0, 11) t(i) LEFT JOIN c ON c.bin = t.i
UNION ALL SELECT NULL, NULL, loans::BIGINT FROM c WHERE bin IS NULL"""


def _sql_band(col: str, bands) -> str:
    whens = " ".join(f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{name}'" for lo, hi, name in bands)
    return f"CASE {whens} ELSE 'NA' END"


LOAN_BAND_COUNTS_SQL = f"""WITH {_OUTCOME_CTES},
c AS (
  SELECT 'borrower_credit' AS band_kind, {_sql_band('borrower_credit_score', CREDIT_BANDS)} AS band FROM outcome
  UNION ALL SELECT 'co_borrower_credit', {_sql_band('co_borrower_credit_score', CREDIT_BANDS)} FROM outcome
  UNION ALL SELECT 'mi_percentage', {_sql_band('mortgage_insurance_percentage', MI_BANDS)} FROM outcome
),
n AS (SELECT band_kind, band, count(*) AS loans FROM c GROUP BY ALL),
declared AS (
  {" UNION ALL ".join(f"SELECT '{kind}' AS band_kind, '{name}' AS band" for kind, bands in (("borrower_credit", CREDIT_BANDS), ("co_borrower_credit", CREDIT_BANDS), ("mi_percentage", MI_BANDS)) for name in [b[2] for b in bands] + ["NA"])}
)
SELECT d.band_kind, d.band, coalesce(n.loans, 0)::BIGINT AS loans FROM declared d LEFT JOIN n USING (band_kind, band)"""

LOAN_CATEGORY_LEVELS_SQL = f"""WITH {_OUTCOME_CTES}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level, count(*)::BIGINT AS loans FROM outcome GROUP BY {c}" for c in CATEGORY_COLUMNS)}"""

LOAN_NUMERIC_RANGES_SQL = f"""WITH {_OUTCOME_CTES}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls FROM outcome" for c in NUMERIC_COLUMNS)}"""

ZERO_BALANCE_CODE_FREQUENCY_SQL = f"""WITH {_OUTCOME_CTES}
SELECT zero_balance_code, count(*)::BIGINT AS loans,
       CAST(CASE WHEN TRY_CAST(zero_balance_code AS INT) IN (3, 9) THEN 1 ELSE 0 END AS INT) AS default_flag
FROM outcome GROUP BY zero_balance_code"""

LOAN_MODEL_TABLE_SQL = f"""WITH {_OUTCOME_CTES},
m AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS m_{c}" for c in MEAN_FILLED)} FROM outcome)
SELECT loan_identifier,
  CAST(CASE WHEN TRY_CAST(zero_balance_code AS INT) IN (3, 9) THEN 1 ELSE 0 END AS INT) AS default_flag,
  channel, seller_name, original_unpaid_principal_balance, original_loan_term, first_time_home_buyer_indicator,
  loan_purpose, property_type, number_of_units, occupancy_status,
  {", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in MEAN_FILLED)},
  zip_3_digit,
  {_sql_band('mortgage_insurance_percentage', MI_BANDS)} AS mi_band,
  {_sql_band('co_borrower_credit_score', CREDIT_BANDS)} AS co_borrower_credit,
  coalesce(CAST(mortgage_insurance_type AS VARCHAR), 'NA') AS mortgage_insurance_type,
  CAST(date_diff('day',
    CASE WHEN regexp_full_match(origination_date, '(0[1-9]|1[0-2])/[0-9]{{4}}') THEN strptime('01/' || origination_date, '%d/%m/%Y')::DATE END,
    CASE WHEN regexp_full_match(first_payment_date, '(0[1-9]|1[0-2])/[0-9]{{4}}') THEN strptime('01/' || first_payment_date, '%d/%m/%Y')::DATE END) AS INT)
    AS days_to_first_payment
FROM outcome, m"""
