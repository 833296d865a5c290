"""Loan acquisition and monthly performance records: typing, quarantine, latest month.

Raw files deliver every value as text. Cleaning trims text and turns empty text into
NULL; numbers are kept only when they are plain decimals that fit their declared type.
Failing cells are reported, never silently dropped. The last reported month of a loan is
the maximum of a struct ordered by (age, source file, ...). It is sought among the last
months of the loan's spells, to which every task first reduces its part of the history.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import MONTH_FIRST_YEAR, MONTH_YEAR, parse_reporting_month
from ..functions.numbers import fits_decimal, fitting_decimal, to_decimal, to_integer
from ..functions.text import clean_text, stripped

# Declared layout of an acquisition record, in file order: ("text",), ("month",) for
# MM/yyyy text, or (precision, scale) for a decimal.
ACQUISITION_LAYOUT = (
    ("loan_identifier", "text"),
    ("channel", "text"),
    ("seller_name", "text"),
    ("original_interest_rate", (14, 10)),
    ("original_unpaid_principal_balance", (11, 2)),
    ("original_loan_term", (3, 0)),
    ("origination_date", "month"),
    ("first_payment_date", "month"),
    ("original_loan_to_value", (14, 10)),
    ("original_combined_loan_to_value", (14, 10)),
    ("number_of_borrowers", (3, 0)),
    ("debt_to_income_ratio", (14, 10)),
    ("borrower_credit_score", (3, 0)),
    ("first_time_home_buyer_indicator", "text"),
    ("loan_purpose", "text"),
    ("property_type", "text"),
    ("number_of_units", "text"),
    ("occupancy_status", "text"),
    ("property_state", "text"),
    ("zip_3_digit", "text"),
    ("mortgage_insurance_percentage", (14, 10)),
    ("product_type", "text"),
    ("co_borrower_credit_score", (3, 0)),
    ("mortgage_insurance_type", (1, 0)),
)

# Declared layout of a monthly performance record, in file order.
PERFORMANCE_LAYOUT = (
    ("loan_identifier", "text"),
    ("monthly_reporting_period", "period"),
    ("servicer_name", "text"),
    ("current_interest_rate", (14, 10)),
    ("current_actual_unpaid_principal_balance", (11, 2)),
    ("loan_age", (10, 0)),
    ("remaining_months_to_legal_maturity", (3, 0)),
    ("adjusted_remaining_months_to_maturity", (3, 0)),
    ("maturity_date", "text"),
    ("metropolitan_statistical_area", "text"),
    ("current_loan_delinquency_status", "text"),
    ("modification_flag", "text"),
    ("zero_balance_code", "text"),
    ("zero_balance_effective_date", "text"),
    ("last_paid_installment_date", "text"),
    ("foreclosure_date", "text"),
    ("disposition_date", "text"),
    ("foreclosure_costs", (27, 12)),
    ("property_preservation_and_repair_costs", (27, 12)),
    ("asset_revovery_costs", (27, 12)),
    ("miscellaneous_holding_expenses_and_credits", (27, 12)),
    ("associated_taxes_for_holding_property", (27, 12)),
    ("net_sales_proceeds", (27, 12)),
    ("credit_enhancement_proceeds", (27, 12)),
    ("repurchase_make_whole_proceeds", (27, 12)),
    ("other_foreclosure_proceeds", (27, 12)),
    ("non_interest_bearing_upb", (11, 2)),
    ("principal_forgiveness_upb", (11, 2)),
    ("repurchase_make_whole_proceeds_flag", "text"),
)

ACQUISITION_COLUMNS = tuple(name for name, _ in ACQUISITION_LAYOUT)
ACQUISITION_DECIMALS = tuple(name for name, kind in ACQUISITION_LAYOUT if isinstance(kind, tuple))
LATEST_STATUS_COLUMNS = (
    "monthly_reporting_period",
    "servicer_name",
    "current_loan_delinquency_status",
    "metropolitan_statistical_area",
    "zero_balance_code",
)
# How records of the same loan, age and source file are ordered after their month as a date; its text only
# tells unreadable months apart.
TIE_ORDER = (*LATEST_STATUS_COLUMNS[1:], LATEST_STATUS_COLUMNS[0])


def _failure(col: Column, kind) -> Column:
    """True when a non-empty cell does not fit its declared kind; NULL/empty never fail."""
    c = stripped(col)
    present = col.isNotNull() & (c != F.lit(""))
    if kind == "month":
        return present & ~c.rlike(MONTH_YEAR)
    if kind == "period":
        return present & ~c.rlike(MONTH_FIRST_YEAR)
    precision, scale = kind
    return present & ~F.coalesce(fits_decimal(col, precision, scale), F.lit(False))


def _in_doubt(col: Column, kind) -> Column:
    """True when a cell is not as its declared kind is plainly written, which white space around it can also cause."""
    patterns = {"month": MONTH_YEAR, "period": MONTH_FIRST_YEAR}
    return (col != F.lit("")) & ~col.rlike(patterns[kind] if kind in patterns else fitting_decimal(*kind))


def failed_cells(layout) -> Column:
    """The cells of a row that fail their declared type, as an array of ``column_name`` and ``value``."""
    checks = [
        F.when(_failure(F.col(name), kind), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
        for name, kind in layout if kind != "text"
    ]
    return F.array_compact(F.array(*checks))


def cell_errors(df: DataFrame, layout, keys: tuple[str, ...]) -> DataFrame:
    """One row per distinct (keys..., column_name, value) whose cell fails its declared type.

    One pattern per cell leaves out the rows that are plainly right. The others are checked in
    full and only failures are exploded, so the table is read once and shuffled only for the
    final distinct.
    """
    doubtful = reduce(or_, [_in_doubt(F.col(name), kind) for name, kind in layout if kind != "text"])
    return df.where(doubtful).select(*keys, F.inline(failed_cells(layout))).distinct()


def typed(df: DataFrame, layout, keep_dates_as_text: bool = True) -> DataFrame:
    """Trimmed text with empty as NULL; decimals of the declared type or NULL."""
    cols = []
    for name, kind in layout:
        if isinstance(kind, tuple):
            cols.append(to_decimal(F.col(name), *kind).alias(name))
        else:
            cols.append(clean_text(name).alias(name))
    own = {name for name, _ in layout}
    extra = [clean_text(f.name).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema if f.name not in own]
    return df.select(*cols, *extra)


def latest_acquisitions(acquisitions: DataFrame) -> DataFrame:
    """One typed acquisition per loan; the record of the greatest source file wins."""
    clean = typed(acquisitions, ACQUISITION_LAYOUT).where(F.col("loan_identifier").isNotNull())
    others = [c for c in ACQUISITION_COLUMNS if c != "loan_identifier"]
    best = F.max(F.struct(F.col("source_file"), *[F.col(c) for c in others])).alias("best")
    return clean.groupBy("loan_identifier").agg(best).select("loan_identifier", *[F.col(f"best.{c}").alias(c) for c in others])


def usable_history(performance: DataFrame, columns: tuple[str, ...] = LATEST_STATUS_COLUMNS) -> DataFrame:
    """Trimmed history rows with an integer loan age; rows without one are ignored."""
    return performance.select(
        clean_text("loan_identifier").alias("loan_identifier"),
        to_integer(F.col("loan_age")).alias("loan_age"),
        clean_text("source_file").alias("source_file"),
        *[clean_text(c).alias(c) for c in columns],
    ).where(F.col("loan_identifier").isNotNull() & F.col("loan_age").isNotNull())


def outcome_history(performance: DataFrame, columns: tuple[str, ...] = LATEST_STATUS_COLUMNS) -> DataFrame:
    """Usable history rows whose age also fits the outcome table's decimal(10,0)."""
    return usable_history(performance, columns).where(F.abs("loan_age") < 10**10)


def last_of_spells(history: DataFrame) -> DataFrame:
    """The last record of every spell: months of a loan from one source file whose values stay the same.

    A loan has far fewer spells than months. Age and month advance together within a spell, so its greatest
    age and greatest month belong to one record. Both have a fixed width, so no task has to sort its months.
    """
    month = parse_reporting_month(F.col("monthly_reporting_period"))
    dated = history.withColumn("_month", month)
    start = (12 * F.year("_month") + F.month("_month")).cast("decimal(20,0)") - F.col("loan_age")
    # Readable months are written in one way only, so their text follows from the date.
    unreadable = F.when(F.col("_month").isNull(), F.col("monthly_reporting_period"))
    spells = dated.groupBy("loan_identifier", "source_file", *TIE_ORDER[:-1], start.alias("_start"), unreadable.alias("_text")).agg(
        F.max("loan_age").alias("loan_age"), F.max("_month").alias("_month")
    )
    text = F.coalesce(F.date_format("_month", "MM/dd/yyyy"), F.col("_text")).alias("monthly_reporting_period")
    return spells.select("loan_identifier", "loan_age", "source_file", "_month", *TIE_ORDER[:-1], text)


def best_records(history: DataFrame) -> DataFrame:
    """Each loan's last record as the struct ``best``, whose fields stand in the order that decides which is last."""
    best = F.max(F.struct("loan_age", "source_file", "_month", *TIE_ORDER)).alias("best")
    return last_of_spells(history).groupBy("loan_identifier").agg(best)


def latest_records(history: DataFrame, columns: tuple[str, ...] = LATEST_STATUS_COLUMNS) -> DataFrame:
    """Each loan's row of greatest age; for equal age the greatest source file wins.

    Rows that still tie are ordered by the later reporting month, then by their values,
    so the result never depends on arrival order. The winning row's values are reported
    as they are, NULL included.
    """
    return best_records(history).select(
        "loan_identifier", F.col("best.loan_age").alias("loan_age"), *[F.col(f"best.{c}").alias(c) for c in columns]
    )


def last_ages(performance: DataFrame) -> DataFrame:
    """Greatest usable integer age per loan (identifier as trimmed text)."""
    hist = performance.select(
        clean_text("loan_identifier").alias("loan_identifier"), to_integer(F.col("loan_age")).alias("loan_age")
    ).where(F.col("loan_identifier").isNotNull() & F.col("loan_age").isNotNull())
    return hist.groupBy("loan_identifier").agg(F.max("loan_age").cast("long").alias("last_loan_age"))


def outcome_table(acquisitions: DataFrame, performance: DataFrame) -> DataFrame:
    """One typed row per loan with acquisition and usable history, carrying its last month.

    Both sides are reduced to one row per loan by aggregations keyed on the identifier,
    so the join is between two tables already partitioned the same way.
    """
    acq = latest_acquisitions(acquisitions)
    last = latest_records(outcome_history(performance), ("metropolitan_statistical_area", "zero_balance_code"))
    return acq.join(last, "loan_identifier", "inner").select(
        *ACQUISITION_COLUMNS,
        "metropolitan_statistical_area",
        "zero_balance_code",
        F.col("loan_age").cast("decimal(10,0)").alias("last_loan_age"),
    )


def default_flag(zero_balance_code: Column) -> Column:
    """1 when the final status code, read as an integer, is 3 or 9 (so 03 and 09 count)."""
    code = stripped(zero_balance_code).try_cast("int")
    return F.when(code.isin(3, 9), 1).otherwise(0).cast("int")


def row_fingerprint(df: DataFrame) -> Column:
    """A 128-bit fingerprint of all columns of a row, NULL-aware and position-aware.

    Used to count distinct records without shuffling whole rows; two different rows share
    a fingerprint with probability about 2^-128.
    """
    parts = []
    for c in df.columns:
        parts.extend([F.col(c), F.col(c).isNull()])
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second"), *parts).alias("h2"))
