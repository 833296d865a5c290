"""Vehicle purchase jobs: calendar parts, base rates, cleaning profiles, the modelling
table, category encodings for the experts, folds and the train/test stack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import MONTH_DAY_YEAR, parse_mdy
from ..functions.text import clean_text, stripped
from ..operators import purchases as pu
from ..operators.design import design_columns, design_matrix
from ..operators.features import fit_mean_fill
from ..operators.folds import assign_folds
from ..session import new_output_dir
from ..sources.files import read_headed
from ..sources.tables import read_table

LABELLED = "vehicle_purchases"
UNLABELLED = "new_purchases"
# Stored columns of the labelled purchase table with their Spark type names, in order.
STORED_COLUMNS = (
    ("ref_id", "bigint"), ("is_bad_buy", "int"), ("purch_date", "string"), ("auction", "string"), ("model_year", "bigint"),
    ("vehicle_age", "bigint"), ("make", "string"), ("model", "string"), ("trim", "string"), ("submodel", "string"),
    ("color", "string"), ("transmission", "string"), ("wheel_type_id", "bigint"), ("wheel_type", "string"),
    ("odometer", "bigint"), ("nationality", "string"), ("size_class", "string"), ("maker_group", "string"),
    ("mmr_acq_auction_avg", "double"), ("mmr_acq_auction_clean", "double"), ("mmr_acq_retail_avg", "double"),
    ("mmr_acq_retail_clean", "double"), ("mmr_cur_auction_avg", "double"), ("mmr_cur_auction_clean", "double"),
    ("mmr_cur_retail_avg", "double"), ("mmr_cur_retail_clean", "double"), ("prime_unit", "string"),
    ("auction_guarantee", "string"), ("buyer_no", "bigint"), ("vendor_zip", "string"), ("vendor_state", "string"),
    ("purchase_cost", "double"), ("is_online_sale", "int"), ("warranty_cost", "bigint"),
)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELLED)


def load_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Labelled purchases from the headed files they are delivered in, whatever the order of their columns."""
    return read_headed(spark, path, ", ".join(f"`{name}` {kind}" for name, kind in STORED_COLUMNS))


def purchase_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = pu.with_calendar(_labelled(spark, data_dir))
    return df.select("ref_id", F.col("_purch_date").alias("purch_date"), "purch_week", "purch_month", "purch_year")


def purchase_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bad buys per purchase year and overall (year ALL) in one grouping-set pass."""
    df = _labelled(spark, data_dir).select(
        F.coalesce(F.year(parse_mdy(F.col("purch_date"))).cast("string"), F.lit(pu.MISSING)).alias("year"),
        F.col("is_bad_buy").cast("long").alias("bad"),
    )
    rolled = df.rollup("year").agg(F.count(F.lit(1)).alias("rows"), F.sum("bad").alias("bad_buys"), F.grouping("year").alias("_all"))
    return rolled.select(
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("year")).alias("purch_year"),
        F.col("rows").cast("long"),
        F.coalesce(F.col("bad_buys"), F.lit(0)).cast("long").alias("bad_buys"),
        (F.col("bad_buys") / F.col("rows")).alias("base_rate"),
    )


def transmission_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    level = pu.level_text(pu.clean_category_text("transmission"))
    counts = _labelled(spark, data_dir).groupBy(level.alias("transmission")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("transmission", F.col("rows").cast("long"), (F.col("rows") / total).alias("share"))


def purchase_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each reference price and how many missing cells it fills, in one pass."""
    df = _labelled(spark, data_dir)
    aggs = []
    for c in pu.PRICE_COLUMNS:
        aggs += [F.avg(c).alias(f"m_{c}"), F.count(c).alias(f"p_{c}"), F.count_if(F.col(c).isNull()).alias(f"f_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean_value"), F.col(f"p_{c}").cast("long").alias("present"), F.col(f"f_{c}").cast("long").alias("filled"))
        for c in pu.PRICE_COLUMNS
    ])
    return wide.select(F.inline(rows))


def stack_train_test(train: DataFrame, test: DataFrame, tag: str = "set") -> DataFrame:
    """Labelled rows tagged Train, unlabelled rows tagged Test with a NULL label."""
    return train.withColumn(tag, F.lit("Train")).unionByName(test.withColumn(tag, F.lit("Test")), allowMissingColumns=True)


def purchase_train_test_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack both tables so that levels and mean fills are shared, encode, then split again.

    The two encoded sets are written apart; the returned table is the encoded stack.
    """
    stacked = stack_train_test(_labelled(spark, data_dir), read_table(spark, data_dir, UNLABELLED))
    fill = fit_mean_fill(stacked, ["mmr_acq_auction_avg"])
    encoded = fill.transform(stacked).select(
        "set",
        "ref_id",
        F.col("is_bad_buy").cast("int"),
        pu.level_text(clean_text("make", pu.NULL_WORDS)).alias("make"),
        F.col("mmr_acq_auction_avg").cast("double"),
    )
    out = new_output_dir(spark, "purchase-stack")
    encoded.write.mode("errorifexists").partitionBy("set").parquet(out)
    back = spark.read.parquet(out)
    return back.select("set", "ref_id", "is_bad_buy", "make", "mmr_acq_auction_avg")


def purchase_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of bad format, kept apart from cells that only mark a missing value."""
    df = _labelled(spark, data_dir)
    date = stripped(F.col("purch_date"))
    bad_date = F.col("purch_date").isNull() | ~date.rlike(MONTH_DAY_YEAR) | parse_mdy(F.col("purch_date")).isNull()
    checks = F.array(
        F.struct(F.lit("purch_date").alias("column_name"), F.col("purch_date").alias("value"), bad_date.alias("failed")),
        F.struct(
            F.lit("is_bad_buy").alias("column_name"),
            F.col("is_bad_buy").cast("string").alias("value"),
            (F.col("is_bad_buy").isNull() | ~F.col("is_bad_buy").isin(0, 1)).alias("failed"),
        ),
        F.struct(
            F.lit("is_online_sale").alias("column_name"),
            F.col("is_online_sale").cast("string").alias("value"),
            (F.col("is_online_sale").isNotNull() & ~F.col("is_online_sale").isin(0, 1)).alias("failed"),
        ),
    )
    errors = df.select("ref_id", F.explode(F.filter(checks, lambda s: s["failed"])).alias("c")).select(
        "ref_id", "c.column_name", "c.value"
    )
    out = new_output_dir(spark, "purchase-quarantine")
    errors.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, missing count and level count of every stored column, in two passes:
    one aggregate for missing counts and one distinct over (column, value) pairs for levels."""
    df = _labelled(spark, data_dir)
    fields = df.schema.fields
    text = [f.name for f in fields if f.dataType.simpleString() == "string"]
    missing = []
    for f in fields:
        c = F.col(f.name)
        miss = c.isNull()
        if f.name in text:
            miss = miss | (stripped(c) == F.lit("")) | (c == F.lit("NULL"))
        missing.append(F.count_if(miss).alias(f.name))
    miss_row = df.agg(*missing).first()
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), clean_text(c, pu.NULL_WORDS).alias("value")) for c in text])
    levels = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct().groupBy("column_name").count().collect()
    level_counts = {r["column_name"]: r["count"] for r in levels}
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), int(miss_row[f.name]), int(level_counts.get(f.name, 0)) if f.name in text else 0)
        for i, f in enumerate(fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, missing bigint, levels bigint")


def model_table_of(df: DataFrame) -> DataFrame:
    clean = pu.cleaned(df)
    fill = fit_mean_fill(clean, pu.PRICE_COLUMNS)
    return pu.model_table(clean, fill.means)


def purchase_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table_of(_labelled(spark, data_dir))


def purchase_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pu.ordinal_codes(pu.cleaned(_labelled(spark, data_dir)))


def purchase_design_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each column of the vehicles' design matrix stands for."""
    return design_columns(purchase_model_table(spark, data_dir), pu.DESIGN)


def purchase_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicles' design matrix as sparse rows, the input of a penalised regression."""
    return design_matrix(purchase_model_table(spark, data_dir), "ref_id", pu.DESIGN)


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 201) -> DataFrame:
    return assign_folds(_labelled(spark, data_dir).select("ref_id"), "ref_id", k, seed)


# DuckDB statements of the same results, over views named after the tables.

_DATE = "CASE WHEN regexp_full_match(trim(purch_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(purch_date), '%m/%d/%Y')::DATE END"


def _sql_clean(c: str) -> str:
    return f"CASE WHEN trim({c}) = '' OR trim({c}) = 'NULL' THEN NULL ELSE trim({c}) END"


PURCHASE_CALENDAR_PARTS_SQL = f"""
WITH d AS (SELECT ref_id, {_DATE} AS purch_date FROM vehicle_purchases)
SELECT ref_id, purch_date, CAST(floor((dayofyear(purch_date) - 1) / 7) + 1 AS INT) AS purch_week,
       CAST(month(purch_date) AS INT) AS purch_month, CAST(year(purch_date) AS INT) AS purch_year FROM d"""

PURCHASE_BASE_RATE_SQL = f"""
WITH d AS (SELECT coalesce(CAST(year({_DATE}) AS VARCHAR), 'NA') AS y, is_bad_buy FROM vehicle_purchases)
SELECT y AS purch_year, count(*)::BIGINT AS rows, sum(is_bad_buy)::BIGINT AS bad_buys, sum(is_bad_buy) / count(*) AS base_rate FROM d GROUP BY y
UNION ALL SELECT 'ALL', count(*)::BIGINT, sum(is_bad_buy)::BIGINT, sum(is_bad_buy) / count(*) FROM d"""

TRANSMISSION_FREQUENCY_SQL = f"""
WITH d AS (SELECT coalesce(CASE WHEN {_sql_clean('transmission')} = 'Manual' THEN 'MANUAL' ELSE {_sql_clean('transmission')} END, 'NA') AS t
           FROM vehicle_purchases)
SELECT t AS transmission, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share FROM d GROUP BY t"""

PURCHASE_MEAN_FILL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean_value, count({c})::BIGINT AS present, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS filled FROM vehicle_purchases"
    for c in pu.PRICE_COLUMNS
)

PURCHASE_TRAIN_TEST_STACK_SQL = f"""
WITH s AS (
  SELECT 'Train' AS set, ref_id, is_bad_buy, make, mmr_acq_auction_avg FROM vehicle_purchases
  UNION ALL SELECT 'Test', ref_id, NULL, make, mmr_acq_auction_avg FROM new_purchases
)
SELECT set, ref_id, CAST(is_bad_buy AS INT) AS is_bad_buy, coalesce({_sql_clean('make')}, 'NA') AS make,
       coalesce(mmr_acq_auction_avg, avg(mmr_acq_auction_avg) OVER ()) AS mmr_acq_auction_avg FROM s"""

PURCHASE_CELL_ERRORS_SQL = f"""
SELECT ref_id, 'purch_date' AS column_name, purch_date AS value FROM vehicle_purchases WHERE ({_DATE}) IS NULL
UNION ALL SELECT ref_id, 'is_bad_buy', CAST(is_bad_buy AS VARCHAR) FROM vehicle_purchases WHERE is_bad_buy IS NULL OR is_bad_buy NOT IN (0, 1)
UNION ALL SELECT ref_id, 'is_online_sale', CAST(is_online_sale AS VARCHAR) FROM vehicle_purchases WHERE is_online_sale NOT IN (0, 1)"""

PURCHASE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    (
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
        f"count(*) FILTER (WHERE {_sql_clean(c)} IS NULL)::BIGINT AS missing, count(DISTINCT {_sql_clean(c)})::BIGINT AS levels FROM vehicle_purchases"
        if t == "string"
        else f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing, 0::BIGINT AS levels FROM vehicle_purchases"
    )
    for i, (c, t) in enumerate(STORED_COLUMNS)
)


def _sql_category(c: str) -> str:
    if c == "transmission":
        return f"coalesce(CASE WHEN {_sql_clean(c)} = 'Manual' THEN 'MANUAL' ELSE {_sql_clean(c)} END, 'NA')"
    if c in ("purch_week", "purch_month", "purch_year"):
        return f"coalesce(CAST({c} AS VARCHAR), 'NA')"
    if c in pu.NUMERIC_CATEGORIES:
        return f"coalesce(CAST({c} AS VARCHAR), 'NA')"
    return f"coalesce({_sql_clean(c)}, 'NA')"


_CAL = f"""cal AS (
  SELECT *, CAST(floor((dayofyear({_DATE}) - 1) / 7) + 1 AS INT) AS purch_week, CAST(month({_DATE}) AS INT) AS purch_month,
         CAST(year({_DATE}) AS INT) AS purch_year FROM vehicle_purchases
)"""

PURCHASE_MODEL_TABLE_SQL = f"""WITH {_CAL}
SELECT ref_id, is_bad_buy, {", ".join(f"{_sql_category(c)} AS {c}" for c in pu.CATEGORICAL)},
  {", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in pu.PRICE_COLUMNS)},
  {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in pu.OTHER_NUMBERS)}
FROM cal"""


def _sql_ordinal(c: str) -> str:
    value = c if c in ("buyer_no", "purch_week") else _sql_clean(c)
    return f"CAST(dense_rank() OVER (ORDER BY {value} ASC NULLS LAST) AS INT) AS {c}"


PURCHASE_ORDINAL_CODES_SQL = f"""WITH {_CAL}
SELECT ref_id, {", ".join(_sql_ordinal(c) for c in pu.ORDINAL)} FROM cal"""
