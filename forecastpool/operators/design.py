"""The one-hot design matrix of a table of categories and numbers, as sparse rows.

Levels are found, ordered and numbered by Spark and stay in a table of their own, which grows with
the number of levels; cells meet their column in a join. The first category has a column for every level, later
ones drop their first level, and each number has one column. There is no intercept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = "NA"


@dataclass(frozen=True)
class DesignSpec:
    """Predictors in the order of their columns. Levels sort as text unless they are ``numeric`` or have an ``order``."""

    predictors: Sequence[str]
    categories: Sequence[str]
    numeric: Sequence[str] = ()
    order: Mapping[str, Sequence[str]] = field(default_factory=dict)


def level_text(col: Column) -> Column:
    """Text of a level: numbers as decimal text without a fraction, missing as NA."""
    return F.coalesce(col.cast("string"), F.lit(MISSING))


def category_levels(df: DataFrame, spec: DesignSpec) -> DataFrame:
    """``source``, ``level`` and its 1-based ``pos`` for every category: NA last, missing and the text NA as one."""
    cells = F.array(*[F.struct(F.lit(c).alias("source"), level_text(F.col(c)).alias("level")) for c in spec.categories if c not in spec.order])
    found = df.select(F.inline(cells)).distinct()
    number = F.when(F.col("source").isin(*spec.numeric), F.col("level").try_cast("double")) if spec.numeric else F.lit(None).cast("double")
    order = Window.partitionBy("source").orderBy(F.col("level") == MISSING, number.asc_nulls_last(), "level")
    levels = found.select("source", "level", F.row_number().over(order).alias("pos"))
    fixed = [(c, level, k) for c, names in spec.order.items() for k, level in enumerate(names, 1)]
    return levels.unionByName(df.sparkSession.createDataFrame(fixed, "source string, level string, pos int"))


def design_columns(df: DataFrame, spec: DesignSpec) -> DataFrame:
    """``col_index`` from 1, ``source`` and ``level`` (NULL for numbers) of every column of the matrix."""
    spark = df.sparkSession
    places = [(c, k, int(c in spec.categories and c != spec.categories[0])) for k, c in enumerate(spec.predictors)]
    places = F.broadcast(spark.createDataFrame(places, "source string, place int, dropped int"))
    numbers = spark.createDataFrame([(c, None, 1) for c in spec.predictors if c not in spec.categories], "source string, level string, pos int")
    kept = category_levels(df, spec).unionByName(numbers).join(places, "source").where("pos > dropped")
    # Only one row for each predictor is ordered as a whole.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    widths = kept.groupBy("place").agg(F.count("*").alias("width"))
    starts = widths.select("place", F.coalesce(F.sum("width").over(before), F.lit(0)).alias("start"))
    return kept.join(starts, "place").select((F.col("start") + F.col("pos") - F.col("dropped")).cast("int").alias("col_index"), "source", "level")


def design_matrix(df: DataFrame, key: str, spec: DesignSpec) -> DataFrame:
    """``key``, ``col_index`` and ``value`` of every cell that is not 0; a missing number has a row with NULL."""
    level = lambda c: level_text(F.col(c)) if c in spec.categories else F.lit(None).cast("string")
    value = lambda c: F.lit(1.0) if c in spec.categories else F.col(c).cast("double")
    cells = F.array(*[F.struct(F.lit(c).alias("source"), level(c).alias("level"), value(c).alias("value")) for c in spec.predictors])
    filled = df.select(key, F.inline(cells)).where("value is null or value != 0")
    columns = design_columns(df, spec).withColumnsRenamed({"source": "_source", "level": "_level"})
    return filled.join(columns, (F.col("source") == F.col("_source")) & F.col("level").eqNullSafe(F.col("_level"))).select(key, "col_index", "value")
