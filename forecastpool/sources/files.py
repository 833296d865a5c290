"""Delimited files: pipe-delimited exports, prediction files and wide variance grids.

Every writer refuses to overwrite an existing output, so an earlier result is never lost.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def export_delimited(df: DataFrame, path: str, sep: str = "|", null_token: str = "NULL") -> None:
    """Header line, then one line per row; missing values written as ``null_token``.

    Fields containing the separator or a quote are quoted.
    """
    df.write.mode("errorifexists").csv(path, sep=sep, header=True, nullValue=null_token, emptyValue="")


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|", missing: Sequence[str] = ("NULL", "")) -> DataFrame:
    """A headed file; each of the ``missing`` tokens is read as NULL in every column."""
    df = spark.read.csv(path, sep=sep, header=True, schema=schema, nullValue=missing[0])
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(*missing), F.col(c)) for c in text})


# In a record file a backslash gives the next character another meaning: it marks separators, line ends and
# backslashes that belong to a value. So a record is always one line, and large files can be read in pieces.
_FIELD = r"(?s)\|((?:[^|\\]|\\.)*+)"


def write_records(df: DataFrame, path: str, columns: Sequence[str], file_col: str = "source_file") -> None:
    """Headerless records of ``columns`` as text between ``|``, NULL as empty text, below one folder for each value of ``file_col``."""

    def written(name: str) -> Column:
        c = F.coalesce(F.col(name).cast("string"), F.lit(""))
        for plain, marked in (("\\", "\\\\"), ("|", "\\|"), ("\n", "\\n"), ("\r", "\\r")):
            c = F.replace(c, F.lit(plain), F.lit(marked))
        return c

    line = F.concat_ws("|", *map(written, columns))
    df.select(line.alias("value"), file_col).write.mode("errorifexists").partitionBy(file_col).option("lineSep", "\n").text(path)


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Headerless record files below ``path``, every value as text, with ``source_file``.

    Records are lines with ``|`` between their values; a backslash before ``|``, ``n``, ``r`` or another backslash stands for
    a separator, a line end or a backslash in a value. Files below folders ``source_file=...`` are named by these, others
    by their own path. Lines with too few values end in NULLs.
    """

    def plain(field: Column) -> Column:
        marks = (("\\|", "|"), ("\\n", "\n"), ("\\r", "\r"))
        # Between doubled backslashes every other backslash begins a mark.
        parts = F.split(field, r"\\\\", -1)
        for marked, meant in marks:
            parts = _replaced(parts, marked, meant)
        return F.when(F.contains(field, F.lit("\\")), F.array_join(parts, "\\")).otherwise(field)

    # A plus sign stands for itself in paths. Spark encodes a folder's name, and its path once more.
    decoded = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    folder = F.regexp_extract("_metadata.file_path", "/source_file=([^/]*)/", 1)
    name = F.when(folder == "", F.col("_metadata.file_path")).when(folder != "__HIVE_DEFAULT_PARTITION__", decoded(decoded(folder)))
    fields = lines.select(F.regexp_extract_all(F.concat(F.lit("|"), "value"), F.lit(_FIELD), F.lit(1)).alias("f"), name.alias("source_file"))
    return fields.select(*[plain(F.get("f", F.lit(k))).alias(c) for k, c in enumerate(columns)], "source_file")


def _replaced(parts: Column, marked: str, meant: str) -> Column:
    return F.transform(parts, lambda p: F.replace(p, F.lit(marked), F.lit(meant)))


def read_headed(spark: SparkSession, path: str, schema: str, missing: str = "NULL") -> DataFrame:
    """Comma-separated files with a header line; columns are found by name and take the types of ``schema``.

    An empty cell and one that is exactly ``missing`` are NULL; all other text is kept as it is, line breaks and quotes
    included. A header without one of the columns is an error. Files are read side by side, each by one task, as only
    reading from its start tells a line break inside a value from the end of a row.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"')
    wanted = StructType.fromDDL(schema)
    value = lambda name: F.when((F.col(f"`{name}`") != "") & (F.col(f"`{name}`") != missing), F.col(f"`{name}`"))
    return rows.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in wanted])


def write_predictions(df: DataFrame, path: str, id_col: str, p_col: str) -> None:
    """(id, probability) with a header line."""
    df.select(id_col, p_col).write.mode("errorifexists").csv(path, header=True)


def write_variance_grids(path_rows: DataFrame, out_dir: str, experts: Sequence[str], folds: Sequence[int]) -> None:
    """One wide table per expert: power, fold_1 .. fold_k, from long (fold, power, v_e) rows."""
    for e in experts:
        wide = path_rows.groupBy("power").pivot("fold", list(folds)).agg(F.first(f"v_{e}"))
        wide = wide.select("power", *[F.col(str(q)).alias(f"fold_{q}") for q in folds]).orderBy("power")
        wide.coalesce(1).write.mode("errorifexists").csv(os.path.join(out_dir, e), header=True)


def read_variance_grids(spark: SparkSession, out_dir: str, experts: Sequence[str], folds: Sequence[int]) -> DataFrame:
    schema = ", ".join(["power double"] + [f"fold_{q} double" for q in folds])
    frames = [
        spark.read.csv(os.path.join(out_dir, e), header=True, schema=schema).select(F.lit(e).alias("expert"), "*")
        for e in experts
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def lookup_variances(grid: DataFrame, power: float, folds: Sequence[int]) -> dict[int, dict[str, float]]:
    """Per fold, each expert's variance at one power; a power off the grid is an error."""
    rows = grid.where(F.abs(F.col("power") - F.lit(power)) < 1e-9).collect()
    if not rows:
        raise ValueError(f"power {power} is not on the variance grid")
    return {q: {r["expert"]: r[f"fold_{q}"] for r in rows} for q in folds}
