"""Columns of words and lines of a text, for jobs that stay in the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def set_aside(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    """``docs`` with ``input_`` before the name of every column that is to be added under one of ``names``."""
    names = {n.lower() for n in names}
    taken = names | {c.lower() for c in docs.columns}
    columns = []
    for c in docs.columns:
        if c.lower() in names:
            while c.lower() in taken:
                c = f"input_{c}"
            taken.add(c.lower())
        columns.append(c)
    return docs if columns == docs.columns else docs.toDF(*columns)


def brought_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names, from a result that begins with them."""
    columns = result.select(result.columns[: len(docs.columns)])
    return columns if columns.columns == docs.columns else columns.toDF(*docs.columns)


def folded(text: Column) -> Column:
    """A missing text as an empty one, with A-Z lower-cased and all else as it is."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def space_words(text: Column) -> Column:
    """Words between spaces and the controls 9 to 13; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+"), "")


def letter_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(folded(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))
