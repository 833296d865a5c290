"""Checked conversion of numeric text into declared decimal types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import stripped

# A plain decimal number: optional sign, digits, optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def integer_digits(text: Column) -> Column:
    """Number of integer digits of plain decimal text, leading zeros not counted."""
    whole = F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1)
    return F.length(whole)


def fitting_decimal(precision: int, scale: int) -> str:
    """Pattern of the plain decimals that fit decimal(precision, scale)."""
    return rf"^[+-]?(?=[0-9])0*[0-9]{{0,{precision - scale}}}(\.[0-9]+)?$"


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when trimmed non-empty text is a plain decimal that fits decimal(precision, scale).

    NULL or empty text yields NULL (neither fit nor failure).
    """
    c = stripped(col)
    present = c != F.lit("")
    ok = c.rlike(PLAIN_DECIMAL) & (integer_digits(c) <= F.lit(precision - scale))
    return F.when(present, ok)


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Decimal value of text that fits the type, else NULL (rounded half up to the scale)."""
    c = stripped(col)
    return F.when(fits_decimal(c, precision, scale), c.try_cast(f"decimal({precision},{scale})"))


def to_integer(col: Column) -> Column:
    """Whole-number text (trimmed) as bigint; anything else gives NULL."""
    c = stripped(col)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))
