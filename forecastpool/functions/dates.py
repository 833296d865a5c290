"""Parsing of the date texts found in the study files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import stripped

# Month/year text such as 03/2007; the month must be 01 to 12.
MONTH_YEAR = r"^(0[1-9]|1[0-2])/[0-9]{4}$"
# Reporting periods such as 03/01/2007.
MONTH_FIRST_YEAR = r"^(0[1-9]|1[0-2])/01/[0-9]{4}$"
# Month/day/year with one or two digits for month and day, such as 7/15/2010.
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_month(col: Column) -> Column:
    """First day of the month of MM/yyyy text (trimmed); NULL for any other shape."""
    c = stripped(col)
    return F.when(c.rlike(MONTH_YEAR), F.try_to_date(F.concat(F.lit("01/"), c), "dd/MM/yyyy"))


def parse_reporting_month(col: Column) -> Column:
    """Date of MM/01/yyyy text (trimmed); NULL for any other shape."""
    c = stripped(col)
    return F.when(c.rlike(MONTH_FIRST_YEAR), F.try_to_date(c, "MM/dd/yyyy"))


def parse_mdy(col: Column) -> Column:
    """Date of M/d/yyyy text (trimmed); impossible dates and other shapes give NULL."""
    c = stripped(col)
    return F.when(c.rlike(MONTH_DAY_YEAR), F.try_to_date(c, "M/d/yyyy"))


def week_block(date: Column) -> Column:
    """Seven-day block of the year counted from 1 January: 1 Jan is week 1, 31 Dec week 53."""
    return (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int")
