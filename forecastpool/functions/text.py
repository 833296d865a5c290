"""Text cleaning as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def stripped(col: Column) -> Column:
    """Text without white space at its ends: spaces, tabs and line ends."""
    spaced = F.trim(col)
    # Spaces are trimmed much faster than a list of characters, which few values need.
    others = (spaced < F.lit("!")) | (F.right(spaced, F.lit(1)) < F.lit("!"))
    return F.when(others, F.btrim(spaced, F.lit(WHITE_SPACE))).otherwise(spaced)


def clean_text(col: str | Column, null_words: tuple[str, ...] = ()) -> Column:
    """Trim white space; empty text and any of ``null_words`` (exact case) become NULL."""
    c = stripped(F.col(col) if isinstance(col, str) else col)
    missing = c == F.lit("")
    for word in null_words:
        missing = missing | (c == F.lit(word))
    return F.when(missing, F.lit(None).cast("string")).otherwise(c)
