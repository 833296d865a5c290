"""Feature encoding shared by the two studies: bands, mean fills, category levels.

Anything learned from data (means, level vocabularies) is fitted once with one small
aggregate and kept, so that new rows are encoded with the training values.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band(col: Column, bands: Sequence[tuple[float, float, str]], missing: str = "NA") -> Column:
    """Name of the right-closed band (lo, hi] holding the value; ``missing`` otherwise.

    The lowest break itself, values outside every band and NULL all fall in ``missing``.
    """
    expr = None
    for lo, hi, name in bands:
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(missing))


@dataclass
class MeanFill:
    """Column means learned from a training table; NULLs are replaced by them."""

    means: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in self.means.items()}
        )

    def to_json(self) -> str:
        return json.dumps(self.means)


def fit_mean_fill(df: DataFrame, columns: Sequence[str]) -> MeanFill:
    """Arithmetic mean of the non-NULL values of each column, in one aggregate."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return MeanFill({c: (None if row[c] is None else float(row[c])) for c in columns})
