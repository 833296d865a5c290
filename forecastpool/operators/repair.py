"""Repair of probability forecasts that are not strictly between 0 and 1.

The replacement values are learned once (one small aggregate) and kept, so that new
rows are repaired with the values of the training table, never those of their batch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Modes: "both" replaces p <= 0 by the least valid value and p >= 1 by the greatest.
# "lower" only raises p <= 0. "negative" only raises p < 0 (zeros survive).
# "least" replaces p <= 0 and p >= 1 alike by the least valid value.
MODES = ("both", "lower", "negative", "least")


@dataclass
class RepairModel:
    lower: dict[str, float]
    upper: dict[str, float]
    mode: str = "both"
    columns: list[str] = field(default_factory=list)

    def repaired(self, name: str, col: Column | None = None) -> Column:
        c = F.col(name) if col is None else col
        lo = F.lit(self.lower[name])
        hi = F.lit(self.upper[name])
        if self.mode == "both":
            return F.when(c <= 0, lo).when(c >= 1, hi).otherwise(c)
        if self.mode == "lower":
            return F.when(c <= 0, lo).otherwise(c)
        if self.mode == "negative":
            return F.when(c < 0, lo).otherwise(c)
        if self.mode == "least":
            return F.when((c <= 0) | (c >= 1), lo).otherwise(c)
        raise ValueError(f"unknown repair mode {self.mode}")

    def changed(self, name: str) -> Column:
        c = F.col(name)
        if self.mode in ("both", "least"):
            return (c <= 0) | (c >= 1)
        if self.mode == "lower":
            return c <= 0
        return c < 0

    def transform(self, df: DataFrame, count_col: str | None = None) -> DataFrame:
        """Replace out-of-range forecasts in place; optionally count replacements per row."""
        out = df
        if count_col:
            flags = [F.coalesce(self.changed(c).cast("int"), F.lit(0)) for c in self.columns]
            total = flags[0]
            for f in flags[1:]:
                total = total + f
            out = out.withColumn(count_col, total)
        return out.withColumns({c: self.repaired(c) for c in self.columns})

    def to_json(self) -> str:
        return json.dumps({"lower": self.lower, "upper": self.upper, "mode": self.mode, "columns": self.columns})

    @staticmethod
    def from_json(text: str) -> "RepairModel":
        d = json.loads(text)
        return RepairModel(d["lower"], d["upper"], d["mode"], d["columns"])


def fit_repair(df: DataFrame, columns: Sequence[str], mode: str = "both") -> RepairModel:
    """Least and greatest value strictly inside (0, 1) per column, in one aggregate.

    Fails when a column has no valid value, since there is then nothing to repair with.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    aggs = []
    for c in columns:
        valid = (F.col(c) > 0) & (F.col(c) < 1)
        aggs.append(F.min(F.when(valid, F.col(c))).alias(f"lo_{c}"))
        aggs.append(F.max(F.when(valid, F.col(c))).alias(f"hi_{c}"))
    row = df.agg(*aggs).first()
    lower, upper = {}, {}
    for c in columns:
        if row[f"lo_{c}"] is None:
            raise ValueError(f"forecast column {c} has no value strictly between 0 and 1")
        lower[c] = float(row[f"lo_{c}"])
        upper[c] = float(row[f"hi_{c}"])
    return RepairModel(lower, upper, mode, list(columns))
