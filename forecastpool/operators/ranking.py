"""Order-dependent aggregates that scale past one task per group.

A window partitioned only by a group sends every row of that group to one task. Here the
rows are range-partitioned on (group, order) instead, so a group - even one holding a
third of all rows, or one huge run of tied scores - is spread over many slices. Running
totals are computed inside each slice, then shifted by the totals of the slices before
it, which form a table of at most (slices + groups) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

SLICE = "_slice"


def _slices(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of ``sum_cols`` within each group.

    ``order_by`` must order the rows of a group uniquely (add a key as the last term),
    so the result does not depend on partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(g) for g in group_cols] + list(order_by)
    staged = df.repartitionByRange(_slices(spark), *keys).withColumn(SLICE, F.spark_partition_id())
    # The slice boundaries come from sampling; freezing them keeps the two passes
    # below consistent even if a task is re-run after an executor loss.
    staged = staged.checkpoint(eager=True)

    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)
    numbers = {c: F.col(c).cast("long" if isinstance(staged.schema[c].dataType, whole) else "double") for c in sum_cols}
    within = Window.partitionBy(SLICE, *group_cols).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumns({f"_local_{c}": F.sum(n).over(within) for c, n in numbers.items()})
    totals = staged.groupBy(SLICE, *group_cols).agg(*[F.sum(n).alias(f"_tot_{c}") for c, n in numbers.items()])
    before = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(SLICE).alias("_at"),
        *[F.col(g).alias(f"_of_{g}") for g in group_cols],
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    # A slice is one range of (group, order), so the offsets number at most slices + groups.
    same = F.col(SLICE) == F.col("_at")
    for g in group_cols:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return local.join(F.broadcast(offsets), same).select(
        *df.columns, *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(prefix + c) for c in sum_cols]
    )


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Sample quantiles with linear interpolation between order statistics.

    With sorted values x_1..x_n and h = (n - 1) p + 1 the quantile is
    x_floor(h) + (h - floor(h)) (x_floor(h)+1 - x_floor(h)). Values are first reduced to
    their distinct counts, ranked with :func:`running_totals`, and the two order
    statistics are looked up by rank, so no group is ever held in one task.
    Returns one row per group and probability: group columns, ``p``, ``value``.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = running_totals(counts, group_cols, [F.col(value_col).asc()], ["_n"], prefix="_cum")
    sizes = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    targets = (
        sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_h", (F.col("_size") - 1) * F.col("p") + 1)
        .withColumn("_lo", F.floor("_h").cast("bigint"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_size")))
        .withColumn("_frac", F.col("_h") - F.col("_lo"))
    )
    # Each distinct value covers ranks (cum - n, cum]; find the ones holding _lo and _hi.
    # The targets hold one row per group and probability, a size fixed by the caller,
    # so they are broadcast and the ranked values are scanned in place, not shuffled.
    ranked = ranked.withColumn("_first", F.col("_cum_n") - F.col("_n") + 1)
    targets = F.broadcast(targets)
    lo = targets.join(
        ranked.alias("r"),
        [*[targets[g] == F.col(f"r.{g}") for g in group_cols],
         (targets["_lo"] >= F.col("r._first")) & (targets["_lo"] <= F.col("r._cum_n"))],
    ).select(*[targets[g] for g in group_cols], targets["p"], targets["_hi"], targets["_frac"], F.col(f"r.{value_col}").alias("_x_lo"))
    hi = ranked.alias("s")
    lo = F.broadcast(lo)
    both = lo.join(
        hi,
        [*[lo[g] == F.col(f"s.{g}") for g in group_cols],
         (lo["_hi"] >= F.col("s._first")) & (lo["_hi"] <= F.col("s._cum_n"))],
    ).select(
        *[lo[g] for g in group_cols],
        lo["p"],
        (lo["_x_lo"] + lo["_frac"] * (F.col(f"s.{value_col}") - lo["_x_lo"])).alias("value"),
    )
    return both
