"""Scores of probability forecasts, computed per group in long form.

Forecasts are unpivoted to (id, fold, y, model, p) so that every metric for every model
and fold is one grouped aggregate rather than one job per model. Ranking metrics go
through :mod:`.ranking`, which never holds a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import running_totals

INF = float("inf")


def long_forecasts(
    df: DataFrame, models: Sequence[str], keep: Sequence[str] = ("row_id", "fold", "y"), model_col: str = "model", value_col: str = "p"
) -> DataFrame:
    """Unpivot forecast columns into (keep..., model, p)."""
    return df.unpivot(list(keep), list(models), model_col, value_col)


def base_rate(df: DataFrame, label: str = "y") -> float:
    return float(df.agg(F.avg(F.col(label).cast("double"))).first()[0])


def training_base_rates(df: DataFrame, fold: str = "fold", label: str = "y") -> DataFrame:
    """Per fold: size, positives, the base rate of all other folds, and the overall rate."""
    per = df.groupBy(fold).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("positives"))
    everything = Window.partitionBy()
    total_rows = F.sum("rows").over(everything)
    total_pos = F.sum("positives").over(everything)
    other_rows = total_rows - F.col("rows")
    return per.select(
        F.col(fold).cast("int").alias(fold),
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.when(other_rows > 0, (total_pos - F.col("positives")) / other_rows).alias("training_base_rate"),
        (total_pos / total_rows).alias("overall_base_rate"),
    )


def _out_of_range(p):
    return p.isNull() | (p < 0) | (p > 1)


def _loss(y, p):
    """Negative log likelihood of one forecast; +inf for a certain miss."""
    return F.when(
        y == 1, F.when(p == 0, F.lit(INF)).otherwise(-F.log(p))
    ).otherwise(F.when(p == 1, F.lit(INF)).otherwise(-F.log1p(-p)))


def _scaled_gain(y, p, c):
    """Gain over the baseline c, in units of what the forecast's side of c can win."""
    gain = F.when(
        y == 1, F.when(p == 0, F.lit(-INF)).otherwise(F.log(p) - F.log(c))
    ).otherwise(F.when(p == 1, F.lit(-INF)).otherwise(F.log1p(-p) - F.log1p(-c)))
    return gain / F.when(p <= c, -F.log1p(-c)).otherwise(-F.log(c))


def log_loss(long: DataFrame, by: Sequence[str], label: str = "y", p: str = "p") -> DataFrame:
    """Mean negative log likelihood per group; +inf for a certain miss, NULL if any p is outside [0, 1]."""
    pc = F.col(p)
    bad = F.max(_out_of_range(pc).cast("int"))
    return long.groupBy(*by).agg(F.when(bad == 1, F.lit(None).cast("double")).otherwise(F.avg(_loss(F.col(label), pc))).alias("log_loss"))


def asymmetric_score(long: DataFrame, baselines: DataFrame, by: Sequence[str], on: Sequence[str], label: str = "y", p: str = "p", c: str = "c") -> DataFrame:
    """Mean of gain / scale against a per-group baseline ``c`` joined on ``on``.

    gain = ln(p/c) if y = 1 else ln((1-p)/(1-c)); scale = -ln(1-c) if p <= c else -ln(c).
    ``baselines`` has one row per fold.
    """
    joined = long.join(F.broadcast(baselines.select(*on, c)), list(on), "inner")
    pc = F.col(p)
    bad = F.max(_out_of_range(pc).cast("int"))
    score = F.avg(_scaled_gain(F.col(label), pc, F.col(c)))
    return joined.groupBy(*by).agg(F.when(bad == 1, F.lit(None).cast("double")).otherwise(score).alias("asym_score"))


def auc(long: DataFrame, by: Sequence[str], label: str = "y", p: str = "p") -> DataFrame:
    """Exact area under the ROC curve per group, ties counted as one half (Mann-Whitney).

    Rows are first reduced to class counts per distinct score, so heavy ties cost one
    row; the running count of negatives below each score comes from :func:`running_totals`.
    NULL when a group lacks positives or negatives.
    """
    distinct = (
        long.where(F.col(p).isNotNull())
        .groupBy(*by, p)
        .agg(
            F.sum(F.col(label).cast("long")).alias("_pos"),
            F.sum((1 - F.col(label)).cast("long")).alias("_neg"),
        )
    )
    ranked = running_totals(distinct, by, [F.col(p).asc()], ["_neg"])
    below = F.col("cum__neg") - F.col("_neg")
    return ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") * (below + 0.5 * F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).select(
        *by,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"),
    )


def ranked_by_forecast(long: DataFrame, by: Sequence[str], label: str = "y", p: str = "p", key: str = "row_id") -> DataFrame:
    """Add 1-based ``rank`` by descending forecast, ties by ascending key, and running positives."""
    base = long.withColumn("_one", F.lit(1)).withColumn("_y", F.col(label).cast("long"))
    ranked = running_totals(base, by, [F.col(p).desc(), F.col(key).asc()], ["_one", "_y"])
    return ranked.withColumnRenamed("cum__one", "rank").withColumnRenamed("cum__y", "positives").drop("_one", "_y")


def gini(long: DataFrame, by: Sequence[str], label: str = "y", p: str = "p", key: str = "row_id") -> DataFrame:
    """Unnormalized Gini: ((n + 1)/2 - sum(y r)/sum(y)) / n with r the rank of ranked_by_forecast.

    Also returns the positives' share ``m`` for normalization. NULL with no positives.
    """
    ranked = ranked_by_forecast(long, by, label, p, key)
    y = F.col(label).cast("double")
    return ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(y).alias("_p"),
        F.sum(y * F.col("rank")).alias("_yr"),
    ).select(
        *by,
        F.when(F.col("_p") > 0, ((F.col("_n") + 1) / 2 - F.col("_yr") / F.col("_p")) / F.col("_n")).alias("gini"),
        (F.col("_p") / F.col("_n")).alias("_m"),
    )


def normalized_gini(long: DataFrame, by: Sequence[str], label: str = "y", p: str = "p", key: str = "row_id") -> DataFrame:
    """Gini over that of a perfect forecast, (1 - m)/2, and the AUC it implies."""
    g = gini(long, by, label, p, key)
    valid = (F.col("_m") > 0) & (F.col("_m") < 1)
    ng = F.when(valid, F.col("gini") / ((1 - F.col("_m")) / 2))
    return g.select(*by, ng.alias("normalized_gini"), ((ng + 1) / 2).alias("implied_auc"))


def cumulative_gains(long: DataFrame, by: Sequence[str], label: str = "y", p: str = "p", key: str = "row_id") -> DataFrame:
    """Per row: rank, running positives, and gain = positives / all positives - rank / n."""
    ranked = ranked_by_forecast(long, by, label, p, key)
    totals = long.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("long")).alias("_p"))
    return ranked.join(F.broadcast(totals), list(by), "inner").withColumn(
        "gain", F.when(F.col("_p") > 0, F.col("positives") / F.col("_p")) - F.col("rank") / F.col("_n")
    ).drop("_n", "_p")


def fold_scores(
    long: DataFrame, rates: DataFrame, fold: str = "fold", model: str = "model", label: str = "y", p: str = "p", key: str = "row_id"
) -> DataFrame:
    """All four metrics per (fold, model), from one ranking of the forecasts.

    ``rates`` is :func:`training_base_rates` of the labelled table; its training base rate
    is the asymmetric score's baseline for the fold.
    """
    by = [fold, model]
    baselines = F.broadcast(rates.select(fold, F.col("training_base_rate").alias("_c")))
    ranked = ranked_by_forecast(long, by, label, p, key).join(baselines, fold, "left")
    y, pc = F.col(label), F.col(p)
    loss, gain = _loss(y, pc), _scaled_gain(y, pc, F.col("_c"))
    # Tied forecasts meet in one row, which the area under the curve needs; the rest are sums.
    tied = ranked.groupBy(*by, p).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(y.cast("long")).alias("_pos"),
        F.sum(y.cast("double") * F.col("rank")).alias("_yr"),
        F.max(F.col("rank") - F.col("positives")).alias("_above"),
        F.sum(loss).alias("_loss"),
        F.sum(gain).alias("_gain"),
    ).withColumn("_neg", F.col("_n") - F.col("_pos"))
    known = pc.isNotNull()
    totals = tied.groupBy(*by).agg(
        F.max(_out_of_range(pc)).alias("_bad"),
        *[F.sum(c).alias(c) for c in ("_n", "_pos", "_yr", "_loss", "_gain")],
        F.sum(F.when(known, F.col("_pos"))).cast("double").alias("_p"),
        F.sum(F.when(known, F.col("_neg"))).cast("double").alias("_q"),
        F.sum(F.when(known, F.col("_pos") * (F.col("_above") - 0.5 * F.col("_neg")))).alias("_lost"),
    )
    return totals.select(
        F.col(fold).cast("int").alias(fold),
        model,
        F.when(~F.col("_bad"), F.col("_loss") / F.col("_n")).alias("log_loss"),
        F.when(~F.col("_bad"), F.col("_gain") / F.col("_n")).alias("asym_score"),
        F.when((F.col("_p") > 0) & (F.col("_q") > 0), 1 - F.col("_lost") / (F.col("_p") * F.col("_q"))).alias("auc"),
        F.when(F.col("_pos") > 0, ((F.col("_n") + 1) / 2 - F.col("_yr") / F.col("_pos")) / F.col("_n")).alias("gini"),
    )


def scoreboard(scores: DataFrame, model: str = "model", fold: str = "fold", metrics: Sequence[str] = ("log_loss", "asym_score", "auc", "gini")) -> DataFrame:
    """Unweighted mean over folds of each per-fold metric."""
    return scores.groupBy(model).agg(*[F.avg(m).alias(m) for m in metrics])
