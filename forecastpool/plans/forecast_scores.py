"""Jobs over a labelled table of expert forecasts: repair, scores, rankings, summaries.

Each job takes the session and the folder holding the tables and returns a DataFrame.
The SQL constants beside them state the same results for DuckDB over the same tables
and serve as independent checks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import EXPERTS
from ..functions.probit import normal_quantile
from ..operators import scoring
from ..operators.ranking import exact_quantiles
from ..operators.repair import fit_repair
from ..session import new_output_dir
from ..sources.tables import read_table

FORECASTS = "expert_forecasts"
NEW_FORECASTS = "new_forecasts"
ECDF_POINTS = tuple(round(0.05 * i, 2) for i in range(1, 20))
PERCENTILES = tuple(round(0.01 * i, 2) for i in range(1, 100))
AUC_BINS = 5_000


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECASTS).select("row_id", "fold", "y", *EXPERTS)


def repaired_forecasts(spark: SparkSession, data_dir: str, count_col: str | None = None) -> DataFrame:
    raw = forecasts(spark, data_dir)
    return fit_repair(raw, EXPERTS).transform(raw, count_col)


def _long(df: DataFrame, models=EXPERTS) -> DataFrame:
    return scoring.long_forecasts(df, models, model_col="expert")


def forecast_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expert's forecasts outside (0, 1) replaced by its nearest valid value."""
    return repaired_forecasts(spark, data_dir, count_col="repaired").select(
        "row_id", "fold", "y", *EXPERTS, "repaired"
    )


def training_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.training_base_rates(forecasts(spark, data_dir))


def forecast_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _long(forecasts(spark, data_dir))
    return scoring.log_loss(long, ["fold", "expert"]).select(F.col("fold").cast("int"), "expert", "log_loss")


def forecast_asymmetric_score(spark: SparkSession, data_dir: str) -> DataFrame:
    df = forecasts(spark, data_dir)
    rates = scoring.training_base_rates(df).select("fold", F.col("training_base_rate").alias("c"))
    out = scoring.asymmetric_score(_long(df), rates, ["fold", "expert"], ["fold"])
    return out.select(F.col("fold").cast("int"), "expert", "asym_score")


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.auc(_long(forecasts(spark, data_dir)), ["fold", "expert"]).select(F.col("fold").cast("int"), "expert", "auc")


def forecast_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.gini(_long(forecasts(spark, data_dir)), ["fold", "expert"]).select(F.col("fold").cast("int"), "expert", "gini")


def forecast_normalized_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scoring.normalized_gini(_long(forecasts(spark, data_dir)), ["fold", "expert"])
    return out.select(F.col("fold").cast("int"), "expert", "normalized_gini", "implied_auc")


def with_mean_pool(df: DataFrame, experts=EXPERTS, name: str = "p_bar") -> DataFrame:
    total = F.col(experts[0])
    for e in experts[1:]:
        total = total + F.col(e)
    return df.withColumn(name, total / len(experts))


def expert_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four metrics per fold for the repaired experts and their equal-weight mean."""
    df = with_mean_pool(repaired_forecasts(spark, data_dir))
    long = scoring.long_forecasts(df, (*EXPERTS, "p_bar"))
    return scoring.fold_scores(long, scoring.training_base_rates(df))


def expert_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scoreboard(expert_fold_scores(spark, data_dir))


def cumulative_gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scoring.cumulative_gains(_long(forecasts(spark, data_dir)), ["expert"])
    return out.select("expert", "row_id", F.col("rank").cast("long"), F.col("positives").cast("long"), "gain")


def forecast_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of the stored forecasts for labelled and unlabelled rows alike."""
    labelled = forecasts(spark, data_dir).select("row_id", *EXPERTS).withColumn("labelled", F.lit(True))
    new = read_table(spark, data_dir, NEW_FORECASTS).select("row_id", *EXPERTS).withColumn("labelled", F.lit(False))
    both = with_mean_pool(labelled.unionByName(new))
    return both.select("row_id", "labelled", "p_bar")


def forecast_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of forecasts at or below each grid point, all points in one pass."""
    long = _long(forecasts(spark, data_dir))
    aggs = [F.avg((F.col("p") <= F.lit(x)).cast("double")).alias(f"s{i}") for i, x in enumerate(ECDF_POINTS)]
    wide = long.groupBy("expert").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(x).alias("x"), F.col(f"s{i}").alias("share")) for i, x in enumerate(ECDF_POINTS)])
    return wide.select("expert", F.inline(pairs))


def forecast_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1..99 from a bounded-memory sketch (rank error 1e-4 n)."""
    long = _long(forecasts(spark, data_dir))
    q = long.groupBy("expert").agg(F.percentile_approx("p", list(PERCENTILES), 10_000).alias("values"))
    probs = F.array(*[F.lit(p) for p in PERCENTILES])
    return q.select("expert", F.arrays_zip(probs.alias("p"), F.col("values").alias("value")).alias("z")).select(
        "expert", F.inline("z")
    ).select("expert", F.col("p").cast("double"), F.col("value").cast("double"))


def binned_auc_approx(spark: SparkSession, data_dir: str, bins: int = AUC_BINS) -> DataFrame:
    """AUC from class counts in bins whose edges are quantiles of the forecasts themselves.

    The state per group is at most ``bins`` rows, and forecasts that lie close together
    are told apart as well as any others.
    """
    from pyspark.ml.feature import Bucketizer
    from pyspark.sql import Window

    long = _long(forecasts(spark, data_dir)).where("p is not null")
    marks = long.select(F.percentile_approx("p", [i / bins for i in range(1, bins)], 10 * bins)).first()[0] or []
    edges = [-math.inf, *sorted(set(marks)), math.inf]
    long = Bucketizer(splits=edges, inputCol="p", outputCol="_bin").transform(long) if len(edges) > 2 else long.withColumn("_bin", F.lit(0.0))
    b = F.col("_bin")
    counts = long.groupBy("fold", "expert", b.alias("bin")).agg(
        F.sum(F.col("y").cast("long")).alias("pos"), F.sum((1 - F.col("y")).cast("long")).alias("neg")
    )
    w = Window.partitionBy("fold", "expert").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    return counts.withColumn("below", below).groupBy("fold", "expert").agg(
        F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).select(
        F.col("fold").cast("int"),
        "expert",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, exact quartiles (linear interpolation), mean, maximum and out-of-range counts."""
    long = _long(forecasts(spark, data_dir))
    simple = long.groupBy("expert").agg(
        F.min("p").alias("min"),
        F.avg("p").alias("mean"),
        F.max("p").alias("max"),
        F.count_if(F.col("p") <= 0).cast("long").alias("below_zero"),
        F.count_if(F.col("p") >= 1).cast("long").alias("above_one"),
    )
    q = exact_quantiles(long, ["expert"], "p", [0.25, 0.5, 0.75])
    wide = q.groupBy("expert").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("expert", "q1", "median", "q3")
    return simple.join(wide, "expert").select("expert", "min", "q1", "median", "mean", "q3", "max", "below_zero", "above_one")


def forecast_fold_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one folder per fold, then read the folders back with fold taken from the path."""
    out = new_output_dir(spark, "forecast-folds")
    forecasts(spark, data_dir).write.mode("errorifexists").partitionBy("fold").parquet(out)
    back = spark.read.option("basePath", out).parquet(out)
    return back.select("row_id", F.col("fold").cast("int"), "y", *EXPERTS)


def probit_information(spark: SparkSession, data_dir: str) -> DataFrame:
    df = repaired_forecasts(spark, data_dir)
    return df.select("row_id", *[normal_quantile(F.col(e)).alias(f"z_{e}") for e in EXPERTS])


# DuckDB statements of the same results, over views named after the tables.

_LONG_RAW = """
long AS (
  SELECT row_id, fold, y, 'rlr' AS expert, rlr AS p FROM expert_forecasts
  UNION ALL SELECT row_id, fold, y, 'rf', rf FROM expert_forecasts
  UNION ALL SELECT row_id, fold, y, 'xgb', xgb FROM expert_forecasts
)"""

_REPAIRED = """
bounds AS (
  SELECT min(rlr) FILTER (WHERE rlr > 0 AND rlr < 1) AS lo_rlr, max(rlr) FILTER (WHERE rlr > 0 AND rlr < 1) AS hi_rlr,
         min(rf) FILTER (WHERE rf > 0 AND rf < 1) AS lo_rf, max(rf) FILTER (WHERE rf > 0 AND rf < 1) AS hi_rf,
         min(xgb) FILTER (WHERE xgb > 0 AND xgb < 1) AS lo_xgb, max(xgb) FILTER (WHERE xgb > 0 AND xgb < 1) AS hi_xgb
  FROM expert_forecasts
),
repaired AS (
  SELECT row_id, fold, y,
    CASE WHEN rlr <= 0 THEN lo_rlr WHEN rlr >= 1 THEN hi_rlr ELSE rlr END AS rlr,
    CASE WHEN rf <= 0 THEN lo_rf WHEN rf >= 1 THEN hi_rf ELSE rf END AS rf,
    CASE WHEN xgb <= 0 THEN lo_xgb WHEN xgb >= 1 THEN hi_xgb ELSE xgb END AS xgb,
    CAST((rlr <= 0 OR rlr >= 1)::INT + (rf <= 0 OR rf >= 1)::INT + (xgb <= 0 OR xgb >= 1)::INT AS INT) AS repaired
  FROM expert_forecasts, bounds
)"""

FORECAST_REPAIR_SQL = f"WITH {_REPAIRED} SELECT row_id, fold, y, rlr, rf, xgb, repaired FROM repaired"

_RATES = """
per AS (SELECT fold, count(*) AS rows, sum(y) AS positives FROM expert_forecasts GROUP BY fold),
rates AS (
  SELECT fold, rows, positives,
         (sum(positives) OVER () - positives) / (sum(rows) OVER () - rows) AS training_base_rate,
         sum(positives) OVER () / sum(rows) OVER () AS overall_base_rate
  FROM per
)"""

TRAINING_BASE_RATES_SQL = f"""WITH {_RATES}
SELECT CAST(fold AS INT) AS fold, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
       training_base_rate, overall_base_rate FROM rates"""

FORECAST_LOG_LOSS_SQL = f"""WITH {_LONG_RAW}
SELECT fold, expert,
  CASE WHEN max(CASE WHEN p < 0 OR p > 1 THEN 1 ELSE 0 END) = 1 THEN NULL
       ELSE avg(CASE WHEN y = 1 THEN (CASE WHEN p = 0 THEN 'inf'::DOUBLE ELSE -ln(p) END)
                     ELSE (CASE WHEN p = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - p) END) END) END AS log_loss
FROM long GROUP BY fold, expert"""

FORECAST_ASYMMETRIC_SCORE_SQL = f"""WITH {_LONG_RAW}, {_RATES}
SELECT l.fold, expert,
  CASE WHEN max(CASE WHEN p < 0 OR p > 1 THEN 1 ELSE 0 END) = 1 THEN NULL
  ELSE avg((CASE WHEN y = 1 THEN (CASE WHEN p = 0 THEN '-inf'::DOUBLE ELSE ln(p / training_base_rate) END)
                 ELSE (CASE WHEN p = 1 THEN '-inf'::DOUBLE ELSE ln((1 - p) / (1 - training_base_rate)) END) END)
           / (CASE WHEN p <= training_base_rate THEN -ln(1 - training_base_rate) ELSE -ln(training_base_rate) END)) END AS asym_score
FROM long l JOIN rates r ON l.fold = r.fold GROUP BY l.fold, expert"""

_AUC_FROM = """
ranked AS (
  SELECT fold, expert, y,
         rank() OVER (PARTITION BY fold, expert ORDER BY p) + (count(*) OVER (PARTITION BY fold, expert, p) - 1) / 2.0 AS avg_rank
  FROM {source}
),
auc AS (
  SELECT fold, expert,
    CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
         THEN (sum(CASE WHEN y = 1 THEN avg_rank ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y))::DOUBLE
    END AS auc
  FROM ranked GROUP BY fold, expert
)"""

FORECAST_AUC_SQL = f"WITH {_LONG_RAW}, {_AUC_FROM.format(source='long')} SELECT fold, expert, auc FROM auc"

_GINI_FROM = """
ranks AS (
  SELECT fold, expert, y, row_number() OVER (PARTITION BY fold, expert ORDER BY p DESC, row_id) AS r FROM {source}
),
gini AS (
  SELECT fold, expert, avg(y::DOUBLE) AS m,
    CASE WHEN sum(y) > 0 THEN ((count(*) + 1) / 2.0 - sum(y * r)::DOUBLE / sum(y)) / count(*) END AS gini
  FROM ranks GROUP BY fold, expert
)"""

FORECAST_GINI_SQL = f"WITH {_LONG_RAW}, {_GINI_FROM.format(source='long')} SELECT fold, expert, gini FROM gini"

FORECAST_NORMALIZED_GINI_SQL = f"""WITH {_LONG_RAW}, {_GINI_FROM.format(source='long')}
SELECT fold, expert,
  CASE WHEN m > 0 AND m < 1 THEN gini / ((1 - m) / 2) END AS normalized_gini,
  CASE WHEN m > 0 AND m < 1 THEN (gini / ((1 - m) / 2) + 1) / 2 END AS implied_auc
FROM gini"""

_LONG_REPAIRED = """
long AS (
  SELECT row_id, fold, y, 'rlr' AS expert, rlr AS p FROM repaired
  UNION ALL SELECT row_id, fold, y, 'rf', rf FROM repaired
  UNION ALL SELECT row_id, fold, y, 'xgb', xgb FROM repaired
  UNION ALL SELECT row_id, fold, y, 'p_bar', (rlr + rf + xgb) / 3 FROM repaired
)"""

EXPERT_FOLD_SCORES_SQL = f"""WITH {_REPAIRED}, {_LONG_REPAIRED}, {_RATES},
{_AUC_FROM.format(source='long')}, {_GINI_FROM.format(source='long')},
other AS (
  SELECT l.fold, expert,
    avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss,
    avg((CASE WHEN y = 1 THEN ln(p / training_base_rate) ELSE ln((1 - p) / (1 - training_base_rate)) END)
        / (CASE WHEN p <= training_base_rate THEN -ln(1 - training_base_rate) ELSE -ln(training_base_rate) END)) AS asym_score
  FROM long l JOIN rates r ON l.fold = r.fold GROUP BY l.fold, expert
)
SELECT o.fold, o.expert AS model, log_loss, asym_score, auc, gini
FROM other o JOIN auc a ON o.fold = a.fold AND o.expert = a.expert JOIN gini g ON o.fold = g.fold AND o.expert = g.expert"""

EXPERT_SCOREBOARD_SQL = f"""WITH s AS ({EXPERT_FOLD_SCORES_SQL})
SELECT model, avg(log_loss) AS log_loss, avg(asym_score) AS asym_score, avg(auc) AS auc, avg(gini) AS gini
FROM s GROUP BY model"""

CUMULATIVE_GAINS_CURVE_SQL = f"""WITH {_LONG_RAW},
ranks AS (
  SELECT expert, row_id, y,
         row_number() OVER (PARTITION BY expert ORDER BY p DESC, row_id) AS rank,
         sum(y) OVER (PARTITION BY expert ORDER BY p DESC, row_id ROWS UNBOUNDED PRECEDING) AS positives,
         sum(y) OVER (PARTITION BY expert) AS all_pos, count(*) OVER (PARTITION BY expert) AS n
  FROM long
)
SELECT expert, row_id, CAST(rank AS BIGINT) AS rank, CAST(positives AS BIGINT) AS positives,
       positives / all_pos::DOUBLE - rank / n::DOUBLE AS gain FROM ranks"""

FORECAST_MEAN_POOL_SQL = """
SELECT row_id, true AS labelled, (rlr + rf + xgb) / 3 AS p_bar FROM expert_forecasts
UNION ALL SELECT row_id, false, (rlr + rf + xgb) / 3 FROM new_forecasts"""

FORECAST_ECDF_SQL = f"""WITH {_LONG_RAW}, pts AS (SELECT CAST(round(i * 0.05, 2) AS DOUBLE) AS x FROM range(1, 20) t(i))
SELECT expert, x, avg(CASE WHEN p <= x THEN 1.0 ELSE 0.0 END) AS share FROM long, pts GROUP BY expert, x"""

FORECAST_SUMMARY_SQL = f"""WITH {_LONG_RAW}
SELECT expert, min(p) AS min, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, avg(p) AS mean,
       quantile_cont(p, 0.75) AS q3, max(p) AS max,
       count(*) FILTER (WHERE p <= 0) AS below_zero, count(*) FILTER (WHERE p >= 1) AS above_one
FROM long GROUP BY expert"""

FORECAST_FOLD_FILES_ROUNDTRIP_SQL = "SELECT row_id, fold, y, rlr, rf, xgb FROM expert_forecasts"
