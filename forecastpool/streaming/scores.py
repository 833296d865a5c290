"""Scoring unlabelled forecasts as they arrive, with a saved pool.

The pool is fitted once, saved with its power, variances and repair values, and loaded
by the stream; scoring is a stateless per-row map, so each row's probability depends
only on the row and the saved model, and the file sink with its checkpoint writes each
row exactly once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ensemble import EnsembleModel
from ..session import new_output_dir
from .loan_streams import arriving

NEW_FORECASTS = "new_forecasts"


def run_scoring(spark: SparkSession, model_path: str, arrivals: str, out: str, pattern: str = "*.parquet", max_files: int | None = None) -> None:
    model = EnsembleModel.load(spark, model_path)
    schema = spark.read.parquet(os.path.join(arrivals, pattern)).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(arrivals).select("row_id", *model.experts)
    scored = model.transform(rows).select("row_id", "p_hat")
    query = (
        scored.writeStream.format("parquet").outputMode("append")
        .option("path", os.path.join(out, "scores"))
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final pool on the labelled forecasts, then score the unlabelled
    table as a stream with the loaded model."""
    from ..plans.ensemble_jobs import Study

    model, _ = Study(spark, data_dir).final_model()
    out = new_output_dir(spark, "stream-scores")
    model_path = os.path.join(out, "model")
    model.save(spark, model_path)
    folder, pattern = arriving(spark, data_dir, NEW_FORECASTS)
    run_scoring(spark, model_path, folder, out, pattern)
    return spark.read.parquet(os.path.join(out, "scores")).select("row_id", F.col("p_hat").cast("double"))
