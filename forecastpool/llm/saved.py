"""Results kept as tables in the shared folder, so that later steps neither repeat them nor lose them with an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
