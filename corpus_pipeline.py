"""From raw documents to token ids: filter, clean, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept, written as a table in the shared
folder and read again, so that a lost executor costs a task and not the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastpool.llm import boilerplate, contamination, copies, pieces, quality, toxicity
from forecastpool.llm.saved import saved
from forecastpool.llm.text import brought_back
from forecastpool.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules for prose."""
    terms = toxicity.learn_terms(docs, read_table(spark, data_dir, "labels"))
    # Saved first: a filter on the ledger would otherwise evaluate every measurement again.
    return brought_back(saved(quality.ledger(docs, terms=terms), "ledger").where(quality.passes("prose")), docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; those left without a word go."""
    clean = boilerplate.remove_boilerplate(docs)
    empty = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^ \x09-\x0D]")
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return brought_back(clean.where(~F.coalesce(empty, F.lit(False))).withColumn("n_chars", size), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    gone = copies.near_copies(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold benchmark passages."""
    found = contamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    gone = found.where(contamination.contaminated()).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME))


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", without_shared_lines),
    ("near-copy removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
