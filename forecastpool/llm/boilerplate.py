"""Removing lines that many sites repeat.

A line's sites are counted with sketches, which merge while lines are aggregated; only where
a sketch cannot tell the two sides of the threshold apart are the sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved
from .text import lines, set_aside, trimmed

LEAST_SITES = 10
SKETCH_BITS = 12
ADDED = ("n_lines", "n_removed", "_doc", "_gone", "_lines")


def widespread_lines(found: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Lines on at least ``least_sites`` distinct sites, with the place where each comes first.

    ``found`` has ``line`` (a hash), ``site``, ``doc_id`` and ``at``. A line on many sites
    occurs at least as often, so rarer lines need no sketch.
    """
    often = found.groupBy("line").agg(F.count("site").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where(F.col("n") >= least_sites)
    spread = found.join(often.select("line"), "line", "left_semi").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = saved(often.join(spread, "line").select("line", "first", "sites"), "spread")
    doubt = 1 + int(least_sites * 4 / 2 ** (SKETCH_BITS / 2))
    near = F.abs(F.col("sites") - least_sites) <= doubt
    exact = found.join(spread.where(near).select("line"), "line", "left_semi").select("line", "site").distinct()
    exact = exact.groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= least_sites).select("line")
    sure = spread.where(~near & (F.col("sites") > least_sites)).select("line")
    return spread.join(sure.union(exact), "line", "left_semi").select("line", "first")


def remove_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` without the lines that at least ``least_sites`` sites have, but for each line's first place.

    Lines are compared without white space at their ends; lines of white space stay. The
    first place is the smallest (``doc_id``, line number), so no line is lost altogether,
    and a document copied to many sites stays whole once. Adds ``n_lines`` and
    ``n_removed``. A missing text stays missing, with no lines. A missing site counts as
    no site. All other columns pass through; one with the name of an added column
    gets ``input_`` before it. ``doc_id`` names a document: rows that
    repeat an id lose the same lines.
    """
    docs = set_aside(docs, ADDED)
    site = f"input_{site}" if site in ADDED else site
    text = F.posexplode(lines(F.col("text"))).alias("at", "line")
    found = docs.select("doc_id", F.col(site).cast("string").alias("site"), text).withColumn("line", trimmed(F.col("line"))).where("line <> ''")
    found = saved(found.withColumn("line", F.xxhash64("line")), "lines")
    wide = widespread_lines(found, least_sites)
    gone = found.join(wide, "line").where(F.struct("doc_id", "at") != F.col("first"))
    gone = gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("_gone")).withColumnRenamed("doc_id", "_doc")
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left").withColumn("_lines", lines(F.col("text")))
    kept = F.array_join(F.filter("_lines", lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that sites share, and how many lines went."""
    clean = remove_boilerplate(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return clean.select("doc_id", "n_lines", "n_removed", "text")
