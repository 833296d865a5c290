"""Finding the texts of a benchmark in training documents with a positional index.

The index holds, for the rarest words of every test passage, the documents and places where
they occur. Places are shifted by the word's own place in the passage, so that the words of
one occurrence agree on where it would begin; only such agreements are read word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved
from .text import letter_words

WINDOW_WORDS = 13
RAREST = 3
NEAR_WORDS = 8
BROADCAST_TERMS = 500_000


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc_id`` and ``at`` for every place in ``docs`` of a word listed in ``terms``.

    The terms, distinct words, are sent to the documents rather than the other way round,
    at most ``BROADCAST_TERMS`` at a time; a longer list takes more passes.
    """
    passes = max(1, -(-terms.count() // BROADCAST_TERMS))
    words = docs.select("doc_id", F.posexplode(letter_words(F.col("text"))).alias("at", "term"))
    found = None
    for k in range(passes):
        part = words.join(F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k)), "term")
        found = part if found is None else found.union(part)
    return found.select("term", "doc_id", "at")


def rare_places(items: DataFrame, docs: DataFrame) -> DataFrame:
    """The places in every item of the ``RAREST`` words of each of its windows, by their count in ``docs``.

    Words that no document has are passed over, as a near copy may have changed them. ``whole``
    tells whether a place belongs to a window without such words, which alone can occur exactly.
    """
    words = saved(items.select("item_id", "n", "size", F.posexplode("words").alias("place", "term")), "test-words")
    counts = postings(docs, words.select("term").distinct()).groupBy("term").agg(F.count("*").alias("often"))
    counted = words.join(counts, "term").withColumn("start", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("place") - F.col("size") + 1), F.least(F.col("place"), F.col("n") - F.col("size")))))
    order = W.partitionBy("item_id", "start").orderBy("often", "place")
    whole = F.count("*").over(W.partitionBy("item_id", "start")) == F.col("size")
    ranked = counted.withColumns({"rank": F.row_number().over(order), "whole": whole}).where(F.col("rank") <= RAREST)
    return ranked.groupBy("item_id", "place", "term", "size").agg(F.bool_or("whole").alias("whole"))


def near_hits(shifted: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` where enough rare words would begin an item within ``NEAR_WORDS`` of each other.

    Cells are twice that wide and overlap by half, so that some cell holds all of any such words.
    """
    half = F.floor(F.col("begin") / NEAR_WORDS)
    cells = shifted.select("doc_id", "item_id", "place", "size", "begin", F.explode(F.array(half, half + 1)).alias("cell"))
    groups = cells.groupBy("doc_id", "item_id", "cell").agg(F.collect_set(F.struct("begin", "place")).alias("all"), F.least(F.lit(RAREST), F.first("size")).alias("least"))
    groups = groups.where(F.size("all") >= F.col("least"))
    close = lambda a: F.filter("all", lambda b: (b["begin"] >= a["begin"]) & (b["begin"] <= a["begin"] + NEAR_WORDS))
    enough = F.exists("all", lambda a: F.size(F.array_distinct(F.transform(close(a), lambda b: b["place"]))) >= F.col("least"))
    return groups.where(enough).select("doc_id", "item_id")


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Exact and near occurrences of the windows of ``items`` in every document.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns are ignored.
    Words are lower-cased runs of letters, digits and characters beyond ASCII. A window is
    ``size`` consecutive words of an item, or a whole item that is shorter; a missing or
    empty text has none. Returns per row of ``docs`` ``n_words``, ``matches`` (begin, end
    and item of every window found, in word places), ``n_hit``, the words inside any match,
    and ``near_items``, the items of which several rare words occur in the right order
    within ``NEAR_WORDS`` words of their places. An item without an id is left out.
    """
    kept = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), letter_words(F.col("text")).alias("words"))
    kept = kept.distinct().select(F.struct("item_id", F.xxhash64("words")).alias("key"), "item_id", "words", F.size("words").alias("n"))
    kept = saved(kept.where("n > 0").withColumn("size", F.least("n", F.lit(size))), "items")
    places = saved(rare_places(kept.drop("item_id").withColumnRenamed("key", "item_id"), docs), "rare-places")
    index = saved(postings(docs, places.select("term").distinct()), "postings")
    shifted = index.join(places, "term").select("doc_id", "item_id", "place", "size", "whole", (F.col("at") - F.col("place")).alias("begin"))
    enough = lambda c: c >= F.least(F.lit(RAREST), F.first("size"))
    exact = shifted.where("whole").groupBy("doc_id", "item_id", "begin").agg(F.count("*").alias("c"), enough(F.count("*")).alias("ok")).where("ok")
    near = near_hits(shifted).groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id.item_id")).alias("near_items")).withColumnRenamed("doc_id", "_near")
    tried = exact.join(kept.withColumnRenamed("item_id", "name"), exact["item_id"] == kept["key"])
    tried = tried.groupBy("doc_id").agg(F.collect_list(F.struct("name", "begin", "words", "n", "size")).alias("_tried")).withColumnRenamed("doc_id", "_doc")
    tried = tried.join(near, F.col("_doc") == F.col("_near"), "full").select(F.coalesce("_doc", "_near").alias("_doc"), "_tried", "near_items")
    # Texts cross the network rather than their words, which take twice the room.
    read = docs.select("doc_id", "text").join(tried, F.col("doc_id") == F.col("_doc"), "left").withColumn("_words", letter_words(F.col("text")))

    def windows(t):
        same = lambda i: (t["begin"] + i >= 0) & (F.slice("_words", F.greatest(t["begin"] + i + 1, F.lit(1)), t["size"]) == F.slice(t["words"], i + 1, t["size"]))
        starts = F.filter(F.sequence(F.lit(0), t["n"] - t["size"]), same)
        return F.transform(starts, lambda i: F.struct((t["begin"] + i).alias("begin"), (t["begin"] + i + t["size"]).alias("end"), t["name"].alias("item_id")))

    none = F.array().cast("array<struct<begin: int, end: int, item_id: string>>")
    matches = F.coalesce(F.array_sort(F.flatten(F.transform("_tried", windows))), none)
    read = read.select("doc_id", F.size("_words").cast("long").alias("n_words"), matches.alias("matches"), F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"))
    step = lambda s, m: F.struct(F.greatest(s["end"], m["end"]).alias("end"), (s["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(s["end"], m["begin"]))).alias("n"))
    hit = F.aggregate("matches", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda s: s["n"].cast("long"))
    return read.withColumn("n_hit", hit)


def contaminated() -> F.Column:
    """Whether at least a twentieth of a document's words belong to benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words and items of the benchmark that it holds."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "near_items",
    )
