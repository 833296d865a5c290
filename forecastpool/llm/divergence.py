"""How far the wording of each source is from that of its language and of the other sources.

A source's share of a term is smoothed, so that a term it never uses still has a small one.
Comparing all sources over all terms would touch every term for every pair. But a term that a
source never uses always has the same share there. So each pair starts from what it would differ
by if neither source used any term; what one source's own terms change is added from a table of its
shares and how many terms have them; and only terms that both use need a correction for the pair.

Those corrections come from a frequent-pattern tree. The row of a term lists the sources that
use it, in their order, with their shares there. Equal rows are merged and counted, and rows that
begin alike share a path from the root. A node stands for all terms below it, and corrects
the pairs of its source with the sources above it once for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved

UNIT = 1_000_000_000
LEAST_DOCS = 10
TOP_TERMS = 10
HELD_TERMS = 400_000
TREE_PAIRS = 4_000_000
COUNTED = "lang string, source string, term string, n long, docs long"
CORRECTED = "a int, b int, value long"

# Every byte that is no part of a term becomes a space; A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and source: each term's occurrences and texts, and one row without a term.

    The counts of a task are handed on whenever ``HELD_TERMS`` of them have come together.
    """

    def rows(groups) -> pa.RecordBatch:
        names = [(*group, term, n, docs[term]) for group, (total, docs) in groups.items() for term, n in total.items()]
        names += [(*group, None, 0, 0) for group in groups]
        columns = list(zip(*names))
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.record_batch(arrays, ["lang", "source", "term", "n", "docs"])

    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for text, lang, source in zip(*(batch.column(i) for i in range(3))):
            total, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            words = (text.as_py() or "").encode().translate(_TERM_BYTES).split()
            before = len(total)
            total.update(words)
            docs.update(set(words))
            held += len(total) - before
            if held >= HELD_TERMS:
                yield rows(groups)
                groups, held = {}, 0
    if groups:
        yield rows(groups)


def term_rows(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang``, ``term``, its ``total`` and its ``items`` (source, n), for terms in enough texts of the language.

    One more row per language, without a term, lists all of its sources.
    """
    named = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    # Dealt by language and term once; both groupings below keep to that.
    counts = named.mapInArrow(_count_terms, COUNTED).repartition("lang", "term")
    per_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("_docs"), F.collect_list(F.struct("source", "n")).alias("items"))
    return saved(rows.where((F.col("_docs") >= least_docs) | F.col("term").isNull()).drop("_docs"), "term-rows")


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, exact for any count; NULL where no term is kept."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(19,0)) * {UNIT}BD) div nullif(cast({total} as decimal(20,0)) + 2 * terms, 0)")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair corrections of the tree that the sorted rows of a task form, one slice of rows at a time."""
    for batch in batches:
        path, times = batch.column(0), batch.column(1).to_numpy()
        size = np.diff(path.offsets.to_numpy())
        cells = path.flatten()
        source, share, none = (cells.field(i).to_numpy() for i in range(3))
        start = np.cumsum(size) - size
        step = max(1, TREE_PAIRS // max(int(size.max(initial=1)) ** 2, 1))
        for at in range(0, len(size), step):
            part = slice(at, at + step)
            above, node, value = _tree_corrections(source, share, none, start[part], size[part], times[part])
            yield pa.record_batch([pa.array(above, pa.int32()), pa.array(node, pa.int32()), pa.array(value, pa.int64())], ["a", "b", "value"])


def _tree_corrections(source, share, none, start, size, times):
    """Sums over all nodes and their ancestors: source above, source of the node, correction.

    ``share`` holds the terms' shares and ``none`` the same source's share of a term it never uses.
    """
    apart = lambda p, q: (p - q) * (p - q) // (p + q)
    branched = np.zeros(len(size), bool)
    keys, values = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for depth in range(int(size.max(initial=0))):
        rows = np.flatnonzero(size > depth)
        here, last = start[rows] + depth, np.maximum(rows - 1, 0)
        # A row goes on in the node of the row before it while both are alike.
        other = start[last] + np.minimum(depth, size[last] - 1)
        alike = (rows > 0) & (size[last] > depth) & (source[here] == source[other]) & (share[here] == share[other])
        branched[rows] |= ~alike
        first = np.flatnonzero(branched[rows])
        if depth:
            node, above = here[first][:, None], start[rows[first]][:, None] + np.arange(depth)
            p, q, p0, q0 = share[above], share[node], none[above], none[node]
            value = apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0)
            values.append((value * np.add.reduceat(times[rows], first)[:, None]).ravel())
            keys.append(((source[above].astype(np.int64) << 32) + source[node]).ravel())
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, np.concatenate(values))
    return distinct >> 32, distinct & 0xFFFFFFFF, total


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Takes ``text``, ``lang`` and ``source``; NULL counts as empty text in each, and other columns are
    left aside. Rows ``pair`` give the distance to every other source of the language, rows ``term``
    the ``top`` terms that the source uses more than its language does. A source without kept terms has
    distances all the same, and a language without kept terms distances of 0. Repeated rows count each
    time; an empty table gives no rows.
    """
    rows = term_rows(docs, least_docs)
    items = rows.select("lang", "term", F.col("total").alias("term_total"), F.inline("items"))
    langs = rows.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("total").alias("lang_total"))
    numbered = F.row_number().over(Window.orderBy("lang", "source")) - 1
    sources = items.groupBy("lang", "source").agg(F.sum("n").alias("source_total")).join(langs, "lang")
    sources = saved(sources.withColumn("none", _share("0", "source_total")).withColumn("id", numbered), "term-sources")
    used = items.where("n > 0").join(sources, ["lang", "source"]).withColumn("p", _share("n", "source_total"))

    # One row for each different path of the tree, with the number of terms that have it.
    paths = used.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("id", "p", "none"))).alias("path"))
    paths = paths.where(F.size("path") > 1).groupBy("path").agg(F.count("*").alias("times"))
    tree = paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_corrections, CORRECTED)

    one = sources.select("lang", F.col("id").alias("a"), F.col("none").alias("none_a"), "terms")
    two = sources.select("lang", F.col("id").alias("b"), F.col("none").alias("none_b"))
    unused = one.join(two, "lang").where("a != b").select("a", "b", F.coalesce(F.col("terms") * _apart("none_a", "none_b"), F.lit(0)).alias("value"))
    shares = used.groupBy("lang", F.col("id").alias("a"), "p", F.col("none").alias("none_a")).agg(F.count("*").alias("times"))
    alone = shares.join(two, "lang").where("a != b").groupBy("a", "b").agg(
        F.sum(F.col("times") * (_apart("p", "none_b") - _apart("none_a", "none_b"))).alias("value"))
    both_ways = lambda df: df.union(df.select("b", "a", "value"))
    pairs = unused.union(both_ways(alone)).union(both_ways(tree)).groupBy("a", "b").agg(F.sum("value").alias("value"))
    named = pairs.join(sources.select(F.col("id").alias("a"), "lang", "source"), "a").join(sources.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    more = used.withColumn("q", _share("term_total", "lang_total")).where("p > q")
    terms = columns(more.select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value")), "term")
    return columns(named, "pair").union(terms.where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence(read_table(spark, data_dir, "documents"))
