"""Quality rules as a ledger: every rule is evaluated once, every policy is a mask over the results.

A document's measurements and the bits of the rules that it fails are stored. Which rules
count is a separate choice, so a new policy, or the question what one rule costs, needs no
second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import SPACES, lines, set_aside, space_words, trimmed
from .toxicity import NO_TERMS, ToxicTerms, learn_terms, toxicity

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
ADDED = (
    "word_chars", "n_symbols", "n_words", "toxicity", "n_lines", "n_dup_lines", "n_repeat_words", "failures", "_words", "_lines", "_windows", "_sorted", "_starts",
)

# Each rule's name and the condition under which a document fails it; a rule's bit is its place.
# The limit of toxicity comes with the terms that it is measured by.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("toxic", "toxicity >= toxic_limit"),
)

# Rules that reject a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "prose": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words", "toxic"),
}


def mask(rules: tuple[str, ...]) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(r) for r in rules)


def measured(docs: DataFrame, text: str = "text", terms: ToxicTerms = NO_TERMS) -> DataFrame:
    """``docs`` with its measurements, bigint but for toxicity; a missing text measures 0 everywhere.

    n_words; word_chars, the characters in words; n_symbols; n_lines, the lines with a word;
    n_dup_lines, those equal to an earlier one; n_repeat_words, the words inside windows of
    eight words that occur more than once in the text; toxicity, the weight of ``terms`` per word.
    A column of ``docs`` with the name of an added one gets ``input_`` before it.
    """
    docs = set_aside(docs, ADDED)
    whole = F.coalesce(F.col(text), F.lit(""))
    size = lambda c: F.size(c).cast("long")
    base = docs.withColumns({
        "_words": space_words(F.col(text)),
        "_lines": F.filter(lines(F.col(text)), lambda x: trimmed(x) != ""),
        "word_chars": F.length(F.translate(whole, SPACES, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
    })
    base = base.withColumns({
        "n_words": size("_words"),
        "toxicity": toxicity(F.col(text), F.size("_words"), terms),
        "n_lines": size("_lines"),
        "n_dup_lines": size("_lines") - size(F.array_distinct("_lines")),
        "_windows": F.when(
            F.size("_words") > WINDOW_WORDS,
            F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS))),
        ),
    })
    # Only texts with a repeated window are sorted, to find where the repeats start.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    base = base.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.coalesce(F.get("_sorted", a)["h"] == F.get("_sorted", b)["h"], F.lit(False))
    places = F.filter(F.sequence(F.lit(0), F.size("_sorted") - 1), lambda k: same(k, k - 1) | same(k, k + 1))
    base = base.withColumn("_starts", F.when(F.col("_sorted").isNotNull(), F.array_sort(F.transform(places, lambda k: F.get("_sorted", k)["i"]))))
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, n: total + n,
    )
    base = base.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return base.drop("_words", "_lines", "_windows", "_sorted", "_starts")


def ledger(docs: DataFrame, text: str = "text", terms: ToxicTerms = NO_TERMS) -> DataFrame:
    """``docs`` with measurements and ``failures``, one bit for each rule of ``RULES`` that the row fails."""
    rules = [(name, rule.replace("toxic_limit", f"double('{terms.limit!r}')")) for name, rule in RULES]
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, rule) in enumerate(rules)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measured(docs, text, terms).withColumn("failures", total.cast("long"))


def passes(policy: str) -> F.Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy, how many documents fail it, and how many fail nothing else."""
    own = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    kinds = entries.groupBy(own.alias("failures")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    rows = kinds.select("failures", "n", F.explode(rules).alias("r")).select("failures", "n", "r.rule", "r.bit")
    fails = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures") == F.col("bit")
    return rows.groupBy("rule").agg(F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("n_failed"), F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failed_alone"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    entries = ledger(docs, terms=learn_terms(docs, read_table(spark, data_dir, "labels")))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("prose").alias("kept"), "failures", "toxicity",
    )
