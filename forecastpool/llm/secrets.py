"""Telling leaked credentials from strings that only look like them.

Any long run of letters, digits and a few signs is a candidate. A random forest, trained on
findings that people have judged, decides by the candidate's shape and by the words around it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import space_words

LEAST_CHARS = 16
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{LEAST_CHARS},}}={{0,2}}"
CONTEXT_CHARS = 80
TREES, DEPTH = 40, 6
TRAINING_ROWS = 20_000

# Pieces of ordinary words and names, which random strings seldom hold.
DICTIONARY = (
    "and", "ate", "com", "der", "ent", "for", "her", "http", "ich", "ing", "ion", "ment", "que", "ress", "sch", "ter", "that", "the", "tion", "ung", "ver", "with", "www",
)
FEATURES = ("n_chars", "changes", "digits", "capitals", "in_dictionary", "in_path", "assigned", "named_secret", "named_other")


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate of every whole text: ``doc_id``, ``at`` (its word's place), ``part``, ``candidate``, ``before`` and ``after``.

    ``part`` numbers the candidates of one word, as in JSON or addresses without spaces. ``before``
    and ``after`` are the characters next to the candidate, back to the one before it.

    Takes ``doc_id`` and ``text``. A missing text has no candidates.
    """
    words = docs.select("doc_id", space_words(F.col("text")).alias("words"))
    each = words.select("doc_id", "words", F.posexplode("words").alias("at", "word")).where(F.length("word") >= LEAST_CHARS)
    near = F.array_join(F.slice("words", F.greatest(F.col("at") - 2, F.lit(1)), F.least(F.col("at"), F.lit(3))), " ")
    each = each.select(
        "doc_id", "at", near.alias("near"), F.coalesce(F.get("words", F.col("at") + 1), F.lit("")).alias("next"),
        F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("_all"), F.split("word", CANDIDATE).alias("_gaps"),
    )
    parts = F.transform("_all", lambda c, i: F.struct(
        i.alias("part"), c.alias("candidate"), F.get("_gaps", i).alias("gap"), F.get("_all", i - 1).alias("previous"), F.get("_gaps", i + 1).alias("rest")))
    found = each.select("doc_id", "at", "near", "next", F.inline(parts))
    # A long key is a candidate too, and then names the one that follows it.
    named = F.when(F.col("part") == 0, F.concat_ws(" ", "near", "gap")).when(F.col("gap").rlike("[A-Za-z0-9]"), F.col("gap")).otherwise(F.concat("previous", "gap"))
    return found.select("doc_id", "at", "part", "candidate", F.substring(named, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"), F.substring(F.concat_ws(" ", "rest", "next"), 1, CONTEXT_CHARS).alias("after"))


def described(found: DataFrame) -> DataFrame:
    """``found`` with the features that the forest reads, all double."""
    text = F.col("candidate")
    size = F.length(text)
    count = lambda c, pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    has = lambda c, pattern: c.rlike(pattern).cast("double")
    context = F.col("before")
    # What belongs to the same path or name as the candidate.
    joined = F.concat(F.regexp_extract("before", r"[^\s?&=,;\"']*$", 0), text, F.regexp_extract("after", r"^[^\s?&=,;\"']*", 0))
    return found.withColumns({
        "n_chars": size.cast("double"),
        "changes": count(text, r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])") / size,
        "digits": count(text, "[0-9]") / size,
        "capitals": count(text, "[A-Z]") / size,
        "in_dictionary": (size - F.length(F.regexp_replace(F.lower(text), "|".join(DICTIONARY), ""))) / size,
        "in_path": has(joined, r"://|/.*/|\.[a-z]{2,4}\b|@"),
        "assigned": has(context, r"[=:]>?[\s\\\"']*$"),
        "named_secret": has(context, r"(?i)token|secret|passw|pwd|auth|bearer|credential|key[\"']?\s*[=:]"),
        "named_other": has(context, r"(?i)commit|sha|md5|checksum|digest|hash|uuid|revision|etag"),
    })


def train_filter(labelled: DataFrame, most_rows: int = TRAINING_ROWS, seed: int = 11) -> PipelineModel:
    """A forest fitted on judged findings: the columns of ``findings`` and ``is_secret``, true or false.

    Where more than ``most_rows`` are given, those with the smallest hash are used, so a
    run can be repeated. Findings without a judgement are left out.
    """
    known = labelled.where("is_secret is not null").orderBy(F.xxhash64("doc_id", "at", "part", "candidate", "before"), "is_secret").limit(most_rows)
    rows = described(known).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows.select("label", *FEATURES))


def secret_chance(scored: Column) -> Column:
    return vector_to_array(scored)[1]


def scan_for_secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Every finding of every document with the forest's ``chance`` that it is a secret.

    The string itself is not returned, only its place, length and digest, so that the
    report leaks nothing.
    """
    scored = model.transform(described(findings(docs)))
    return scored.select(
        "doc_id", F.col("at").alias("word_at"), "part", F.length("candidate").alias("n_chars"), F.sha2("candidate", 256).alias("candidate_sha256"),
        secret_chance(F.col("probability")).alias("chance"),
    ).withColumn("is_secret", F.col("chance") >= 0.5)
