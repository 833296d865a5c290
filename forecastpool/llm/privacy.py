"""Personal data in texts: exact forms are always reported, looser ones if labelers agree.

Mail addresses, network addresses, card and phone numbers of fixed forms are found by patterns. The
same data also come in looser forms, such as phone numbers without a country code or addresses that
spell out their signs, which dates and other numbers resemble. Nobody has marked which of those are
personal. So four labelers vote on every span, each by one kind of evidence, or abstain: its shape,
lists of known endings and prefixes, the words before it and those after it. How reliable each is follows from
how they agree (expectation-maximisation over the counts of all combinations of votes), and a
logistic model trained on the resulting chances decides about the looser spans.

All work on texts happens inside the rows that hold them; only counts of combinations leave them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A match begins where the last one ended or where no character before it could belong to it, so a long run is read once.
EXACT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DOT = r"(?: ?[(\[{]dot[)\]}] ?| dot |\.)"
LOOSE = {
    "email": rf"(?i)(?<!{_LOCAL}){_LOCAL}++(?: dot {_LOCAL}++){{0,3}}(?: ?[(\[{{]at[)\]}}] ?{_HOST}++(?:{_DOT}{_HOST}++)++| at {_HOST}++(?: dot {_HOST}++)++)",
    "phone": r"(?<![0-9A-Za-z+.,/_=@#-])(?:\(?[0-9]{2,5}(?:\) ?|[ ./-])[0-9]{2,8}(?:[ ./-][0-9]{2,8}){0,4}|0[0-9]{8,13})(?![0-9A-Za-z@_=/]|[.,-][0-9A-Za-z])",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {
    "email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?+[0-9]){15}", "phone": r"\+[0-9]",
    "loose email": r"(?i)[(\[{]at[)\]}]| dot ", "loose phone": r"[0-9]{2}[) ./-]{1,2}[0-9]{2}|0[0-9]{8}",
}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# Evidence of the labelers. Each pattern is looked for in the span, before it or after it.
DATES = r"^(?:(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}(?:[ ./-]|$)|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)?[0-9]{2}(?: |$)|(?:19|20)[0-9]{2}[ ./-](?:19|20)[0-9]{2})"
NUMBERS = r"^[0-9]{1,3}(?:[ .][0-9]{3})+$|^97[89][ -]"
GROUPED = r"^(?:\(?0?[0-9]{2,4}\)? ?[ ./-]?[0-9]{3}[ .-][0-9]{4}|\(?0[0-9]{1,4}\)?[ ./-]+[0-9]{3,}.*|0[0-9]{8,13})$"
ENDINGS = "com|org|net|edu|gov|info|biz|io|eu|uk|us|de|fr|es|it|nl|at|ch|be|pl|se|ca|au|mx|ar|br|in|jp|cn"
NAMED_BEFORE = (
    r"(?i)(?<![a-z])(?:phone|telephone|tel|call|mobile|cell|fax|contact|e-?mail|mail|write to|reach|address|ip|server|card|visa|mastercard|account"
    r"|telefon|handy|anruf|anrufen|karte|adresse|teléfono|llamar|llame|móvil|correo|tarjeta|téléphone|appeler|appelez|portable|courriel|carte)[^a-z\n]{0,3}(?:[a-z]{1,5}[^a-z\n]{1,3}){0,3}$"
)
OTHER_BEFORE = r"(?i)(?:(?<![a-z])(?:version|release|isbn|issn|pages?|order|invoice|item|ref|commit|section|chapter|no|nr|art|vol|line|build|id)[^a-z0-9\n]{0,3}|[$€£])$"
UNITS_AFTER = r"(?i)^ ?(?:[%€$£°]|(?:k?m|cm|mm|k?g|m?s|eur|usd|euros?|dollars?|million|people|years?)(?![a-z]))"
LABELERS = ("shape", "listed", "before", "after")
START = {"exact": 0.9, "loose": 0.3}
FIELDS = "kind string, form string, start long, end long, shape int, listed int, before int, after int, digits int"


def located(text: Column, pattern: str) -> Column:
    """Every match in a text: ``start`` and ``end`` in characters, ``hit``, and the text next to it as ``left`` and ``right``."""
    cells = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    row = "struct<start:bigint,end:bigint,hit:string,left:string,right:string>"

    def add(done: Column, cell: Column) -> Column:
        start = done["at"] + F.length(cell["gap"])
        end = start + F.coalesce(F.length(cell["hit"]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), cell["hit"].alias("hit"), F.right(cell["gap"], F.lit(60)).alias("left"), F.left(cell["gap"], F.lit(20)).alias("right"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one.cast(row))).alias("found"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{row}>").alias("found"))
    # The text right of a match is the beginning of the next gap.
    close = lambda done: F.transform(done["found"], lambda x, i: x.withField("right", F.get(done["found"], i + 1)["right"]))
    return F.filter(F.aggregate(cells, none, add, close), lambda x: x["hit"].isNotNull())


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def judged(kind: str, form: str, x: Column) -> Column:
    """A located match with the labelers' votes: 1 for personal data, -1 against, 0 for none."""
    hit, digits = x["hit"], F.regexp_replace(x["hit"], "[^0-9]", "")
    size, never = F.length(digits), F.lit(False)
    if kind == "email":
        valid = F.lit(True)
        shape = _vote(hit.rlike(r"@|[(\[{]") | hit.rlike("(?i) dot .* at "), never)
        listed = _vote(hit.rlike(f"(?i)(?:{ENDINGS})$"), ~hit.rlike("(?i)[^a-z][a-z]{2,6}$") | hit.rlike("(?i)(?: at | dot )(?:the|a|an|this) "))
    elif kind == "ip":
        valid = hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        shape, listed = _vote(valid, ~valid), _vote(never, hit.rlike(r"^(?:0|127)\."))
    elif kind == "card":
        valid = size.between(16, 19) & F.call_function("luhn_check", digits)
        shape, listed = _vote(valid, ~valid), _vote(digits.rlike("^[3-6]"), ~digits.rlike("^[2-6]"))
    else:
        valid = size.between(8, 15) if form == "exact" else size.between(7, 15)
        shape = _vote(valid & (F.lit(form == "exact") | hit.rlike(GROUPED)), ~valid | hit.rlike(DATES) | hit.rlike(NUMBERS))
        listed = _vote(hit.rlike(r"^(?:\+|00|\(?0[1-9]|1[ .-][2-9])"), never)
    before = _vote(x["left"].rlike(NAMED_BEFORE), x["left"].rlike(OTHER_BEFORE))
    after = _vote(never, F.coalesce(x["right"].rlike(UNITS_AFTER), never))
    # Exact forms that fail their check still teach what false findings look like.
    name = F.when(valid, form).otherwise("failed") if form == "exact" else F.lit(form)
    return F.struct(
        F.lit(kind).alias("kind"), name.alias("form"), x["start"].alias("start"), x["end"].alias("end"), shape.alias("shape"),
        listed.alias("listed"), before.alias("before"), after.alias("after"), F.least(size, F.lit(20)).alias("digits"),
    ).cast("struct<" + FIELDS.replace(" ", ":").replace(",:", ",") + ">")


def judged_spans(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``found``: all spans of all forms in each text, with the labelers' votes."""
    nothing = F.array().cast("array<struct<" + FIELDS.replace(" ", ":").replace(",:", ",") + ">>")

    def spans(kind: str, form: str, pattern: str, hint: str) -> Column:
        return F.when(F.col("text").rlike(hint), F.transform(located(F.col("text"), pattern), lambda x: judged(kind, form, x))).otherwise(nothing)

    every = [spans(k, "exact", EXACT[k], HINTS[k]) for k in KINDS] + [spans(k, "loose", p, HINTS[f"loose {k}"]) for k, p in LOOSE.items()]
    return saved(docs.select(*keep, F.filter(F.concat(*every), lambda x: (x["kind"] != "card") | (x["digits"] >= 13)).alias("found")), "judged-spans")


def reliabilities(counts: Sequence[tuple], steps: int = 100) -> list[float]:
    """Each combination's chance to be personal data, by expectation-maximisation.

    A row of ``counts`` is (kind, form, votes of the labelers, ..., n). A labeler is right with the same
    chance for all kinds; it starts at 0.8, worth 20 votes, so that few spans change little.
    """
    right, share = dict.fromkeys(LABELERS, 0.8), {}
    chances: list[float] = []
    for _ in range(steps):
        chances = []
        for kind, form, *rest in counts:
            first = share.get((kind, form), START.get(form, 0.1))
            odds = math.log(first / (1 - first))
            odds += sum(v * math.log(right[k] / (1 - right[k])) for k, v in zip(LABELERS, rest))
            chances.append(1 / (1 + math.exp(-odds)))
        for at, name in enumerate(LABELERS):
            votes = [(r[-1], p if r[2 + at] > 0 else 1 - p) for r, p in zip(counts, chances) if r[2 + at]]
            right[name] = min(0.99, (16 + sum(n * p for n, p in votes)) / (20 + sum(n for n, _ in votes)))
        for group in {r[:2] for r in counts}:
            mine = [(r[-1], p) for r, p in zip(counts, chances) if r[:2] == group]
            share[group] = (20 * START.get(group[1], 0.1) + sum(n * p for n, p in mine)) / (20 + sum(n for n, _ in mine))
    return chances


def _features(x) -> list[tuple[str, Column]]:
    """What the span classifier reads: every vote for and against, the kind, and the number of digits."""
    votes = [(f"{k}{v}", (x(k) == v).cast("double")) for k in LABELERS for v in (1, -1)]
    return votes + [(k, (x("kind") == k).cast("double")) for k in KINDS] + [("loose", (x("form") == "loose").cast("double")), ("size", x("digits") / 20.0)]


def train_classifier(found: DataFrame) -> dict[str, float]:
    """Weights of a logistic model of the spans' chances; none if there are no loose spans to judge.

    It learns from the counts of all combinations of votes, kind and digits, whose number does not grow with the texts.
    """
    names = ("kind", "form", *LABELERS, "digits")
    rows = found.select(F.inline("found")).groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).collect()
    if not any(r["form"] == "loose" for r in rows):
        return {}
    chances = reliabilities([tuple(r) for r in rows])
    both = [(*r[:-1], label, r["n"] * (p if label else 1 - p)) for r, p in zip(rows, chances) for label in (1.0, 0.0)]
    schema = "kind string, form string, " + ", ".join(f"{k} int" for k in (*LABELERS, "digits")) + ", label double, weight double"
    features = _features(F.col)
    table = found.sparkSession.createDataFrame(both, schema).select("label", "weight", *[c.alias(n) for n, c in features])
    table = VectorAssembler(inputCols=[n for n, _ in features], outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(table)
    return dict(zip([n for n, _ in features], map(float, model.coefficients))) | {"": float(model.intercept)}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``exact`` and ``spans`` of every row: arrays of kind, start and end, by kind and place.

    Takes ``doc_id`` and ``text``; other columns are left aside. ``exact`` holds the valid spans of exact form, ``spans`` also the
    loose ones that the classifier accepts and that no exact one overlaps. Places count characters, the end not included. A missing or
    empty text has none, repeated rows are judged alike, and an empty table gives no rows.
    """
    found = judged_spans(docs)
    weights = train_classifier(found)
    place = lambda x: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("order"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))
    exact = F.array_sort(F.transform(F.filter("found", lambda x: x["form"] == "exact"), place))
    rows = found.select("doc_id", "found", exact.alias("exact"))
    if not weights:
        return rows.select("doc_id", "exact", F.col("exact").alias("spans"))

    def accepted(x: Column) -> Column:
        score = F.lit(weights[""])
        for name, value in _features(lambda k: x[k]):
            score = score + weights[name] * value
        return (x["form"] == "loose") & (score > 0)

    clear = lambda x: ~F.exists("exact", lambda e: (e["start"] < x["end"]) & (x["start"] < e["end"]))
    more = F.transform(F.filter("found", lambda x: accepted(x) & clear(x)), place)
    return rows.select("doc_id", "exact", F.array_sort(F.concat("exact", more)).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the exact forms, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("exact", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(joined("exact"), 256).alias("base_sha256"), joined("spans").alias("spans"))
