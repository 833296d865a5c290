"""Chat transcripts as training text that can be read back exactly.

A turn is ``<|im_start|>``, the role, a line end, the text and ``<|im_end|>`` with a line end.
Control strings begin with ``<|``. Each turn is written as it is, read back and compared; if
it does not come back identical, its text is written with a backslash inside every ``<|``.
The parser takes one backslash out of ``<\\|``, so every text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """One backslash more in every ``<``, any backslashes, ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    """A role on one line: its percent signs and line ends in hexadecimal."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), escaped_role(role), F.lit("\n"), text, F.lit(END))


def parsed(formatted: Column) -> Column:
    """The turns, as an array of (role, text), that a formatted text holds.

    A control string where the grammar has none makes that turn's text null.
    """
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    body = lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t))
    cut = lambda t: F.instr(body(t), F.lit("\n"))
    return F.transform(turns, lambda t: F.struct(
        unescaped_role(F.substring(body(t), F.lit(1), cut(t) - 1)).alias("role"),
        F.when(~body(t).contains("<|"), unescaped(F.substring(body(t), cut(t) + 1, F.length(t)))).alias("text"),
    ))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, and where in it the loss applies.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    follow ``turn``, then role and text where that is equal or missing; repeated rows are
    repeated turns. A missing role or text is empty. Rows without a ``conv_id`` form one
    conversation. Returns ``formatted`` and ``loss``, the places (``start`` from 0, and
    ``length``, in characters) of the assistant's texts. A conversation's text is one
    value, so it has to fit one task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    back = parsed(rendered(F.col("role"), F.col("text")))
    same = (F.size(back) == 1) & F.coalesce(F.get(back, F.lit(0)) == F.struct("role", "text"), F.lit(False))
    rows = rows.withColumn("written", F.when(same, F.col("text")).otherwise(escaped(F.col("text"))))
    rows = rows.withColumn("piece", rendered(F.col("role"), F.col("written")))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select(
        "conv_id", "piece", F.row_number().over(order).alias("place"),
        F.when(F.col("role") == LEARNED_ROLE, F.struct(
            (F.sum(F.length("piece")).over(order.rowsBetween(W.unboundedPreceding, 0)) - F.length("written") - len(END)).alias("start"),
            F.length("written").alias("length"),
        )).alias("loss"),
    )
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", "loss"))).alias("turns"))
    return whole.select(
        "conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"), F.array_compact(F.col("turns.loss")).alias("loss")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of every formatted conversation, taken from its text and loss places alone."""
    texts = F.transform("loss", lambda s: unescaped(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"])))
    read = formatted.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"), F.array_join(texts, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
