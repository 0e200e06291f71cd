"""Conversations as training texts with marked turns and a loss mask.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``
and a line feed. Control strings inside a text are always escaped, so every mark
in the result is a real one. Each conversation is read back by the same fixed
grammar, which refuses marks inside a turn, and must come back identical.
Everything is expressed in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def read_turns(formatted: Column) -> Column:
    """Parse a formatted text into its turns, an array of (role, text).

    Null if the text is anything but whole turns, or a turn has a control string inside.
    """
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    written = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def sound(part: Column) -> Column:
        return part.startswith(START) & part.contains("\n") & (F.locate("<|", part, 2) == 0)

    def turn(part: Column) -> Column:
        line_end = F.locate("\n", part)
        return F.struct(
            F.url_decode(F.substring(part, F.lit(len(START) + 1), line_end - (len(START) + 1))).alias("role"),
            unescape(F.substring(part, line_end + 1, F.length(part))).alias("text"))

    return F.when((F.element_at(parts, -1) == "") & F.forall(written, sound), F.transform(written, turn))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation.

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn``, then role,
    then text, nulls first, and repeated rows are repeated turns. A null role or
    text counts as empty; rows without a ``conv_id`` form one conversation.
    ``loss_spans`` has the start (from 0) and length, in code points of
    ``formatted``, of every text of ``learn_role``.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    written = said.withColumn("body", escape(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length(_header(F.col("role"))) + F.length("body") + len(END)
    placed = (written.withColumn("at", F.row_number().over(order))
              .withColumn("start", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.length("body") - len(END)))
    whole = (placed.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("at", "start", "role", "text", "body"))).alias("turns"))
             .withColumn("formatted", F.array_join(F.transform(
                 "turns", lambda t: F.concat(_header(t["role"]), t["body"], F.lit(END))), "")))
    identical = read_turns(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    learned = F.transform(F.filter("turns", lambda t: t["role"] == learn_role), lambda t: F.struct(
        t["start"].cast("int").alias("start"), F.length(t["body"]).alias("length")))
    return whole.select(
        "conv_id", F.when(identical, F.col("formatted")).otherwise(
            F.raise_error(F.lit("a formatted conversation does not read back as its turns"))).alias("formatted"),
        learned.alias("loss_spans"))
