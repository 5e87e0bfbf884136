"""Conversations as training text, with markers around turns that can always be read back.

A user's turn is ``[INST] text [/INST]``, an assistant's is a space, the text and ``</s>``, any other role's is ``[ROLE]role[TEXT]text[/ROLE]``;
``<s>`` opens a conversation.  Each turn is written, read back by the parser and compared with its source.  Where they differ, or the text holds anything
that a tokeniser would take for a marker, its markers get a backslash after their first character, which the parser takes away again.  So no marker is
left inside a text.  Then the whole conversation is read back and compared.  Everything is an expression of Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_MARKS = r"(/?s>|/?INST\]|/?ROLE\]|TEXT\])"
_TURN = r"(?s)\[INST\] .*? \[/INST\]| .*?</s>|\[ROLE\].*?\[/ROLE\]"


def escaped(text: Column) -> Column:
    """Put one more backslash into every marker, escaped or not."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARKS}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Take one backslash out of every escaped marker."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARKS}", "$1$2$3")


def _rendered(role: Column, text: Column) -> Column:
    return (F.when(role == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
            .when(role == "assistant", F.concat(F.lit(" "), text, F.lit("</s>")))
            .otherwise(F.concat(F.lit("[ROLE]"), escaped(role), F.lit("[TEXT]"), text, F.lit("[/ROLE]"))))


def _read(turn: Column) -> Column:
    inner = F.substring(turn, F.lit(7), F.length(turn) - 13)
    role = F.substring_index(inner, "[TEXT]", 1)
    return (F.when(turn.startswith("[INST] "), F.struct(
                F.lit("user").alias("role"), unescaped(F.substring(turn, F.lit(8), F.length(turn) - 15)).alias("text")))
            .when(turn.startswith(" "), F.struct(
                F.lit("assistant").alias("role"), unescaped(F.substring(turn, F.lit(2), F.length(turn) - 5)).alias("text")))
            .otherwise(F.struct(unescaped(role).alias("role"),
                                unescaped(F.substring(inner, F.length(role) + 7, F.length(inner))).alias("text"))))


def _turns(formatted: Column) -> Column:
    return F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    return F.transform(_turns(formatted), _read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, a row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``loss_spans`` has ``start`` (from 0) and ``length``, in characters, of the assistant's texts in ``formatted``.  Turns
    are in the order of ``turn``, nulls last, then ``role`` and ``text``; repeated rows are turns of their own.  A null role or text is empty; a null
    ``conv_id`` is a conversation too.  One conversation is one row, so its turns meet in one task.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", "turn", source.alias("source"))
    rows = rows.withColumn("plain", _rendered(F.col("source.role"), F.col("source.text")))
    clear = ~F.col("source.text").rlike(rf"[<\[]\\*{_MARKS}") & (parsed(F.col("plain")) == F.array("source"))
    rows = rows.withColumn("written", F.when(clear, F.col("plain")).otherwise(
        _rendered(F.col("source.role"), escaped(F.col("source.text")))))
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "source.role", "source.text")
    size = F.length("written")
    placed = rows.select("conv_id", "source", "written", F.row_number().over(order).alias("place"),
                         (F.sum(size).over(order.rowsBetween(W.unboundedPreceding, 0)) - size + 4).alias("start"))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "source", "written", "start"))).alias("turns"))
    whole = grouped.select("conv_id", "turns", F.concat(F.lit("<s>"), F.concat_ws("", "turns.written")).alias("formatted"))
    spans = F.transform(F.filter("turns", lambda t: t["source"]["role"] == "assistant"), lambda t: F.struct(
        t["start"].cast("int").alias("start"), (F.length(t["written"]) - 5).alias("length")))
    differs = F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    return whole.select("conv_id", F.when(parsed(F.col("formatted")) == F.col("turns.source"), F.col("formatted"))
                        .otherwise(differs.cast("string")).alias("formatted"), spans.alias("loss_spans"))


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns, and of the text under the loss mask, as read back from formatted conversations."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    # A span begins after the space that opens an assistant's turn.  Cutting it out of its turn spares counting from the start of the text.
    answers = F.filter(_turns(F.col("formatted")), lambda t: t.startswith(" "))
    loss = F.zip_with(answers, "loss_spans", lambda t, s: unescaped(F.substring(t, F.lit(2), s["length"])))
    return (formatted.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"),
                             F.concat_ws("", loss).alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
