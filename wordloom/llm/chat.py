"""Chat training text rebuilt from conversation event logs.

A log holds what a chat service recorded: streamed pieces of messages, edits
that replace a message's text, and regenerations that start an answer anew.
Each message is folded, in sequence order, to its final text; each
conversation is then rendered with a template that marks turns and says which
text the loss covers.  Everything is built from Spark's own functions.

Template: ``<|turn|>role<|text|>text<|end|>`` per message.  Control strings
inside roles and texts get a backslash after their first character, one more
if backslashes stand there already, so ``unescaped`` restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What may not stand unescaped in a text: this template's marks and control
# strings that chat tokenizers commonly treat as special.
_CONTROL_REST = r"(?:\||/?s>|/?INST\]|/?SYS>)"
_ESCAPE = rf"([<\[])(\\*)(?={_CONTROL_REST})"
_UNESCAPE = rf"([<\[])\\(\\*)(?={_CONTROL_REST})"


def escaped(text: str | Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescaped(text: str | Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``conv_id, message, turn, seq, kind, role, text`` to ``conv_id, turn, role, text``.

    ``message`` names a message within its conversation.  A ``delta`` adds its
    text to the message; an ``edit`` replaces the text so far; a ``regenerate``
    drops it, and its own text (often null) begins the new answer.  Turn and
    role are the latest ones given.  Null text adds nothing.  Events with equal
    ``seq`` are ordered by kind, then text; an unknown kind is a delta.
    """
    order = ["seq", "kind", "text"]
    backwards = Window.partitionBy("conv_id", "message").orderBy(*[F.desc(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    restart = F.when(F.col("kind").isin("edit", "regenerate"), 1).otherwise(0)
    # Events before the last restart are gone; the restart itself opens the text.
    live = F.sum(restart).over(backwards) == restart
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c].alias(c)
    return events.withColumn("live", live).groupBy("conv_id", "message").agg(
        latest("turn"), latest("role"),
        F.sort_array(F.collect_list(F.when(F.col("live"), F.struct(*order)))).alias("parts"),
    ).select("conv_id", "turn", "role", F.array_join(F.col("parts.text"), "").alias("text"))


def formatted(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ``conv_id, turn, role, text``, one row per conversation.

    ``segments`` is an array of ``text, loss``; its texts joined are the
    training text, and ``loss`` marks those the model learns to write: the
    texts of ``trained_role``.  Null roles and texts are empty.  Turns are in
    ascending order, null first; equal turns by role, then text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", escaped(role).alias("role"), escaped(text).alias("text"), (role == trained_role).alias("loss")))).alias("turns"))
    plain = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), t["role"], F.lit(TEXT)).alias("text"), plain.alias("loss")),
        F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
        F.struct(F.lit(END).alias("text"), plain.alias("loss")))))
    return turns.select("conv_id", segments.alias("segments"))


def training_text(segments: str | Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str | Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(text: str | Column) -> Column:
    """Read a formatted text back: an array of ``role, text`` in turn order."""
    pieces = F.filter(F.split(text, r"\<\|turn\|\>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring_index(p, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))
