"""Conversations as training text, with a mask of what the model learns to say.

Turns are gathered and sorted for each conversation, neighbouring turns of one
role are merged into a message, and messages are written in a template. Its
control strings all start with ``<``; a ``<`` inside a role or text is followed
by a backslash, so no text can end its own turn, and everything can be read
back. All steps are DataFrame expressions.

A message is ``<s>ROLE<s:>TEXT</s>``; ``<s/>`` stands between merged turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD, NEXT, CLOSE = "<s>", "<s:>", "<s/>", "</s>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur; null becomes empty."""
    doubled = F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("\\\\"), F.lit("\\"))


def _segment(text: Column | str, loss: Column | bool) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def _message(message: Column) -> Column:
    """The segments of a message: its head, its turns with marks between them, its end."""
    turns = F.flatten(
        F.transform(
            message["texts"],
            lambda text, i: F.array(
                _segment(F.when(i == 0, F.concat(F.lit(OPEN), message["role"], F.lit(HEAD))).otherwise(F.lit(NEXT)), False),
                _segment(text, message["role"] == "assistant"),
            ),
        )
    )
    return F.concat(turns, F.array(_segment(CLOSE, False)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """The training text of every conversation: ``conv_id``, ``formatted``, ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. ``segments`` is an array of (text, loss) whose texts make up
    ``formatted``; those with ``loss`` are exactly the assistant's texts.

    Turns come in order of their number, nulls first; equal numbers are
    ordered by role and text, and repeated rows stay. A null role or text is an
    empty one. A null ``conv_id`` is a conversation of its own; an empty table
    gives an empty result.
    """
    turn = F.struct("turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.col("turns")[i]["role"]
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(F.greatest(i - 1, F.lit(0))))
    )
    bounded = sorted_turns.withColumn("starts", F.concat(starts, F.array(F.size("turns"))))
    messages = F.transform(
        F.sequence(F.lit(0), F.size("starts") - 2),
        lambda k: F.struct(
            role(F.col("starts")[k]).alias("role"),
            F.slice("turns", F.col("starts")[k] + 1, F.col("starts")[k + 1] - F.col("starts")[k])["text"].alias("texts"),
        ),
    )
    written = bounded.select("conv_id", F.flatten(F.transform(messages, _message)).alias("segments"))
    return written.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: str) -> Column:
    """The turns in a formatted text, as an array of (role, text)."""
    messages = F.filter(F.split(formatted, CLOSE), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(message, HEAD)
        role = unescaped(F.substring(parts[0], len(OPEN) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], NEXT), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the output of ``format_conversations``, as counts and digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text and
    newline of every turn), ``loss_chars``, ``loss_sha256`` (the text under the
    mask) and ``formatted_chars``.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"), learned.alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
