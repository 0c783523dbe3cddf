"""Chat transcripts as training examples, one for each assistant reply."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Strings that tokenizers commonly treat as control tokens.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL_START = "(" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    r"""Break up control strings with a backslash after their first character; backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Turn rows ``(conv_id, turn, role, text)`` into one example for every assistant reply.

    An example is the formatted conversation up to and including the reply.  Only the reply is
    trainable: it covers ``loss_length`` characters of ``text`` from ``loss_start`` (counted from 0).
    Turns after the last reply form one more example with nothing to train, so the examples
    hold every turn.  ``n_turns`` counts the turns in the example and orders a conversation's examples.

    Null roles and texts are empty; turns without a number come last; equal numbers are ordered by role
    and text and repeated rows stay repeated.  Rows with a null conv_id form one conversation.  A
    conversation is one value of its own examples, so it has to fit into a task's memory.
    Other input columns are left out.  An empty table gives no examples.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)))
    formatted = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        heads.alias("heads"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"),
    )
    nth = F.explode(F.filter(F.sequence(F.lit(1), F.size("replies")), lambda i: F.get("replies", i - 1) | (i == F.size("replies"))))
    examples = formatted.select("*", nth.alias("n_turns"))
    before = F.zip_with(F.slice("heads", 1, F.col("n_turns") - 1), F.slice("texts", 1, F.col("n_turns") - 1), lambda head, text: F.concat(head, text, F.lit(END)))
    opened = examples.select(
        "conv_id",
        "n_turns",
        F.get("replies", F.col("n_turns") - 1).alias("trained"),
        F.concat(F.array_join(before, ""), F.get("heads", F.col("n_turns") - 1)).alias("context"),
        F.get("texts", F.col("n_turns") - 1).alias("last"),
    )
    return opened.select(
        "conv_id",
        "n_turns",
        F.concat("context", "last", F.lit(END)).alias("text"),
        F.length("context").alias("loss_start"),
        F.when(F.col("trained"), F.length("last")).otherwise(0).alias("loss_length"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digest each conversation from its examples alone: turns, trained text and formatted length.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` and ``loss_chars``
    cover the trained replies, unescaped and in order.
    """
    loss = F.expr("substring(text, loss_start + 1, loss_length)")
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.sort_array(F.collect_list(F.struct("n_turns", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    blocks = F.filter(F.split("whole", re.escape(END)), lambda block: block != "")
    turns = F.transform(blocks, lambda block: F.split(F.substring(block, len(START) + 1, 2**31 - 1), re.escape(MIDDLE)))
    lines = F.transform(turns, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n")))
    trained = unescape(F.array_join(F.transform("losses", lambda x: x["loss"]), ""))
    read = read.select("conv_id", lines.alias("lines"), trained.alias("trained"), "formatted_chars")
    return read.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
