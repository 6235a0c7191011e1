"""Training examples from conversations: every assistant turn with all turns before it.

A turn is written as ``<|im_start|>role``, a newline, its text and ``<|im_end|>``. Where a
text itself holds ``<|``, a backslash is put between the two characters (one more if
some are there already), so texts can never pass for control strings and are restored
exactly. Only the example's own reply is marked for training, so over a conversation
each reply is learned once.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY = "assistant"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role takes one line: per cent signs and newlines are written as in URLs."""
    return escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def expand_replies(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars) from rows of (conv_id, turn, role, text).

    One example per assistant turn; ``text`` ends with that turn, and the reply to learn is the
    ``loss_chars`` characters from ``loss_start``. Turns after the last reply, or of a conversation
    without one, close the conversation as an example with nothing to learn (null start, no
    characters). A null role or text is empty; rows with equal turn numbers are all kept, ordered by
    role and text; a null turn comes first; rows without a conv_id are one conversation. An example
    is one value, so a conversation has to fit in memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        escape_text(t["text"]).alias("body")))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i)["role"] == REPLY) | (i == F.size("turns")))
    rows = whole.withColumn("turns", written).select("conv_id", "turns", F.posexplode(ends).alias("example", "last"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last") - 1),
                                      lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    own = F.element_at("turns", F.col("last"))
    learns = own["role"] == REPLY
    return (rows.withColumn("before", before).select(
        "conv_id", "example", F.concat("before", own["head"], own["body"], F.lit(END)).alias("text"),
        F.when(learns, F.char_length(F.concat("before", own["head"]))).cast("long").alias("loss_start"),
        F.when(learns, F.char_length(own["body"])).otherwise(0).cast("long").alias("loss_chars")))


def restore_conversations(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, replies, formatted_chars) read back from the examples.

    ``turns`` are the (role, text) pairs of the whole conversation, ``replies`` the texts marked for
    training in their order, ``formatted_chars`` the length of all its examples.
    """
    reply = F.when(F.col("loss_start").isNotNull(), F.struct(
        "example", F.expr("substring(text, int(loss_start) + 1, int(loss_chars))").alias("text")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.array_sort(F.collect_list(reply)).alias("replies"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    parts = F.split("text", r"<\|im_end\|>\n", -1)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.struct(
        _unescape_role(F.substring(F.substring_index(t, "\n", 1), len(START) + 1, 1 << 30)).alias("role"),
        unescape_text(t.substr(F.char_length(F.substring_index(t, "\n", 1)) + 2, F.char_length(t))).alias("text")))
    return whole.select("conv_id", turns.alias("turns"),
                        F.transform("replies", lambda r: unescape_text(r["text"])).alias("replies"), "formatted_chars")
