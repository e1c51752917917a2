"""Chat formatting: conversations as one marked-up text each, with the parts a model is trained on.

``<|im_start|>role``, a line break, the turn's text and ``<|im_end|>`` make a block; neighbouring turns of one
role share a block, divided by ``<|im_sep|>``.  Texts are escaped so that none holds a control string: a
backslash goes into every ``<|``, and one more where backslashes stand between already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, SEPARATOR, END, ROLE_BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_break|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``segments`` and ``formatted``, the segments' texts on end.

    A segment has ``text`` and ``in_loss``, true for the text of an assistant's turn.  Turns are ordered by
    ``turn``, ties by role and text.  A missing role or text counts as empty, a missing ``conv_id`` is a
    conversation of its own, and repeated rows are repeated turns.  A line break in a role is marked up as well.
    An empty table gives an empty result, and other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Where blocks begin, then each block's turns: every turn is copied once, however long the conversation.
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")),
                      lambda n: (n == 1) | (F.col("turns")[n - 1]["role"] != F.col("turns")[F.greatest(n - 2, F.lit(0))]["role"]))
    blocks = F.transform("starts", lambda n, k: F.slice(
        "turns", n, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - n))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("in_loss"))
    own = lambda turn: F.struct(escape(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("in_loss"))
    segments = F.flatten(F.transform("blocks", lambda block: F.concat(
        F.array(plain(F.concat(F.lit(START), F.replace(escape(block[0]["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))), own(block[0])),
        F.flatten(F.transform(F.slice(block, 2, F.size(block)), lambda turn: F.array(plain(F.lit(SEPARATOR)), own(turn)))),
        F.array(plain(F.lit(END + "\n"))))))
    return (ordered.withColumn("starts", starts).withColumn("blocks", blocks)
            .select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")
    role = lambda block: F.substring_index(block, "\n", 1)
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(F.substring(block, F.length(role(block)) + 2, F.length(block)), r"<\|im_sep\|>", -1),
        lambda text: F.struct(unescape(F.replace(F.substring(role(block), len(START) + 1, F.length(block)), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
                              unescape(text).alias("text")))))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of the turns and of the trained text, all read back from formatted conversations."""
    read = formatted.withColumn("_turns", read_turns(F.col("formatted")))
    turns = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    return read.withColumn("_loss", loss).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
