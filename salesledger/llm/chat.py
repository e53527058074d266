"""Chat formatting by prefix-target expansion, with DataFrame functions only.

Every assistant turn becomes one training example: all turns before it are context and only
that reply is trainable.  What follows the last assistant turn becomes one more example
without a trainable part, so the examples of a conversation hold all of it.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles and texts a
backslash is doubled and ``<|`` is written ``<\\|``, so a text that holds control strings
cannot end its turn or open another, and reading it back gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example`` (from 1), ``text``, ``loss_start`` and ``loss_end``.

    The input has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.  Turns are ordered
    by number, ties by role and text, nulls first; repeated rows are turns of their own.  A
    null role or text counts as empty.  The trainable part is given in code points from 0,
    end exclusive; both are 0 in an example without one.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("_turns"))
    written = turns.select("conv_id", F.transform("_turns", lambda t: F.struct(
        (t["role"] == TRAINED_ROLE).alias("trained"), F.length(escape(t["text"])).alias("size"),
        F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END), escape(t["text"]), F.lit(TURN_END)).alias("text"))).alias("_turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("_turns")),
                    lambda i: F.element_at("_turns", i)["trained"] | (i == F.size("_turns")))
    examples = written.select("conv_id", "_turns", F.posexplode(ends).alias("_place", "_end"))
    last = F.element_at("_turns", F.col("_end"))
    texts = examples.select(
        "conv_id", (F.col("_place") + 1).alias("example"),
        F.array_join(F.transform(F.slice("_turns", 1, F.col("_end")), lambda t: t["text"]), "").alias("text"),
        last["trained"].alias("_trained"), last["size"].alias("_size"))
    end = F.length("text") - len(TURN_END)
    return texts.select("conv_id", "example", "text",
                        F.when(F.col("_trained"), end - F.col("_size")).otherwise(0).alias("loss_start"),
                        F.when(F.col("_trained"), end).otherwise(0).alias("loss_end"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their text.

    ``turns_sha256`` digests role and text of every turn, ``loss_sha256`` all trainable text
    in order; ``formatted_chars`` counts the characters of all examples.
    """
    reply = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    read = training_examples(conversations).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("_whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", unescape(reply).alias("reply")))),
                                 lambda e: e["reply"]), "").alias("_loss"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.slice(F.split(F.col("_whole"), r"<\|im_end\|>"), 1, F.size(F.split(F.col("_whole"), r"<\|im_end\|>")) - 1)

    def turn(written: Column) -> Column:
        parts = F.split(F.substring(written, len(TURN_START) + 1, 1 << 30), r"<\|im_sep\|>")
        return F.concat(unescape(parts[0]), F.lit("\n"), unescape(parts[1]), F.lit("\n"))
    return read.withColumn("_turns", turns).select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", turn), ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars")
