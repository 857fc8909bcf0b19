"""Formatting conversations as training text with a loss mask, and reading them back.

Everything is Spark expressions: the turns of a conversation are collected and
sorted, neighbours of one role merge into a block, and the blocks are joined::

    <s>user\\nfirst text<s/>second text</s><s>assistant\\nanswer</s>

Texts and roles are escaped so that none can hold a control string: ``&``, ``<`` and
``[`` (which opens the marks of other common templates) become entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "<s>", "<s/>", "</s>"
# Each control letter and its entity, in the order of escaping.
ENTITIES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]


def escape(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments``.

    ``turns`` has (conv_id, turn, role, text).  Rows are ordered by turn, then role and
    text; a null turn comes first, null roles and texts are empty, and repeated rows
    stay.  ``segments`` are (text, loss) pairs that make up ``formatted`` when joined; loss
    is true on the assistant's texts alone, not on marks.
    """
    rows = turns.select("conv_id", F.struct(
        "turn",
        F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    ).alias("row"))
    sorted_rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Blocks start where the role changes; one more start closes the last block.
    starts = F.filter(F.sequence(F.lit(0), F.size("rows") - 1), lambda i: (i == 0) | (F.get("rows", i)["role"] != F.get("rows", i - 1)["role"]))
    blocks = sorted_rows.withColumn("starts", F.concat(starts, F.array(F.size("rows")))).select("conv_id", F.transform(
        F.slice("starts", 1, F.size("starts") - 1),
        lambda start, k: F.slice("rows", start + 1, F.get("starts", k + 1) - start)).alias("blocks"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_block(block: Column) -> Column:
        role = F.get(block, F.lit(0))["role"]
        texts = F.flatten(F.transform(block, lambda row, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit(OPEN), role, F.lit("\n"))).otherwise(F.lit(BETWEEN)), F.lit(False)),
            piece(row["text"], role == "assistant"))))
        return F.concat(texts, F.array(piece(F.lit(CLOSE), F.lit(False))))

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", of_block)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The original turns, as an array of (role, text), read from the formatted text alone."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def of_block(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(F.substr(block, F.lit(len(OPEN) + 1)), "\n", 1), F.lit("&#10;"), F.lit("\n")))
        texts = F.substr(block, F.locate("\n", block) + 1)
        return F.transform(F.split(texts, BETWEEN), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, of_block))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
