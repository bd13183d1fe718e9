"""Chat formatting with a loss mask, in Spark expressions only.

The turns of a conversation are collected and sorted, adjacent turns of one
role become one block, and the blocks are joined to a training text::

    <|role|>user<|text|>first turn<|next|>second turn<|end|>

Control strings inside roles and texts are escaped, so the turns can be read
back exactly. The loss mask lists the spans of the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
#: Written for a backslash and for the start of a control string inside a text.
ESCAPES = {"\\": "\\s", "<|": "\\c"}
LEARNED_ROLE = "assistant"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    for old, new in ESCAPES.items():
        text = _replace(text, old, new)
    return text


def unescape(text: Column) -> Column:
    for old, new in reversed(ESCAPES.items()):
        text = _replace(text, new, old)
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` (start from 0 and length, code points).

    Takes ``conv_id, turn, role, text``. Null roles and texts count as empty, a
    null turn comes first, ties are ordered by role and text, repeated rows
    stay, and rows with a null ``conv_id`` form one conversation. Only the
    assistant's texts are in the mask, each turn a span of its own.
    """
    turn = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        alone = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(joined))).otherwise(F.concat(blocks, F.array(alone)))

    blocks = F.aggregate("turns", F.expr("cast(array() as array<struct<role: string, texts: array<string>>>)"), add)
    # Pieces alternate between markup and text; a text's length and role tell its span.
    pieces = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.transform(b["texts"], lambda text, k: F.struct(
            F.when(k == 0, F.concat(F.lit(ROLE), b["role"], F.lit(TEXT))).otherwise(F.lit(NEXT)).alias("mark"),
            text.alias("text"),
            (b["role"] == LEARNED_ROLE).alias("learned"),
        )),
        F.array(F.struct(F.lit(END).alias("mark"), F.lit("").alias("text"), F.lit(False).alias("learned"))),
    )))
    spans = F.aggregate(
        "pieces",
        F.expr("struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans)"),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["mark"]) + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(acc["spans"], F.array(F.struct((acc["at"] + F.length(p["mark"])).alias("start"), F.length(p["text"]).alias("length")))))
            .otherwise(acc["spans"]).alias("spans"),
        ),
    )["spans"]
    return sorted_turns.withColumn("blocks", blocks).withColumn("pieces", pieces).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, in order."""
    blocks = F.split(formatted, r"<\|end\|>")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.split(F.replace(block, F.concat(role, F.lit(TEXT)), F.lit("")), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(_replace(role, ROLE, "")).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the learned text, both read back from the formatted text."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
