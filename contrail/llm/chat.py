"""Conversations as one training text each, with the spans a model learns from.

Adjacent turns of one role form a group: ``<|role|>text<|next|>text<|end|>``.
Roles and texts have their ``<``, ``|`` and backslashes escaped, so they can't
hold a control string and the output can be read back exactly. Everything is
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"

# Every backslash of an escaped text begins one of these.
ESCAPES = {"\\": "\\b", "<": "\\l", "|": "\\p"}


def escaped(text: Column) -> Column:
    for plain, safe in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for each conversation.

    ``turns`` has ``conv_id``, ``turn`` (order), ``role`` and ``text``; other
    columns are ignored. ``loss_spans`` gives start (from 0) and length, in code
    points of ``formatted``, of each text of the trained role. A null text or
    role is empty. Turns with equal numbers are ordered by role and text, and
    repeated rows are repeated turns. Rows with a null ``conv_id`` make one
    conversation; an empty table gives an empty result.
    """
    role, text = (escaped(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("role", "text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    ordered = F.col("turns")

    def same_role(one: Column, other: Column) -> Column:
        return F.coalesce(F.try_element_at(ordered, other)["role"] == one["role"], F.lit(False))

    def marked(one: Column, i: Column) -> Column:
        first = ~((i > 0) & same_role(one, F.greatest(i, F.lit(1))))
        return F.struct(
            F.when(first, F.concat(F.lit("<|"), one["role"], F.lit("|>"))).otherwise(NEXT).alias("before"),
            one["text"].alias("text"),
            F.when(same_role(one, i + 2), "").otherwise(END).alias("after"),
            (one["role"] == TRAINED_ROLE).alias("trained"),
        )

    def placed(done: Column, one: Column) -> Column:
        start = done["at"] + F.length(one["before"])
        span = F.array(F.struct(start.alias("start"), F.length(one["text"]).alias("length")))
        return F.struct(
            (start + F.length(one["text"]) + F.length(one["after"])).alias("at"),
            F.when(one["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    talks = talks.select("conv_id", F.transform(ordered, marked).alias("marked"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return talks.select(
        "conv_id",
        F.array_join(F.transform("marked", lambda one: F.concat(one["before"], one["text"], one["after"])), "").alias("formatted"),
        F.aggregate("marked", nothing, placed, lambda done: done["spans"]).alias("loss_spans"),
    )


def parsed_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, read back from the formatted text alone, and ``loss_text``, what its loss spans cover."""

    def group_turns(group: Column) -> Column:
        head = F.instr(group, F.lit("|>"))
        role = unescaped(F.substring(group, F.lit(3), head - 3))
        texts = F.split(F.substr(group, head + 2), r"<\|next\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    groups = F.split("formatted", r"<\|end\|>", -1)
    turns = F.flatten(F.transform(F.slice(groups, F.lit(1), F.size(groups) - 1), group_turns))
    text = F.col("formatted")
    learned = F.transform("loss_spans", lambda span: unescaped(F.substr(text, span["start"] + 1, span["length"])))
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(learned, ""))
