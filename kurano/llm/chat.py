"""Conversations as one training string each, with the spans that bear loss.

A run of turns by one role becomes one message:

    <|im_start|>role\\ntext<|im_sep|>text<|im_end|>\\n

Texts and roles cannot forge these marks: ``~`` is written ``~0`` and the bar
after ``<`` is written ``~1`` (a line break in a role ``~2``), so every mark in
the output is the template's own and :func:`read_turns` gives back each turn.
Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<|"), F.lit("<~1"))


def unescape(text: Column) -> Column:
    bars = F.replace(F.replace(text, F.lit("~2"), F.lit("\n")), F.lit("~1"), F.lit("|"))
    return F.replace(bars, F.lit("~0"), F.lit("~"))


def format_conversations(turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds (start, length) in characters of ``formatted`` for
    each turn by one of ``loss_roles``, in order. Turns follow ``turn``, NULL
    first; turns that tie follow role and text, and repeated rows stay. NULL
    text and role are empty. Other columns are ignored. No rows, no output.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("~2"))
    turn = F.struct(F.col("turn"), role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    message = "struct<role:string,texts:array<string>>"

    def merge(messages: Column, t: Column) -> Column:
        last = F.element_at(messages, -1)
        joined = F.struct(last["role"].alias("role"), F.array_append(last["texts"], t["text"]).alias("texts"))
        fresh = F.struct(t["role"].alias("role"), F.array(t["text"]).alias("texts"))
        same = (F.size(messages) > 0) & (F.try_element_at(messages, F.lit(-1))["role"] == t["role"])
        return F.when(
            same, F.array_append(F.slice(messages, F.lit(1), F.size(messages) - 1), joined)
        ).otherwise(F.array_append(messages, fresh))

    merged = sorted_turns.select(
        "conv_id", F.aggregate("turns", F.array().cast(f"array<{message}>"), merge).alias("messages")
    )
    rendered = F.transform(
        "messages",
        lambda m: F.concat(F.lit(START), m["role"], F.lit("\n"), F.array_join(m["texts"], SEPARATOR), F.lit(END)),
    )
    state = "struct<at:int,spans:array<struct<start:int,length:int>>>"

    def walk_texts(at: Column, m: Column) -> Column:
        def step(s: Column, text: Column) -> Column:
            span = F.struct(s["at"].alias("start"), F.length(text).alias("length"))
            return F.struct(
                (s["at"] + F.length(text) + len(SEPARATOR)).alias("at"),
                F.array_append(s["spans"], span).alias("spans"),
            )

        begin = F.struct(at.alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
        return F.aggregate(m["texts"], begin.cast(state), step)

    def walk(s: Column, m: Column) -> Column:
        inner = walk_texts(s["at"] + len(START) + F.length(m["role"]) + 1, m)
        bears_loss = m["role"].isin(list(loss_roles))
        return F.struct(
            (inner["at"] - len(SEPARATOR) + len(END)).alias("at"),
            F.when(bears_loss, F.concat(s["spans"], inner["spans"])).otherwise(s["spans"]).alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return merged.select(
        "conv_id",
        F.array_join(rendered, "").alias("formatted"),
        F.aggregate("messages", begin.cast(state), walk)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda m: m != "")

    def turns(m: Column) -> Column:
        body = F.substring(m, F.lit(len(START) + 1), F.length(m))
        role = F.substring_index(body, "\n", 1)
        texts = F.split(F.substring(body, F.length(role) + 2, F.length(body)), r"<\|im_sep\|>", -1)
        return F.transform(
            texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(messages, turns))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )
