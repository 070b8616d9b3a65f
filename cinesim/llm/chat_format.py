r"""Chat formatting: rebuild conversations from their event log and render them for training.

The log of a conversation is folded in order of sequence.  Its events are

* ``message``: a new message with ``role`` and ``text``;
* ``delta``: ``text`` is streamed to the end of the last message;
* ``regenerate``: the last message starts anew with ``text``;
* ``edit``: message number ``target`` (from 0; null: the last) becomes ``text``, and what followed it is dropped.

Messages are rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside a role or text get a backslash after their first character, and
those that look so already get one more, so the rendering can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_CONTROL = r"(?:\|(?:im_start|im_sep|im_end|endoftext)\|>|/?s>|/?INST\])"
_MESSAGES = "array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def folded(events: Column) -> Column:
    """The final messages of a sorted array of events; events that need an earlier message are ignored without one."""

    def step(done: Column, event: Column) -> Column:
        text = F.coalesce(event.text, F.lit(""))
        at = F.when(event.kind == "edit", F.coalesce(event.target, F.size(done) - 1)).otherwise(F.size(done) - 1).cast("int")
        old = F.get(done, at)
        changed = F.struct(old.role.alias("role"), F.when(event.kind == "delta", F.concat(old.text, text)).otherwise(text).alias("text"))
        new = F.struct(F.coalesce(event.role, F.lit("")).alias("role"), text.alias("text"))
        return (
            F.when(event.kind == "message", F.concat(done, F.array(new)))
            .when(event.kind.isin("delta", "regenerate", "edit") & old.isNotNull(), F.concat(F.slice(done, F.lit(1), F.greatest(at, F.lit(0))), F.array(changed)))
            .otherwise(done)
            .cast(_MESSAGES)
        )

    return F.aggregate(events, F.array().cast(_MESSAGES), step)


def rendered_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_mask`` per conversation of a log (``conv_id, seq, kind, target, role, text``).

    ``loss_mask`` lists the runs of characters (``start`` from 1, ``length``) that
    hold assistant texts.  Events of equal sequence are taken in order of their
    other columns; exact repeats count each.  Null roles and texts are empty, other
    columns are ignored, and an empty log has no conversations.  The rendering of a
    conversation is one value, so its log has to fit into one task as well.
    """
    event = F.struct("seq", F.col("kind"), F.col("target").cast("int").alias("target"), "role", "text")
    logs = events.groupBy("conv_id").agg(F.array_sort(F.collect_list(event)).alias("events"))
    messages = logs.select("conv_id", folded(F.col("events")).alias("messages"))
    parts = messages.select(
        "conv_id",
        F.transform(
            "messages",
            lambda m: F.struct(
                F.concat(F.lit(START), escaped(m.role), F.lit(MIDDLE)).alias("head"), escaped(m.text).alias("body"), (m.role == "assistant").alias("learnt")
            ),
        ).alias("parts"),
    )

    def advance(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.head)
        run = F.struct(start.alias("start"), F.length(part.body).alias("length"))
        return F.struct(
            (start + F.length(part.body) + len(END)).alias("at"), F.when(part.learnt, F.concat(state.runs, F.array(run))).otherwise(state.runs).alias("runs")
        )

    nothing = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("runs"))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", nothing, advance).runs.alias("loss_mask"),
    )


def read_back(formatted: Column) -> Column:
    """The messages of a rendered conversation."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.size(F.split(formatted, r"<\|im_start\|>")))

    def message(turn: Column) -> Column:
        parts = F.split(turn, r"<\|im_sep\|>|<\|im_end\|>")
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(turns, message)


def loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda run: unescaped(F.substr(formatted, run.start, run.length))), "")
