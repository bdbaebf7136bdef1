"""Chat formatting from an event log.

Clients log a conversation as events: a ``message`` opens a message, each
``delta`` appends to it, an ``edit`` replaces what it says and ``regenerate``
throws an answer away and starts over. The log is grouped by conversation and
message, sorted by sequence and folded into final messages, which are rendered as

    <|start|>role<|message|>text<|end|>

A backslash inside every control string that a text or role holds keeps it from
being read as markup; reading the output back removes it. The loss mask lists the
assistant's texts as spans of the formatted string.

An event that was delivered twice counts once. NULL text adds nothing and a NULL
role is empty. Events before a message's last restart have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows the first character of a control string: ours, and those of common instruction templates.
_REST = r"(\||/?s>|/?INST\]|/?SYS>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (order of events), ``kind``, ``role`` and ``text``.
    """
    starts = F.when(F.col("kind") != "delta", F.col("seq"))
    event = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kept = F.filter(F.sort_array("log"), lambda e: e["seq"] >= F.coalesce("since", e["seq"]))
    return (
        events.groupBy("conv_id", "message")
        .agg(F.collect_set(event).alias("log"), F.max(starts).alias("since"))
        .select("conv_id", "message", kept.alias("log"))
        .select("conv_id", "message", F.get("log", F.lit(0))["role"].alias("role"), F.array_join("log.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss``, the spans (start, length) in code points that are learned."""
    role, text = escape(F.col("role")), escape(F.col("text"))
    head = F.concat(F.lit(START), role, F.lit(MIDDLE))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), text.alias("body"))
    piece = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(piece).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").alias("length")))
    return (
        turns.select("conv_id", "message", F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("message", "piece", "span"))).alias("t"))
        .select(
            "conv_id",
            F.array_join("t.piece", "").alias("formatted"),
            F.filter("t.span", lambda s: s.isNotNull()).alias("loss"),
        )
    )


def read_back(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    pieces = F.split(formatted, r"<\|end\|>")
    at = lambda p: F.instr(p, MIDDLE)
    role = lambda p: F.substr(p, F.lit(len(START) + 1), at(p) - 1 - len(START))
    text = lambda p: F.substr(p, at(p) + len(MIDDLE))
    turn = lambda p: F.struct(unescape(role(p)).alias("role"), unescape(text(p)).alias("text"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    said = F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"])))
    return F.array_join(said, "")


def format_digest(events: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the output."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        render(fold_events(events))
        .select(
            "conv_id",
            read_back(F.col("formatted")).alias("turns"),
            read_loss(F.col("formatted"), F.col("loss")).alias("learned"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
