r"""Conversations as training text: one example per assistant turn.

An example holds all turns before a reply as context and then that reply, the only part
that a model is trained on. A turn is written as

    <|role|>
    text</s>

Strings in a text or role that look like such marks, or like those of other common
templates (``<s>``, ``[INST]``), get a backslash behind their first character; marks that
already have backslashes there get one more, so the escape can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may follow ``<`` or ``[`` in a control string.
CONTROL = r"(?=/?s>|/?INST\]|/?SYS>|\|)"
TURN_END = "</s>\n"
ROLE_END = "|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def escape_role(role: Column) -> Column:
    """Roles are names; a bar in one would end its mark."""
    return F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit("|"), F.lit("&bar;"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("&bar;"), F.lit("|")), F.lit("&amp;"), F.lit("&"))


def examples(turns: DataFrame) -> DataFrame:
    """Training examples of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per assistant turn: ``conv_id``, ``example`` (from 1), ``text``, and the part
    of it to train on as ``loss_start`` (from 1) and ``loss_chars``, in code points. If a
    conversation does not end with an assistant turn, one more row without a loss part
    holds it whole, so no turn is lost. Null roles and texts count as empty; turns with
    the same number follow each other by role and text. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<|"), escape_role(role), F.lit(ROLE_END))
    body = escape(text)
    rows = turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("raw"), head.alias("head"), body.alias("body")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
    lengths = F.transform("t", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(TURN_END))
    # Each turn with the length of everything before it.
    ends = F.aggregate(
        lengths, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n))
    )
    placed = talks.select("conv_id", "t", whole.alias("whole"), ends.alias("ends"))
    spans = F.transform(
        "t",
        lambda t, i: F.struct(
            (t["role"] == "assistant").alias("reply"),
            (F.get("ends", i) + F.length(t["head"]) + 1).alias("loss_start"),
            F.length(t["body"]).alias("loss_chars"),
            F.get("ends", i + 1).alias("stop"),
            (i + 1 == F.size("t")).alias("last"),
        ),
    )
    wanted = F.filter(spans, lambda s: s["reply"] | s["last"])
    each = placed.select("conv_id", "whole", F.posexplode(wanted).alias("example", "s"))
    return each.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        F.substring("whole", F.lit(1), F.col("s.stop")).alias("text"),
        F.when(F.col("s.reply"), F.col("s.loss_start")).alias("loss_start"),
        F.when(F.col("s.reply"), F.col("s.loss_chars")).otherwise(0).alias("loss_chars"),
    )


def turns_of(text: Column) -> Column:
    """The turns written in an example: an array of ``role`` and ``text``, as they were."""
    parts = F.split(F.substring(text, F.lit(1), F.length(text) - len(TURN_END)), TURN_END + r"(?=<\|)")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape_role(F.substring(F.substring_index(p, ROLE_END, 1), 3, 2**31 - 1)).alias("role"),
            unescape(F.substring(p, F.length(F.substring_index(p, ROLE_END, 1)) + len(ROLE_END) + 1, F.length(p))).alias("text"),
        ),
    )


def trained_text(text: Column, start: Column, chars: Column) -> Column:
    """The reply that an example trains on, as it was; empty without one."""
    return F.when(start.isNull(), F.lit("")).otherwise(unescape(F.substring(text, start, chars)))


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what :func:`examples` wrote, read back from its texts alone.

    n_turns and turns_sha256 come from the last example, which holds every turn;
    loss_chars and loss_sha256 from the trained parts of all examples in order;
    formatted_chars counts all characters written.
    """
    parts = formatted.select(
        "conv_id", "example", "text", F.length("text").cast("long").alias("chars"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"),
    )
    talks = parts.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "").alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = talks.select("*", turns_of(F.col("text")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
