"""Chats as training strings.

A message is an array of typed parts. Text stays text; images, audio and
documents become placeholders in place, and what they refer to is listed
beside the string with the tokens that the placeholder expands to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"

#: Part kinds that are attached to a message, with the placeholder of each.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: The openings of this template's marks and the control strings of common
#: chat templates, which a tokenizer may treat as special.
CONTROL_OPEN, CONTROL_REST = r"([<\[])", r"(\||/?s>|/?INST\]|/?SYS>)"

PART_TYPE = "array<struct<kind: string, text: string, ref: string, tokens: int>>"


def escaped(text: Column) -> Column:
    """Text in which no control string is left: each gets a backslash after its first character."""
    return F.regexp_replace(text, CONTROL_OPEN + r"(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, CONTROL_OPEN + r"\\(\\*)" + CONTROL_REST, r"$1$2$3")


def text_part(text: Column) -> Column:
    """A message that consists of one text, as content parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(0).alias("tokens"))).cast(PART_TYPE)


def flattened(parts: Column) -> Column:
    """The parts of a message in order as one string, attachments as placeholders.

    Texts that follow each other are joined before they are escaped, so no
    control string can arise where they meet.
    """
    held = F.coalesce(parts, F.array().cast(PART_TYPE))
    places = F.filter(F.transform(held, lambda p, i: F.when(p["kind"].isin(*PLACEHOLDERS), i)), lambda i: i.isNotNull())
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(held)))

    def visit(before: Column, k: Column) -> Column:
        """The texts after one attachment, and the placeholder of the next."""
        end = F.get(edges, k + 1)
        texts = F.transform(F.slice(held, before + 2, end - before - 1), lambda p: F.coalesce(p["text"], F.lit("")))
        mark = F.lit("")
        for kind, placeholder in PLACEHOLDERS.items():
            mark = F.when(F.get(held, end)["kind"] == kind, F.lit(placeholder)).otherwise(mark)
        return F.concat(escaped(F.array_join(texts, "")), mark)

    return F.array_join(F.transform(F.slice(edges, F.lit(1), F.size(edges) - 1), visit), "")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", learn_role: str = "assistant") -> DataFrame:
    """One training string per chat: ``conv_id, formatted, segments, attachments, attached_tokens``.

    ``segments`` cuts the string into (text, loss) pieces; joined they are
    ``formatted``. The loss covers what ``learn_role`` said and nothing else.
    ``attachments`` lists (turn, kind, ref, tokens) in the order of the
    placeholders. ``read_turns`` and ``read_loss`` recover roles and texts.

    Null roles and texts become empty, null parts an empty message, parts of an
    unknown kind their text. Turns with equal numbers are ordered by role and
    content; repeated rows stay. A null conversation id is a chat of its own.
    Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        flattened(F.col(parts_col)).alias("body"),
        F.filter(F.col(parts_col), lambda p: p["kind"].isin(*PLACEHOLDERS)).alias("attached"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attached"))).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), escaped(t["role"]), F.lit(BODY)), F.lit(False)),
        piece(t["body"], t["role"] == learn_role), piece(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(
        F.coalesce(t["attached"], F.array().cast(PART_TYPE)),
        lambda p: F.struct(t["turn"].alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
                           F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))))
    return chats.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments", "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attached_tokens"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts, as (role, text) structs, read back from a training string."""
    def turn(shown: Column) -> Column:
        role = F.substring_index(shown, BODY, 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(START) + 1))).alias("role"),
                        unescaped(F.substr(shown, F.length(role) + F.lit(len(BODY) + 1))).alias("text"))
    ended = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), turn)


def read_loss(segments: Column) -> Column:
    """The texts that the loss covers, joined without anything between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
