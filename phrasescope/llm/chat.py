"""Formatting conversations for training, with a check that they can be read back.

A turn is written as ``[INST]role[/INST]text</s>``. Each turn is first written as it
is and parsed again; if role or text hold control strings themselves, or the parser
doesn't return them as they were, the turn is written with those strings escaped.
Escaping puts one backslash after the first character of a control string, behind any
backslashes already there, and parsing takes one away, so it can always be undone.
Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_BEGIN, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
#: A control string, escaped any number of times.
_CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
_ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(ROLE_BEGIN), role, F.lit(ROLE_END), text, F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation or a part of it."""
    pieces = F.split(formatted, r"\Q</s>\E")

    def read(piece: Column) -> Column:
        halves = F.split(piece, r"\Q[/INST]\E", 2)
        role = F.regexp_replace(F.get(halves, F.lit(0)), r"^\Q[INST]\E", "")
        return F.struct(
            unescape(role).alias("role"), unescape(F.coalesce(F.get(halves, F.lit(1)), F.lit(""))).alias("text")
        )

    return F.transform(F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0))), read)


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``parts`` and ``formatted``.

    ``parts`` holds the formatted text in order (``text``) with the mask of what a
    model should learn (``loss``): the texts of ``learn_role``. Turns are ordered by
    number, equal numbers by role and text; null roles and texts count as empty, and
    rows with a null conversation form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    source = turns.select(F.col(conv_col), F.col(turn_col).alias("_turn"), role.alias("_role"), text.alias("_text"))
    same = F.array(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    plain = parse_turns(render_turn(F.col("_role"), F.col("_text"))) == same
    for control in (ROLE_BEGIN, ROLE_END, TURN_END):
        plain &= ~F.col("_role").contains(control) & ~F.col("_text").contains(control)
    written = source.withColumn("_plain", plain).select(
        conv_col,
        F.struct(
            "_turn",
            "_role",
            "_text",
            F.when(F.col("_plain"), F.col("_role")).otherwise(escape(F.col("_role"))).alias("role"),
            F.when(F.col("_plain"), F.col("_text")).otherwise(escape(F.col("_text"))).alias("text"),
        ).alias("turn"),
    )
    ordered = written.groupBy(conv_col).agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def part(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    parts = F.flatten(
        F.transform(
            "turns",
            lambda turn: F.array(
                part(F.concat(F.lit(ROLE_BEGIN), turn["role"], F.lit(ROLE_END)), F.lit(False)),
                part(turn["text"], turn["_role"] == learn_role),
                part(F.lit(TURN_END), F.lit(False)),
            ),
        )
    )
    formatted = F.array_join(F.transform("parts", lambda item: item["text"]), "")
    return ordered.select(conv_col, parts.alias("parts")).withColumn("formatted", formatted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns and learned text, read back from the formatted conversation, as digests."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.transform(F.filter("parts", lambda item: item["loss"]), lambda item: unescape(item["text"]))
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
