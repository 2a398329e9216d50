"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds events of conversations: (conv_id, seq, message, role, kind, text). ``delta`` appends
text to a message, ``edit`` replaces what it holds, ``regenerate`` empties it so that the deltas
after it write a new answer. Folding a message's events in order of ``seq`` gives its final text.

Rendered conversations mark turns with control strings. Inside roles and texts these are escaped, so
that reading a conversation back returns exactly what went in. Null texts and roles are empty. Two
events with equal ``seq`` apply in order of kind and text. A message whose last event empties it
remains as an empty turn. A rendered conversation is one row; its turns meet only there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
# Escapes inside roles and texts: the escape character itself, then each control string.
ESCAPES = {"<turn>": r"\o", "</turn>": r"\c"}
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control, code in ESCAPES.items():
        out = F.replace(out, F.lit(control), F.lit(code))
    return out


def unescape(text: Column) -> Column:
    """Undo ``escape``; doubled escape characters pair up from the left, so cut there first."""

    def plain(part: Column) -> Column:
        for control, code in {**ESCAPES, "\n": r"\n"}.items():
            part = F.replace(part, F.lit(code), F.lit(control))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def fold_events(events: DataFrame) -> DataFrame:
    """Rows (conv_id, message, role, text): the final state of every message."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(-1))
    logs = logs.withColumn("_reset", F.array_max(resets))
    live = F.filter("log", lambda e, i: (i >= F.col("_reset")) & (e["kind"] != "regenerate"))
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.get("log", F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """Rows (conv_id, formatted, loss): each conversation's text and its spans to train on.

    ``loss`` holds (start, end) in code points for the text of every turn of the assistant.
    """
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(r"\n")), F.lit("\n"))
    turns = messages.withColumn("_head", head).withColumn("_body", escape(F.col("text")))
    turns = turns.withColumn("_turn", F.concat("_head", "_body", F.lit(CLOSE)))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("_turn")).over(before), F.lit(0)) + F.length("_head")
    turns = turns.withColumn("_start", start)
    span = F.struct(F.col("_start").alias("start"), (F.col("_start") + F.length("_body")).alias("end"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("message", "_turn"))), lambda t: t["_turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of structs (role, text)."""
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")

    def turn(part: Column) -> Column:
        cut = F.call_function("instr", part, F.lit("\n"))
        role = F.substring(part, F.lit(len(OPEN) + 1), cut - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, cut + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    cut = F.transform(
        loss,
        lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    return F.array_join(cut, "")
