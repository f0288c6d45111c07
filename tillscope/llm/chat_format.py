"""Conversations as training text, with the spans that count for the loss.

The turns of a conversation are sorted, adjacent turns of one role share a
header, and everything is joined by Spark expressions.  Markers are strings such
as ``<|turn|>``.  Where a text has a marker, or a control string that tokenizers
know, a tilde after its first character takes away its meaning; reading back
removes that tilde again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"
#: What may follow the first character of a control string: <|, <s>, </s>, [INST] and [/INST].
_REST = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with a tilde put into each control string."""
    return F.regexp_replace(text, rf"([<\[])(~*){_REST}", "$1~$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])~(~*){_REST}", "$1$2$3")


def formatted(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation: (conv_id, formatted, loss).

    ``turns`` has conv_id, turn, role and text.  ``loss`` lists the spans (start,
    end) in characters of the texts of ``learned_role``.  Turns with equal numbers
    are ordered by role and text, and those without a number come first; a null
    role or text counts as empty, and repeated rows are repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each turn becomes the markers before it, its text, and the marker after it.
    pieces = F.expr(
        f"""transform(turns, (t, i) -> named_struct(
            'role', t.role,
            'text', t.text,
            'continues', coalesce(get(turns, i - 1).role = t.role, false),
            'ends', coalesce(get(turns, i + 1).role != t.role, true)))"""
    )
    pieces = F.transform(
        pieces,
        lambda t: F.struct(
            F.when(t["continues"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)))
            .alias("before"),
            escaped(t["text"]).alias("text"),
            F.when(t["ends"], F.lit(END)).otherwise(F.lit("")).alias("after"),
            (t["role"] == learned_role).alias("learned"),
        ),
    )
    rows = rows.select("conv_id", pieces.alias("pieces"))
    spans = F.expr(
        """aggregate(pieces, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>)),
            (a, p) -> named_struct(
                'at', a.at + length(p.before) + length(p.text) + length(p.after),
                'spans', if(p.learned, concat(a.spans, array(named_struct(
                    'start', a.at + length(p.before), 'end', a.at + length(p.before) + length(p.text)))), a.spans)),
            a -> a.spans)"""
    )
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return rows.select("conv_id", whole.alias("formatted"), spans.alias("loss"))


def read_back(rows: DataFrame) -> DataFrame:
    """Turns and learned text of the rows of ``formatted``: (conv_id, formatted, turns, learned)."""
    headed = F.slice(F.split("formatted", r"<\|turn\|>"), F.lit(2), F.size(F.split("formatted", r"<\|turn\|>")))
    turns = F.flatten(
        F.transform(
            headed,
            lambda x: F.transform(
                F.split(F.substring_index(F.substring_index(x, SAYS, -1), END, 1), r"<\|next\|>"),
                lambda text: F.struct(
                    unescaped(F.substring_index(x, SAYS, 1)).alias("role"), unescaped(text).alias("text")
                ),
            ),
        )
    )
    learned = F.transform("loss", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    return rows.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))


def digests(turns: DataFrame) -> DataFrame:
    """Lengths and digests of what is read back from every formatted conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
