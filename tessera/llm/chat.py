r"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs, sorted, and joined into one
string; neighbouring turns of one role share a block:

    <|role|>user<|text|>first question<|next|>and another<|end|>
    <|role|>assistant<|text|>the answer<|end|>

(without the line break). Inside roles and texts, ``<|`` is written ``<\|``,
and every such backslash run gets one more, so no text can hold a mark and the
original comes back exactly. The loss mask lists the parts of the string in
order, each with its code points and whether the model is trained on it: only
assistant texts are, not the marks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
# Where a mark begins, or a text follows one.
_EDGES = r"(?=<\|(?:role|text|next|end)\|>)|(?<=<\|(?:role|text|next|end)\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, mask`` for every conversation of ``turns`` (conv_id,
    turn, role, text).

    Turns stand in the order of ``turn``, null first; rows of one turn in the
    order of role and text, repeated rows included. A null role or text is
    empty, and rows with a null conv_id form one conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = (turns.select("conv_id", turn.alias("t")).groupBy("conv_id")
                    .agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def parts(t: Column, i: Column) -> Column:
        """The parts of one turn: a mark, or a role or text between marks."""
        turns = F.col("turns")
        same_before = (i > 0) & (F.get(turns, i - 1)["role"] == t["role"])
        same_after = F.coalesce(F.get(turns, i + 1)["role"] == t["role"], F.lit(False))
        opening = F.when(same_before, F.array(F.lit(NEXT))).otherwise(
            F.array(F.lit(ROLE), escape(t["role"]), F.lit(TEXT)))
        closing = F.when(same_after, F.array().cast("array<string>")).otherwise(F.array(F.lit(END)))

        def plain(p: Column) -> Column:
            return F.struct(p.alias("part"), F.lit(False).alias("loss"))

        own = F.struct(escape(t["text"]).alias("part"), (t["role"] == trained_role).alias("loss"))
        return F.concat(F.transform(opening, plain), F.array(own), F.transform(closing, plain))

    joined = sorted_turns.select("conv_id", F.filter(F.flatten(F.transform("turns", parts)),
                                                     lambda p: p["part"] != "").alias("parts"))
    return joined.select(
        "conv_id", F.array_join("parts.part", "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["part"]).alias("chars"), p["loss"].alias("loss"))).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.split(F.regexp_replace(formatted, r"^<\|role\|>|<\|end\|>$", ""), r"<\|end\|><\|role\|>")

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda text: F.struct(
            unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as it was before escaping. A mask that does
    not fit the string raises an error."""
    pieces = F.filter(F.split(formatted, _EDGES), lambda part: part != "")
    kept = F.transform(F.arrays_zip(pieces.alias("part"), mask.alias("run")), lambda z: F.when(
        F.coalesce(F.length(z["part"]), F.lit(-1)) != F.coalesce(z["run"]["chars"], F.lit(-1)),
        F.raise_error(F.lit("the loss mask does not fit the text")).cast("string"))
        .when(z["run"]["loss"], unescape(z["part"])).otherwise(""))
    return F.array_join(kept, "")
