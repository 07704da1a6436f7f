"""Chat formatting: whole conversations as one marked text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import bound, session_for_text, text_of

BLOCK_START, ROLE_END, NEXT_TURN, BLOCK_END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|``, so that a text cannot hold a mark. ``unescape`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted string`` and ``segments array<struct<text, loss>>``. The
    segments joined give ``formatted``; ``loss`` marks those to learn from, which are the
    texts of ``learned_role`` without any mark.

    Turns go by ``turn``, null first; ties go by role and text. Adjacent turns of one role
    merge into one block ``<|im_start|>role<|im_sep|>text<|im_next|>text<|im_end|>``, in which
    each turn can still be told. Null texts and roles count as empty. Repeated rows are
    turns of their own. Rows with a null ``conv_id`` form one conversation.

    Only Spark expressions are used, each linear in the conversation. A conversation
    is one row of the result, so it has to fit in one.
    """
    session_for_text(turns.sparkSession)
    turn = F.struct("turn", text_of("role").alias("role"), text_of("text").alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def new_role(i: Column) -> Column:
        return (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])

    firsts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), new_role)
    collected = collected.withColumn("firsts", firsts)

    def block(first: Column, i: Column) -> Column:
        after = F.coalesce(F.get("firsts", i + 1), F.size("turns"))
        return F.slice("turns", first + 1, after - first)

    def marked(turns_of_role: Column) -> Column:
        role = turns_of_role[0]["role"]
        texts = F.transform(
            turns_of_role,
            lambda t, i: F.array(
                segment(F.when(i == 0, F.concat(F.lit(BLOCK_START), escape(role), F.lit(ROLE_END))).otherwise(F.lit(NEXT_TURN)), F.lit(False)),
                segment(escape(t["text"]), role == learned_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(BLOCK_END), F.lit(False))))

    blocks = F.transform("firsts", block)
    segments = F.flatten(F.transform(blocks, marked))
    out = collected.select("conv_id", segments.alias("segments"))
    return out.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``, in order."""
    blocks = F.split(formatted, r"<\|im_start\|>")

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|im_end\|>$", ""), r"<\|im_sep\|>")

        def told(part: Column) -> Column:
            return F.transform(F.split(part[1], r"<\|im_next\|>"), lambda text: F.struct(part[0].alias("role"), unescape(text).alias("text")))

        return bound(bound(parts, lambda p: F.array(unescape(p[0]), p[1])), told)

    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))
