"""Chat turns to one training text per conversation, with the spans that a model learns from.

The turns of a conversation are collected as structs and sorted.  Adjacent turns of one role become
one block with a single header, and the block keeps the seams between them.  Everything is built-in
array and string functions.

Template::

    <|im_start|>role
    first text<|im_sep|>next text of the same role<|im_end|>

Control strings inside texts are escaped: ``\\`` becomes ``\\\\`` and ``<|`` becomes ``<\\|``.  So a
text can never open or close a turn, and :func:`read_turns` gives back exactly what went in.

Loss spans count code points of the formatted text, one span per assistant text, without header,
seam or end mark.

Defined cases: a null text or role counts as empty; turns with the same number are ordered by role
and text, null numbers first; repeated rows are repeated turns; rows without a conversation id form
one conversation; an empty table gives an empty result; other columns are ignored.  A conversation is
one text, so it must fit one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import let

START, SEAM, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own line breaks are written as ``<\\-``."""
    return F.replace(_escape(role), F.lit("\n"), F.lit("<\\-"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.replace(role, F.lit("<\\-"), F.lit("\n")))


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans`` (start, length)."""
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def parts(ordered: Column) -> Column:
        def part(t: Column, i: Column) -> Column:
            opens = (i == 0) | (F.get(ordered, i - 1)["role"] != t["role"])
            closes = (i == F.size(ordered) - 1) | (F.get(ordered, i + 1)["role"] != t["role"])
            header = F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
            return F.struct(
                F.when(opens, header).otherwise(F.lit(SEAM)).alias("before"),
                _escape(t["text"]).alias("text"),
                F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("after"),
                (t["role"] == learn_role).alias("learn"),
            )

        return F.transform(ordered, part)

    def spans(rows: Column) -> Column:
        def step(state: Column, p: Column) -> Column:
            start = state["at"] + F.length(p["before"])
            span = F.struct(start.alias("start"), F.length(p["text"]).cast("long").alias("length"))
            return F.struct(
                (start + F.length(p["text"]) + F.length(p["after"])).alias("at"),
                F.when(p["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
            )

        nothing = F.array().cast("array<struct<start: long, length: long>>")
        begin = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans"))
        return F.aggregate(rows, begin, step, lambda state: state["spans"])

    collected = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    built = collected.select(conv_col, let(F.col("turns"), parts).alias("parts"))
    texts = F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"]))
    return built.select(conv_col, F.array_join(texts, "").alias("formatted"), spans(F.col("parts")).alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) that a formatted text was made of, in order."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.regexp_extract_all(column, F.lit(r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"), F.lit(1))

    def turns(block: Column) -> Column:
        line = F.instr(block, "\n")
        role = _unescape_role(F.left(block, line - 1))
        texts = F.split(F.right(block, F.length(block) - line), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), _unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_texts(formatted: str, spans: str) -> Column:
    """The texts under the loss spans, as they were before formatting."""
    return F.transform(spans, lambda s: _unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"])))


def formatted_report(conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and digests per conversation, all taken from the formatted texts and their spans."""
    turns, learned = F.col("turns"), F.col("learned")
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.select(
        conv_col, "formatted", read_turns("formatted").alias("turns"),
        F.array_join(learned_texts("formatted", "loss_spans"), "").alias("learned"),
    ).select(
        conv_col,
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
