"""Formatting conversations for training, with a loss mask, and reading them back.

A turn is written as `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line feed. No
text can pass for a marker, since `<|` is escaped in it. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.chat_layouts import LAYOUTS, Layout, normalise_turns, make_turn
from marquee.llm.expressions import let, running_sum, substrings

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for plain, coded in escapes:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(coded, plain) for plain, coded in reversed(escapes)])


def format_turns(turns: Column) -> Column:
    """The `text` of some turns, and its `loss_spans`: where the assistant's texts stand in it."""

    def written(each: Column) -> Column:
        head = F.concat(
            F.lit(TURN_START), _escape(each["role"], _ROLE_ESCAPES), F.lit("\n")
        )
        return F.struct(
            head.alias("head"),
            _escape(each["text"], _TEXT_ESCAPES).alias("body"),
            (each["role"] == TRAINED_ROLE).alias("trained"),
        )

    def loss_span(piece: Column, piece_end: Column) -> Column:
        end = piece_end - len(TURN_END)
        span = F.struct(
            (end - F.length(piece["body"])).alias("start"), end.alias("end")
        )
        return F.when(piece["trained"], span)

    def joined(pieces: Column) -> Column:
        texts = F.transform(
            pieces, lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))
        )
        ends = running_sum(F.transform(texts, lambda text: F.length(text)))
        spans = F.array_compact(F.zip_with(pieces, ends, loss_span))
        return F.struct(
            F.array_join(texts, "").alias("text"), spans.alias("loss_spans")
        )

    return let(F.transform(turns, written), joined)


def parse_turns(text: Column) -> Column:
    """The turns that a formatted text was made from."""

    def parsed(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.substr(head, F.lit(len(TURN_START) + 1))
        body = F.substr(piece, F.length(head) + 2)
        return make_turn(_unescape(role, _ROLE_ESCAPES), _unescape(body, _TEXT_ESCAPES))

    return F.transform(F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parsed)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All that stands under the loss mask of a formatted text, unescaped."""
    parts = substrings(text, loss_spans)
    return F.array_join(
        F.transform(parts, lambda part: _unescape(part, _TEXT_ESCAPES)), ""
    )


def format_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, part_positions: int = 256
) -> DataFrame:
    """Format rows of `conv_id`, `position` and a JSON `record` in any of the layouts.

    A conversation is the turns of its records, by position. Null positions come last, ties go by
    role and text, and repeated rows all stay. Rows with a null id are one conversation. Other
    columns are ignored, and an empty table gives an empty result. See `canonical_turns` for odd
    records.

    Args:
        part_positions: A conversation is returned in parts that span so many positions, so that no
            task gathers a very long one whole. The parts' texts, in order, are its text.

    Returns:
        `conv_id`, `part`, `is_whole` (the conversation has no other part), `text`, `loss_spans`
        (code point offsets into the part's text, the end exclusive), and `n_unmapped`, the number
        of records that fit no layout.
    """
    position = F.coalesce(F.col("position").cast("long"), F.lit(2**63 - 1))
    # As part of a struct, a null id joins like any other.
    key = F.struct("conv_id", F.floor(position / part_positions).alias("part")).alias(
        "key"
    )
    given = records.select(key, position.alias("position"), "record")
    parts = (
        normalise_turns(given, layouts)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "turns"))).alias(
                "records"
            ),
            F.count_if(F.col("layout").isNull()).alias("n_unmapped"),
        )
    )
    listed = given.groupBy("key.conv_id").agg(F.collect_set("key").alias("keys"))
    long = listed.filter("size(keys) > 1")
    divided = long.select(
        F.explode("keys").alias("key"), F.lit(False).alias("is_whole")
    )
    marked = parts.join(divided.hint("shuffle_hash"), "key", "left").fillna(
        True, "is_whole"
    )
    written = marked.withColumn("written", format_turns(F.flatten("records.turns")))
    return written.select("key.*", "is_whole", "written.*", "n_unmapped")


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back, and give digests of their turns and their masked text.

    The parts are parsed where they are. As SHA-256 cannot be computed in parts, what the parts of
    a long conversation hold then meets in one row.

    Returns:
        `conv_id`, `n_turns`, `turns_sha256` (of role, line feed, text, line feed for each turn),
        `loss_chars`, `loss_sha256` and `formatted_chars`.
    """

    def in_order(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        )

    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    contents = {
        "n_turns": F.size("turns"),
        "formatted_chars": F.length("text"),
        "said": F.array_join(lines, ""),
        "trained": extract_loss_text(F.col("text"), F.col("loss_spans")),
    }
    read = parts.withColumn("turns", parse_turns(F.col("text"))).withColumns(contents)
    rejoined = (
        read.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns"),
            F.sum("formatted_chars"),
            in_order("said"),
            in_order("trained"),
        )
    )
    return (
        read.filter("is_whole")
        .select("conv_id", *contents)
        .union(rejoined)
        .select(
            "conv_id",
            "n_turns",
            F.sha2("said", 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
