"""A chat template that prevents control token injection and round-trips losslessly.

A turn is ``<|im_start|>ROLE``, a line feed, ``TEXT<|im_end|>`` and a line feed. In roles and texts,
the ``<`` of every ``<|`` is escaped as an entity, so only the template can emit control tokens.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.llm.batches import sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MAX_TURNS_PER_ROW = 4096

# (literal, entity) pairs. A line feed terminates the role, so it is also escaped in roles.
_TEXT_ESCAPES = [("&", "&amp;"), ("<|", "&lt;|")]
_ROLE_ESCAPES = [*_TEXT_ESCAPES, ("\n", "&#10;")]


def format_conversations(
    turns: DataFrame,
    keys: Sequence[str] = ("conv_id", "branch"),
    loss_role: str = "assistant",
    row_turns: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Format each conversation as a row with its ``keys``, ``part``, ``text`` and ``loss_spans``.

    ``turn`` must be unique within a conversation. Spans use zero-based code point offsets and cover
    exactly the texts of ``loss_role``. A null role or text is written as empty, and other columns
    are dropped.

    To bound row size, a conversation is split into a new row with the next ``part`` at every
    multiple of ``row_turns``. Concatenating the parts in order gives the full text.
    """
    header = F.concat(
        F.lit(TURN_START),
        _replace_all(sanitize_text("role"), _ROLE_ESCAPES),
        F.lit("\n"),
    )
    body = _replace_all(sanitize_text(), _TEXT_ESCAPES)
    part = F.floor(F.col("turn") / row_turns).alias("part")
    escaped = turns.select(
        *keys, part, "turn", "role", header.alias("head"), body.alias("body")
    )
    keys = [*keys, "part"]

    length = F.length("body").cast("long")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("head") + length + len(TURN_END)).over(running_window)
    span = F.struct(
        (end - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    with_spans = escaped.withColumn("span", F.when(F.col("role") == loss_role, span))

    formatted_turn = F.struct(
        "turn", F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    return with_spans.groupBy(*keys).agg(
        F.array_join(F.sort_array(F.collect_list(formatted_turn))["text"], "").alias(
            "text"
        ),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role, content = (unescape_text(role_and_text[i]) for i in (0, 1))
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by ``loss_spans`` in order and unescape it."""

    # Spark's substring counts code points from the start for every span, which is quadratic.
    def concat_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        joined = (
            "".join(
                full_text[span["start"] : span["start"] + span["length"]]
                for span in spans
            )
            for full_text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        )
        return pa.array(joined, pa.string())

    return unescape_text(F.arrow_udf(concat_spans, "string")(text, loss_spans))


def unescape_text(text: Column) -> Column:
    """Reverse the escaping applied to a role or text during formatting."""
    return _replace_all(
        text, [(entity, literal) for literal, entity in reversed(_ROLE_ESCAPES)]
    )


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
