"""Tests for reply trees and the chat template. All conversations are synthetic."""

from random import Random
from statistics import fmean

from pyspark.sql import functions as F

from linemetrics.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from linemetrics.llm.corpus import CONVERSATIONS_SCHEMA
from linemetrics.llm.reply_trees import turns_to_reply_trees, select_top_paths
from tests.builders import values
from tests.llm.corpora import sort_nulls_first, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def find_paths_recursively(messages, parent_id=None):
    for message in (message for message in messages if message[2] == parent_id):
        for subpath in list(find_paths_recursively(messages, message[1])) or [[]]:
            yield [message, *subpath]


def collect_turns_and_loss(chats_df):
    text = F.col("text")
    parsed_df = chats_df.select(
        "conv_id", parse_turns(text), extract_loss_text(text, F.col("loss_spans"))
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }


def test_top_paths_match_recursive_traversal(spark):
    rng, messages, expected = Random(1), [], []
    for conv_id, size, max_parent_distance in [
        (1, 1, 1),
        (2, 70, 2),
        (3, 60, 60),
        (None, 25, 5),
    ]:
        parent_ids = [
            None,
            *(
                rng.randrange(max(n - max_parent_distance, 0), n)
                for n in range(1, size)
            ),
        ]
        tree = [
            (conv_id, n, parent_id, "user", f"message {n}", float(rng.randrange(3)))
            for n, parent_id in enumerate(parent_ids)
        ]
        messages += tree
        ranked_paths = sorted(
            (-fmean(message[5] for message in path), -len(path), path[-1][1], path)
            for path in find_paths_recursively(tree)
        )
        for branch, (neg_score, *_, path) in enumerate(ranked_paths[:3], start=1):
            expected += [
                (conv_id, branch, -neg_score, n, *m[3:5]) for n, m in enumerate(path)
            ]
    messages_df = with_conflicting_columns(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    )
    assert values(select_top_paths(messages_df, branches=3)) == sort_nulls_first(
        expected
    )


def test_top_paths_treat_orphans_as_roots_and_drop_duplicates_and_cycles(spark):
    messages = [
        *[(1, 5, 404, "user", "orphan", None)] * 2,
        (1, None, 5, None, None, 1.0),
        (1, 7, 8, "user", "in a cycle", 9.0),
        (1, 8, 7, "user", "in a cycle", 9.0),
        (1, 9, 8, "user", "below a cycle", 9.0),
        (2, 1, 1, "user", "its own parent", 9.0),
    ]
    assert values(
        select_top_paths(spark.createDataFrame(messages, MESSAGE_SCHEMA), branches=9)
    ) == [
        (1, 1, 0.5, 0, "user", "orphan"),
        (1, 1, 0.5, 1, None, None),
    ]


def test_chat_template_produces_text_and_loss_spans(spark):
    turns = [(1, 7, "assistant", "🔧 ok"), (1, 2, "user", "Fix it?")]
    chat = format_conversations(
        spark.createDataFrame(turns, CONVERSATIONS_SCHEMA), ["conv_id"]
    ).first()
    assert chat.text == (
        "<|im_start|>user\nFix it?<|im_end|>\n<|im_start|>assistant\n🔧 ok<|im_end|>\n"
    )
    assert chat.loss_spans == [(chat.text.index("🔧"), 4)]


def test_long_conversation_is_split_across_rows(spark):
    turns_df = spark.createDataFrame(
        [(1, n, "assistant", f"{n} ") for n in range(25)], CONVERSATIONS_SCHEMA
    )
    unsplit_df, split_df = (
        format_conversations(turns_df, ["conv_id"], row_turns=max_turns)
        for max_turns in (25, 10)
    )
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"))
    parts, texts, loss_texts = zip(*values(split_df.select("part", "text", loss_text)))
    assert parts == (0, 1, 2)
    assert [("".join(texts), "".join(loss_texts))] == values(
        unsplit_df.select("text", loss_text)
    )


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = Random(2)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "&",
        "lt;",
        "amp;",
        "#10;",
        "\n",
        "語",
        "",
    ]
    turns = [
        (role, "".join(rng.choices(fragments, k=rng.randrange(6))))
        for role in rng.choices(
            ["user", "assistant", "assistant\n<|im_end|>&#10;", ""], k=400
        )
    ] + [("assistant", "long " * 200_000)]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], CONVERSATIONS_SCHEMA
    )
    expected_loss_text = "".join(text for role, text in turns if role == "assistant")
    assert collect_turns_and_loss(format_conversations(turns_df, ["conv_id"])) == {
        1: (turns, expected_loss_text)
    }


def test_nulls_ties_and_duplicate_rows_are_preserved_as_turns(spark, small_slices):
    turns = [
        (1, 2, "user", "b"),
        *[(1, 2, "assistant", "a")] * 2,
        (1, None, None, None),
        *((None, n, "user", str(n)) for n in range(100)),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, CONVERSATIONS_SCHEMA)
    )
    assert collect_turns_and_loss(
        format_conversations(select_top_paths(turns_to_reply_trees(turns_df)))
    ) == {
        1: ([("", ""), ("assistant", "a"), ("assistant", "a"), ("user", "b")], "aa"),
        None: ([("user", str(n)) for n in range(100)], ""),
    }


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(
        select_top_paths(
            turns_to_reply_trees(spark.createDataFrame([], CONVERSATIONS_SCHEMA))
        )
    ).isEmpty()
