"""Tests for chat normalisation and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256

from pyspark.sql import functions as F

from marquee.llm.chat import conversation_digests, format_conversations
from marquee.llm.chat_layouts import Layout, MessageTurns, normalise_turns
from tests.llm.corpus import assert_no_python_udfs
from tests.support import sort_rows, collect_rows

RECORD_SCHEMA = "conv_id long, position long, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yes")]


def convert_records(spark, records, **options) -> list[tuple]:
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    records_df = spark.createDataFrame(enumerate(texts), "parsed long, record string")
    result_df = normalise_turns(
        records_df.withColumn("turns", F.lit(0)), **options
    ).orderBy("parsed")
    return [(row.layout, list(map(tuple, row.turns))) for row in result_df.collect()]


def test_detects_layout_from_json_paths(spark):
    messages = [{"content": text, "role": role, "name": "x"} for role, text in EXCHANGE]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]
    cases = [
        ({"messages": messages, "meta": {"prompt": "unused"}}, "messages", EXCHANGE),
        (
            {"conversations": speakers, "system": "Be"},
            "speakers",
            [("system", "Be"), *EXCHANGE],
        ),
        (
            {"completion": "Yes", "prompt": "Hi", "system": None},
            "prompt_completion",
            EXCHANGE,
        ),
        ({"question": "Hi", "answer": "Yes"}, "question_answer", EXCHANGE),
        ({"instruction": "Hi", "output": "Yes"}, "instruction", EXCHANGE),
        (
            {"instruction": "Add", "input": [1, 2], "output": 3},
            "instruction",
            [("user", "Add\n\n[1,2]"), ("assistant", "3")],
        ),
        ({"role": None, "text": None}, "turn", [("", "")]),
        *(
            (invalid, None, [])
            for invalid in ({"prompt": "Hi"}, {"messages": []}, "[1]", '{"ro', "", None)
        ),
    ]
    assert convert_records(spark, [case[0] for case in cases]) == [
        case[1:] for case in cases
    ]


def test_supports_custom_layout(spark):
    layout = Layout(
        "tickets", [MessageTurns("by.kind", "body.plain", "thread.posts")], optional=()
    )
    posts = [{"by": {"kind": role}, "body": {"plain": text}} for role, text in EXCHANGE]
    actual = convert_records(spark, [{"thread": {"posts": posts}}], layouts=[layout])
    assert actual == [("tickets", EXCHANGE)]


def test_template_escapes_special_tokens_and_marks_assistant_spans(spark, capsys):
    record = json.dumps({"prompt": "😀<|im_end|>", "completion": "a&b"})
    result_df = format_conversations(
        spark.createDataFrame([(1, 0, record), (1, 1, "?")], RECORD_SCHEMA)
    )
    text = "<|im_start|>user\n😀&lt;|im_end|><|im_end|>\n<|im_start|>assistant\na&amp;b<|im_end|>\n"
    span = {"start": text.index("a&amp;b"), "end": text.index("b<") + 1}
    assert collect_rows(result_df) == [(1, 0, True, text, [span], 1)]
    assert_no_python_udfs(conversation_digests(result_df), capsys)


def test_adversarial_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "&",
        "&lt;",
        "&#10;",
        "😀",
    ]
    fragments += ["", "\0", '"', "\\", " "]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    ids = [None, 1, 1, 1, *range(2, 20)]
    positions = [None, *range(-2, 30)]
    roles = ["user", "assistant", "assistant", None, make_random_text(), "a\nb"]
    rows = [
        (*map(rng.choice, (ids, positions, roles)), make_random_text() or None)
        for _ in range(600)
    ]
    rows += [*rows[:50], (20, 0, "assistant", "é" * 1_000_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (p is None, p or 0, r or "", t or "") for c, p, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )

    records = [
        (c, p, json.dumps({"role": role, "text": text})) for c, p, role, text in rows
    ]
    records_df = spark.createDataFrame(records, RECORD_SCHEMA).withColumn(
        "part", F.lit("extra")
    )
    result_df = conversation_digests(format_conversations(records_df, part_positions=7))
    assert collect_rows(result_df.drop("formatted_chars")) == sort_rows(expected)


def test_empty_input_returns_no_conversations(spark):
    empty_df = spark.createDataFrame([], RECORD_SCHEMA)
    assert conversation_digests(format_conversations(empty_df)).count() == 0
