"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from lockstep.llm.chat_format import ChatTemplate, format_chats
from lockstep.llm.chat_layouts import (
    DEFAULT_LAYOUTS,
    FieldsSource,
    ChatLayout,
    MessagesSource,
    normalize_turns,
    group_turns_into_records,
)
from lockstep.sources.small import create_small_df

QA_TURNS = [("user", "Q"), ("assistant", "A")]
CASES = [
    (
        {
            "messages": [
                {"content": "Q", "role": "user", "n": 1},
                {"role": "assistant", "content": "A"},
            ]
        },
        "messages",
        QA_TURNS,
    ),
    (
        {"system": "S", "messages": [{"role": None, "content": None}]},
        "messages",
        [("system", "S"), ("", "")],
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "a"}, {"text": "b"}]}]},
        "message_parts",
        [("user", "ab")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        QA_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "contents",
        QA_TURNS[1:],
    ),
    (
        {
            "instruction": "Q",
            "input": "",
            "output": "A",
            "meta": {"a b: >`": [1.5], "prompt": 1},
        },
        "instruction",
        QA_TURNS,
    ),
    (
        {"output": 7, "input": "x", "instruction": "Q"},
        "instruction",
        [("user", "Q\n\nx"), ("assistant", "7")],
    ),
    ({"completion": "A", "prompt": "Q", "system": None}, "prompt", QA_TURNS),
    ({"question": "Q", "answer": "A"}, "question", QA_TURNS),
    ({"prompt": "Q"}, None, None),
    ({"prompt": "Q", "completion": "A", "question": "Q", "answer": "A"}, None, None),
    ({"data": {"prompt": "Q", "completion": "A"}}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    rows = [(i, text, "extra", "extra") for i, text in enumerate(texts)]
    return create_small_df(
        spark, rows, "number int, record string, chat string, turns string"
    )


def collect_chats(df):
    return [row.chat for row in sorted(df.collect())]


def test_detects_layout_from_fields(spark):
    texts = [*(json.dumps(record) for record, _, _ in CASES * 2), None, "", "{broken"]
    actual = [
        (chat.layout, chat.turns)
        for chat in collect_chats(format_chats(records(spark, texts)))
    ]
    assert (
        actual
        == [(layout, turns) for _, layout, turns in CASES * 2] + [(None, None)] * 3
    )


def test_paths_and_fingerprints(spark):
    texts = [
        '{"prompt": "a", "completion": "b"}',
        '{"x": [{"y z": [[1]], "w": {}}], "completion": "", "prompt": 1}',
    ]
    first, second = collect_chats(normalize_turns(records(spark, texts)))
    assert (
        second.paths == ["completion", "prompt", "x[].`y z`[][]"]
        and first.fingerprint == second.fingerprint
    )


def test_custom_layout_reads_struct_records(spark):
    layout = ChatLayout(
        "ticket",
        (
            FieldsSource("user", ("ticket.body",)),
            MessagesSource("ticket.replies", "by.kind", "body"),
        ),
    )
    replies_sql = "array(struct(struct('assistant' kind) by, 'A' body))"
    struct_df = spark.sql(
        f"SELECT struct(struct('Q' body, {replies_sql} replies) ticket) r"
    )
    assert (
        normalize_turns(struct_df, "r", [*DEFAULT_LAYOUTS, layout]).first().chat.turns
        == QA_TURNS
    )
    with pytest.raises(ValueError, match="same paths"):
        normalize_turns(struct_df, "r", [layout, ChatLayout("again", layout.parts)])


def test_groups_turn_rows_into_chunked_records(spark):
    turns = [
        (None, "user", "last"),
        (2, None, None),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    turns_df = create_small_df(
        spark, turns, "turn int, role string, text string"
    ).selectExpr("*", "1 conv_id", "'extra' part")
    parts = (
        normalize_turns(group_turns_into_records(turns_df, turns_per_record=2))
        .orderBy("part")
        .collect()
    )
    expected = [
        [("user", "a"), ("user", "a"), ("user", "b")],
        [("", "")],
        [("user", "last")],
    ]
    assert [part.chat.turns for part in parts] == expected


def test_adversarial_text_round_trips_without_injecting_control_tokens(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "<|",
        "im_end|>",
        "/s>",
        "$1",
        "\n",
        "🙂",
        "\ufeff",
        "a",
        "<\\/s>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 9)
        ]
        for n in range(150)
    ]
    conversations += [
        [("assistant", "é</s>" * 200_000)],
        [("assistant", str(i)) for i in range(3_000)],
    ]
    texts = [
        json.dumps(
            {
                "messages": [
                    {"role": role, "content": text} for role, text in conversation
                ]
            }
        )
        for conversation in conversations
    ]
    text_col = F.col("chat.text")
    spans_col = F.col("chat.loss_spans")
    parsed_cols = template.parse(text_col), template.trained_texts(text_col, spans_col)
    result_df = format_chats(records(spark, texts)).select(
        "number", text_col, *parsed_cols
    )
    for conversation, (_, rendered, turns, trained_texts) in zip(
        conversations, sorted(result_df.collect()), strict=True
    ):
        assert turns == conversation and trained_texts == [
            text for role, text in conversation if role == "assistant"
        ]
        assert list(map(rendered.count, template.controls)) == [
            len(conversation)
        ] * 3 + [0] * len(template.reserved)


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_start="###")


def test_handles_empty_input(spark):
    assert format_chats(records(spark, [])).collect() == []
