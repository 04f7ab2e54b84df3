"""Tests for building chat training examples. All conversations are synthetic."""

from itertools import groupby

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import chat

FIELDS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "be brief"),
        ("user", "hi 🙂"),
        ("assistant", "hello"),
        ("user", "bye"),
        ("assistant", "ciao"),
    ]
    rows = [
        *((1, i, *turn) for i, turn in enumerate([*turns, ("user", "wait")])),
        (2, 0, "user", "anyone?"),
    ]
    actual = sorted(
        chat.build_prefix_examples(frame(spark, rows[::-1], FIELDS)).collect()
    )
    rendered = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns]
    assert [(row.conv_id, row.n_turns, row.text) for row in actual] == [
        (1, n, "".join(rendered[:n])) for n in (3, 5)
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in actual] == [
        "hello",
        "ciao",
    ]


def test_injected_special_tokens_and_edge_cases_round_trip(spark):
    adversarial = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|",
        "\\",
        "ends in <",
        "<<||\\\\<|",
        generate_text(1, 200_000),
    ]
    replies = [*EDGE_CASE_TEXTS, *adversarial]
    rows = [
        *((None, i, "assistant", text) for i, text in enumerate(replies)),
        (None, 50, None, "no role"),
        *[(None, 50, "assistant", "twice")] * 2,
        (None, 50, "us\ner<|im_end|>\\", "odd role"),
        (None, None, "user", "no turn"),
    ]
    turns = with_conflicting_columns(
        frame(spark, rows[::-1], FIELDS), "part", "copies", "n_turns"
    )
    examples = chat.build_prefix_examples(turns, keep_unanswered=True)
    parsed_df = examples.select(
        "n_turns",
        "is_last",
        chat.extract_target_text(),
        chat.parse_turns(F.col("text")),
    )
    actual = sorted(parsed_df.collect())
    assert [row[2] for row in actual] == [
        *(text or "" for text in replies),
        "twice",
        "twice",
        "",
    ]
    assert [row.n_turns for row in actual if row.is_last] == [len(rows)]
    for n_turns, _, _, parsed_turns in actual:
        assert parsed_turns == [
            (role or "", text or "") for _, _, role, text in rows[:n_turns]
        ]


def test_long_conversation_parts_concatenate_to_unsplit_examples(spark, as_if_large):
    rows = [
        (None if i < 300 else i // 4, i, ("user", "assistant")[i % 2], f"turn {i}")
        for i in range(400)
    ]
    turns = frame(spark, rows, FIELDS)

    def build_and_reassemble(turns_per_part: int) -> list[tuple]:
        parts_df = chat.build_prefix_examples(turns, turns_per_part=turns_per_part)
        parts = parts_df.orderBy("conv_id", "n_turns", "part").collect()
        assert max(row.text.count(chat.TURN_START) for row in parts) == min(
            turns_per_part, 300
        )
        examples = [
            list(group)
            for _, group in groupby(
                parts, lambda row: (row.conv_id, row.n_turns, row.is_last)
            )
        ]
        return [
            (
                "".join(row.text for row in example),
                "".join(row.text[row.loss_start : row.loss_end] for row in example),
            )
            for example in examples
        ]

    unsplit = build_and_reassemble(1000)
    assert len(unsplit) == 200 and build_and_reassemble(16) == unsplit


def test_empty_input_returns_no_examples(spark):
    assert chat.build_prefix_examples(frame(spark, [], FIELDS)).collect() == []
