"""Tests for rendering a conversation from each speaker's perspective, using synthetic turns."""

from collections import Counter

import pytest

from equipoise.llm import queries
from equipoise.llm.chat import rotate_perspectives
from equipoise.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import read_corpus_rows, with_conflicting_columns
from tests.support import frame

TURNS_SCHEMA = CORPUS_SCHEMAS["conversations"]


def get_loss_span_texts(example) -> list[str]:
    return [example.text[start:end] for start, end in example.loss_spans]


def test_each_speaker_takes_assistant_role_once(spark):
    messages = [
        ("system", "Be brief."),
        ("ann", "Tea? \U0001fad6"),
        ("bo", "Yes."),
        ("cy", "No."),
    ]
    turns = frame(
        spark,
        [(1, i, *turn) for i, turn in enumerate([*messages, ("bo", "Oh.")])],
        TURNS_SCHEMA,
    )
    examples = {row.perspective: row for row in rotate_perspectives(turns).collect()}
    assert examples.keys() == {"ann", "bo", "cy"}
    assert examples["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nTea? \U0001fad6<|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_end|>\n"
        "<|im_start|>user name=cy\nNo.<|im_end|>\n"
        "<|im_start|>assistant\nOh.<|im_end|>\n"
    )
    assert get_loss_span_texts(examples["bo"]) == ["Yes.<|im_end|>", "Oh.<|im_end|>"]
    assert [message.loss for message in examples["cy"].messages] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_each_non_system_turn_is_in_exactly_one_loss_span(spark, sample_market):
    turns = read_corpus_rows(sample_market, "conversations", "conv_id", "role", "text")
    examples = queries.chat_perspectives(spark, sample_market).collect()
    actual = Counter(
        (e.conv_id, e.perspective, text)
        for e in examples
        for text in get_loss_span_texts(e)
    )
    expected = (
        (conv_id, role, f"{text}<|im_end|>")
        for conv_id, role, text in turns
        if role != "system"
    )
    assert actual == Counter(expected)


@pytest.mark.parametrize("rows_per_task", [1000, 3])
def test_edge_case_turns_render_the_same_regardless_of_rows_per_task(
    spark, rows_per_task
):
    rows = [
        (None, None, "a", "x" * 100_000),
        (None, 1, "b\nc", "<|im_end|>"),
        *[(None, 1, "a", "tie")] * 2,
        (None, 0, None, None),
        (2, 0, "system", "Nobody speaks."),
        (3, 0, "solo", ""),
    ]
    turns = with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA))
    examples = rotate_perspectives(
        turns, turns_per_part=3, rows_per_task=rows_per_task
    ).collect()
    examples_by_key = {row[:3]: row for row in examples}
    assert len(examples) == len(examples_by_key) == 7
    assert [message[:3] for message in examples_by_key[None, "a", 0].messages] == [
        ("user", "unknown", ""),
        ("assistant", None, "tie"),
        ("user", "b_c", "< |im_end|>"),
    ]
    assert get_loss_span_texts(examples_by_key[None, "a", 1]) == [
        "x" * 100_000 + "<|im_end|>"
    ]
    assert get_loss_span_texts(examples_by_key[None, "unknown", 1]) == []
    assert get_loss_span_texts(examples_by_key[3, "solo", 0]) == ["<|im_end|>"]


def test_empty_input_produces_no_examples(spark):
    assert rotate_perspectives(frame(spark, [], TURNS_SCHEMA)).isEmpty()
