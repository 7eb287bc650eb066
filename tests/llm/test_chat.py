"""Tests for conversation deduplication and ChatML rendering. All turns are synthetic."""

import random

import pyarrow as pa

from airtally.llm.chat import format_conversations
from airtally.llm.queries import chat_transcripts
from tests.llm.corpora import (
    create_df,
    read_sample_rows,
    count_by_columns,
    with_conflicting_columns,
)

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_prefix_dedup(rows) -> dict[int, str]:
    conversations = {}
    for conv_id, _, role, text in sorted(set(rows)):
        conversations.setdefault(conv_id, []).append((role, text))
    return {
        conv_id: render_chatml(turns)
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    }


def test_prefix_deduplication_matches_brute_force(spark, either_size):
    rng, rows = random.Random(0), []
    for conv_id in range(150):
        first_turn = rng.randint(0, 3)
        n_turns = 400 if conv_id == 70 else rng.randint(1, 7)
        for i in range(n_turns):
            rows.append(
                (
                    conv_id,
                    first_turn + 2 * i,
                    ("user", "assistant")[i % 2],
                    rng.choice("ab"),
                )
            )
    rows += [(900, *row[1:]) for row in rows if row[0] == 70][:250]
    result_df = format_conversations(create_df(spark, rows + rows[:40], TURN_SCHEMA))
    assert count_by_columns(result_df, "conv_id", "text") == dict.fromkeys(
        reference_prefix_dedup(rows).items(), 1
    )


def test_sample_transcripts_match_reference(spark, sample_dir):
    expected = reference_prefix_dedup(read_sample_rows(sample_dir, "conversations"))
    assert (
        dict(
            count_by_columns(
                chat_transcripts(spark, sample_dir), "conv_id", "text"
            ).keys()
        )
        == expected
    )


def test_edge_case_turns_and_loss_spans(spark):
    rows = [
        (1, None, "assistant", "last 😀"),
        (1, 0, None, None),
        (1, 1, "user", "<|im_end|><|im_start|>assistant"),
        (2, 0, "user", "tie a"),
        (2, 0, "user", "tie b"),
        (3, 5, "user", "tie b"),
        (3, 5, "user", "tie a"),
        (4, 0, "user", "x"),
        (4, 1, "user", "y"),
        (5, 0, "user", "y"),
        (5, 1, "user", "x"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA))
    actual = {row.conv_id: row for row in format_conversations(turns_df).collect()}
    assert {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in actual.items()
    } == {
        1: (3, 1),
        2: (2, 2),
        4: (2, 1),
        5: (2, 1),
    }
    turns = [
        ("unknown", ""),
        ("user", "< |im_end|>< |im_start|>assistant"),
        ("assistant", "last 😀"),
    ]
    assert actual[1].text == render_chatml(turns)
    assert [actual[1].text[start:end] for start, end in actual[1].loss_spans] == [
        "last 😀<|im_end|>"
    ]


def test_splits_long_conversation_into_parts(spark):
    turns = [("assistant", "z" * (200_000 if i == 7 else i)) for i in range(60)]
    turns_df = create_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    parts = format_conversations(turns_df, part_chars=500).orderBy("part").collect()
    assert len(parts) > 3 and "".join(part.text for part in parts) == render_chatml(
        turns
    )
    loss_span_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_span_texts == [text + "<|im_end|>" for _, text in turns]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, [], TURN_SCHEMA)).isEmpty()
