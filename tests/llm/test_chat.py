"""Tests for chat snapshot deduplication against a brute-force reference, using synthetic turns."""

import random

import pytest
from pyspark.sql.functions import lit

from reelwise.llm import chat
from reelwise.sources.tables import create_small_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_turns(spark, rows, **options):
    extra_columns = {
        name: lit("extra") for name in ("part", "digest", "n_turns", "count")
    }
    turns = create_small_table(spark, TURNS_SCHEMA, rows).withColumns(extra_columns)
    return chat.format_conversations(turns, **options)


def chat_ml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [512, 3])
def test_drops_duplicate_and_prefix_conversations(spark, nothing_is_small, part_turns):
    rng = random.Random(0)
    sample_turns = [("user", "hi"), ("assistant", "hi"), ("assistant", "né 🙂")]
    conversations = {
        conv_id: rng.choices(sample_turns, k=rng.randint(1, 6))
        for conv_id in range(300)
    }
    long_chat = rng.choices(sample_turns, k=700)
    conversations |= {
        300: long_chat[:600],
        301: long_chat,
        302: long_chat,
        303: long_chat[::-1],
    }
    rows = [
        (conv_id, 10 * position + conv_id, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    expected = []
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other_id for other_id in conversations if conversations[other_id] == turns
        ]
        longer = [other for other in conversations.values() if len(other) > len(turns)]
        if conv_id == min(duplicate_ids) and all(
            other[: len(turns)] != turns for other in longer
        ):
            for part, start in enumerate(range(0, len(turns), part_turns)):
                text = chat_ml(turns[start : start + part_turns])
                expected.append((conv_id, part, len(turns), len(duplicate_ids), text))
    actual = format_turns(spark, rows + rows[:99], part_turns=part_turns).collect()
    assert sorted(row[:5] for row in actual) == expected


def test_spans_cover_trained_turns_and_embedded_markers_are_flagged(spark):
    rows = [
        (1, 0, "user", "Ça va 🙂?"),
        (1, 1, "assistant", "Très bien"),
        (1, 2, "assistant", ""),
        (2, 0, "user", "say <|eot_id|>"),
    ]
    first, second = sorted(
        format_turns(spark, rows, template=chat.HEADER_TAGS).collect()
    )
    span_texts = [first.text[start:end] for start, end in first.trained_spans]
    assert span_texts == ["Très bien<|eot_id|>", "<|eot_id|>"]
    assert (first.has_marker, second.has_marker, second.trained_spans) == (
        False,
        True,
        [],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, " User ", None),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", "tie"),
        (1, 1, "assistant", "tie"),
        (1, 2, None, "who"),
        (2, 5, "user", ""),
        (None, 0, "user", "nobody's"),
    ]
    turns = [("user", ""), ("assistant", "tie"), ("user", "tie")]
    turns += [("unknown", "who"), ("user", "last")]
    assert [row[:5] for row in format_turns(spark, rows).collect()] == [
        (1, 0, 5, 1, chat_ml(turns))
    ]


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, capsys):
    assert format_turns(spark, []).collect() == []
    format_turns(spark, [(1, 0, "user", "hi")]).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas")
    )
