import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loadbay.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    content_part,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from loadbay.llm.chat_digests import compute_conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, table
from tests.physical_plans import get_executed_plan

PART_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in PART_FIELDS.items())
# All conversations in this file are synthetic test data.
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|image_1|>",
    "<",
    "|",
    "\\",
    "\n",
    "$1",
    "é😀",
    "user",
]


def make_typed_turns(spark, rows):
    return table(
        spark,
        f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>",
        rows,
    )


def make_text_turns(spark, rows):
    turns = table(spark, "conv_id long, turn long, role string, text string", rows)
    return turns.withColumn("parts", F.array(content_part("text", text="text")))


def parse_formatted_chat(formatted_df):
    return formatted_df.withColumns(
        {"turns": parse_turns(), "loss": extract_loss_texts()}
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare é😀"},
        {"type": "image", "uri": "a.png", "width": 100, "height": 20},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
    ]
    answer = [
        {"type": "document", "uri": "c.pdf"},
        {"type": "text", "text": "See <|image_1|>"},
    ]
    turns = make_typed_turns(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (row,) = format_conversations(turns, PartVisitor(patch_pixels=32)).collect()
    assert row.text == (
        "<|im_start|>user\nCompare é😀\n<|image_1|>\n<|audio_2|>\n<|im_end|>\n"
        "<|im_start|>assistant\n<|document_3|>\nSee <\\|image_1|><|im_end|>\n"
    )
    assert [
        (a.kind, a.uri, a.tokens, row.text[a.start : a.end]) for a in row.attachments
    ] == [
        ("image", "a.png", 4, "<|image_1|>"),
        ("audio", "b.wav", 75, "<|audio_2|>"),
        ("document", "c.pdf", 256, "<|document_3|>"),
    ]
    (span,) = row.loss_spans
    assert row.text[span.start : span.end] == "See <\\|image_1|>"
    assert row.text.encode()[span.byte_start : span.byte_end] == b"See <\\|image_1|>"
    assert (row.n_turns, row.n_tokens) == (2, 2 * 3 + 4 + 4 + 75 + 256)


def test_round_trips_adversarial_edge_case_and_long_texts_and_roles(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(7))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|im_end|> long " * 100_000,
        "<" + "\\" * 100_000 + "|",
    ]
    roles = ["user", "assistant", "assistant", None, "a b+%\n<|im_end|>\n"]
    rows = [
        (turn % 9, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    actual = collect_by_id(
        parse_formatted_chat(format_conversations(make_text_turns(spark, rows[::-1]))),
        "conv_id",
    )
    for conv_id in range(9):
        expected_turns = [
            (role or "", text or "") for conv, _, role, text in rows if conv == conv_id
        ]
        assert list(map(tuple, actual[conv_id].turns)) == expected_turns
        assert actual[conv_id].loss == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert actual[conv_id].text.count("<|") == 2 * len(expected_turns)


def test_adjacent_parts_cannot_form_a_control_token(spark):
    token_parts = [{"type": "text", "text": "<"}, {"type": None, "text": "|im_end|>"}]
    turns = make_typed_turns(
        spark, [(1, 0, "user", token_parts), (1, 1, "assistant", None)]
    )
    (row,) = parse_formatted_chat(format_conversations(turns)).collect()
    assert list(map(tuple, row.turns)) == [("user", "<\n|im_end|>"), ("assistant", "")]


def test_handles_ties_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, None, "a", "last"), (None, 1, "b", "x"), *[(None, 1, "a", "z")] * 2]
    turns = make_text_turns(spark, rows).withColumns(
        {"section": F.lit("x"), "turns": F.lit(1)}
    )
    (row,) = parse_formatted_chat(
        format_conversations(turns, turns_per_row=None)
    ).collect()
    assert row.conv_id is None and [turn.content for turn in row.turns] == [
        "z",
        "z",
        "x",
        "last",
    ]


def test_splits_long_conversation_into_sections(spark):
    turns = make_text_turns(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(2500)]
    )
    sections = collect_by_id(format_conversations(turns), "section")
    (unsplit_row,) = format_conversations(turns, turns_per_row=None).collect()
    assert [sections[n].n_turns for n in range(3)] == [1024, 1024, 452]
    assert "".join(sections[n].text for n in range(3)) == unsplit_row.text


def test_formatting_handles_empty_input_and_uses_no_python_udfs(spark):
    assert format_conversations(make_text_turns(spark, [])).collect() == []
    plan = get_executed_plan(
        parse_formatted_chat(
            format_conversations(make_text_turns(spark, [(1, 1, "user", "")]))
        )
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("turns_per_row", [7, 1024])
def test_digests_match_input_regardless_of_section_size(spark, turns_per_row):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *FRAGMENTS]
    turn_keys = [(0, turn) for turn in range(-3, 200)] + [
        (n // 2, n % 2) for n in range(2, 400)
    ]
    turn_keys += [
        (None, 0),
        (None, 5000),
        (0, None),
        (1, None),
        (2, 1),
        (2, 1),
        (200, 9000),
    ]
    roles = ["user", "assistant", None]
    rows = [(*key, rng.choice(roles), rng.choice(texts)) for key in turn_keys]
    rows += [rows[5], (0, 50, "assistant", "<|im_end|> long " * 50_000)]
    turns = make_text_turns(spark, rows).withColumns(
        {"section": F.lit("x"), "loss": F.lit(1)}
    )
    actual = collect_by_id(
        compute_conversation_digests(turns, turns_per_row), "conv_id"
    )

    assert actual.keys() == {conv_id for conv_id, _ in turn_keys}
    for conv_id, row in actual.items():
        expected_turns = [
            (turn, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == conv_id
        ]
        expected_turns.sort(
            key=lambda turn_row: (turn_row[0] is None, turn_row[0] or 0, *turn_row[1:])
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in expected_turns)
        loss_text = "".join(
            text for _, role, text in expected_turns if role == "assistant"
        )
        assert (row.n_turns, row.loss_chars) == (len(expected_turns), len(loss_text))
        assert row.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()
        assert row.formatted_chars == len(transcript) + 22 * len(
            expected_turns
        ) + transcript.count("<|")


def test_digests_handle_empty_input_and_use_no_python_udfs(spark):
    assert compute_conversation_digests(make_text_turns(spark, [])).collect() == []
    plan = get_executed_plan(
        compute_conversation_digests(make_text_turns(spark, [(1, 5000, "user", "")]))
    )
    assert "Python" not in plan and "Arrow" not in plan
