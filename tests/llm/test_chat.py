"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from tripmill.llm import chat

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"


def make_part(part_type, **fields):
    return {"type": part_type} | fields


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        make_part("text", text="See <image> 🙂"),
        make_part("image", uri="a.png", width=56, height=57),
        make_part("audio", uri="b.wav", seconds=1.5),
    ]
    tool_parts = [
        make_part("document", uri="c.pdf", pages=2),
        make_part("image"),
        make_part("audio", seconds=float("nan")),
        None,
    ]
    turns = [
        (1, 1, "assistant", [make_part("text", text="Yes")]),
        (1, 0, "user", user_parts),
        (1, 2, "tool", tool_parts),
    ]
    formatted_df = chat.format_conversations(
        spark.createDataFrame(turns, TURNS_SCHEMA).withColumn("segment", F.lit("extra"))
    )
    (row,) = formatted_df.collect()
    assert row.text == (
        "[INST]See <\\image> 🙂\n<image>\n<audio>[/INST]<s>Yes</s>[ROLE]tool[MSG]<document>\n<image>\n<audio>\n[/MSG]"
    )
    expected = [
        ("image", "a.png", 6),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
    ]
    assert [attachment[:3] for attachment in row.attachments] == [
        *expected,
        ("image", None, 1),
        ("audio", None, 1),
    ]
    assert all(
        row.text.startswith(f"<{attachment.kind}>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 558
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Yes"
    ]


def test_random_turns_round_trip_through_formatted_text(spark):
    rng = random.Random(0)
    fragments = [*chat.CONTROL_STRINGS, *"<[\\/]>\n$é", "s>", "INST]", "\\/s>"]
    roles = ["user", "assistant", "assistant", "system", "[MSG]</s>", "", None]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)),
    ]
    turns = [
        (rng.choice([1, 2, None]), turn, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    turns += [
        (3, None, "user", "first"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
    ]
    turns_df = spark.createDataFrame(
        rng.sample(turns, len(turns)),
        "conv_id long, turn long, role string, text string",
    )
    formatted_df = chat.format_conversations(
        turns_df.withColumn("parts", chat.text_parts(F.col("text"))), segment_turns=50
    )
    parsed_cols = [
        chat.parse_turns(F.col("text")),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
    ]
    segments = formatted_df.orderBy("segment").select("conv_id", *parsed_cols).collect()
    assert max(len(row[1]) for row in segments) <= 50
    for conv_id in (1, 2, 3, None):
        expected = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert [
            turn for row in segments if row[0] == conv_id for turn in row[1]
        ] == expected
        assistant_text = "".join(text for role, text in expected if role == "assistant")
        assert (
            "".join(row[2] for row in segments if row[0] == conv_id) == assistant_text
        )


def test_handles_missing_parts_and_empty_input(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", None), (1, 1, "assistant", [])], TURNS_SCHEMA
    )
    assert chat.format_conversations(turns_df).first()[2:] == (
        "[INST][/INST]<s></s>",
        [(16, 0)],
        [],
        0,
    )
    assert chat.format_conversations(turns_df.limit(0)).isEmpty()
