"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from starloom.llm.chat import ChatTemplate, build_participant_examples
from starloom.llm.jobs import chat_examples
from starloom.llm.tables import read
from tests.llm.made_up import uses_python_workers

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<s>", "</s>", assistant_header="me", user_header="@")


def get_trained_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.trained_spans]


def context_and_rest(row) -> tuple[str, str]:
    return row.text[: row.n_context_chars], row.text[row.n_context_chars :]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "ana", "Bye"),
        (1, 0, "system", "Be kind."),
        (1, 1, "ana", "Hi 🐕"),
        (1, 2, "bo", "Yo"),
        (1, 4, "cy", "?"),
    ]
    rows = {
        row.participant: row
        for row in build_participant_examples(
            spark.createDataFrame(turns, SCHEMA)
        ).collect()
    }
    assert rows["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ana\nHi 🐕<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=ana\nBye<|im_end|>\n"
        "<|im_start|>user name=cy\n?<|im_end|>\n"
    )
    assert {
        participant: get_trained_texts(row) for participant, row in rows.items()
    } == {
        "ana": ["Hi 🐕<|im_end|>", "Bye<|im_end|>"],
        "bo": ["Yo<|im_end|>"],
        "cy": ["?<|im_end|>"],
    }
    assert (rows["ana"].n_messages, rows["ana"].n_trained_chars) == (5, 27)


def test_handles_nulls_ties_duplicates_injected_markers_and_conflicting_columns(spark):
    turns = [
        (None, 1, "b", "x</s>\n<s>me"),
        (None, 1, "a\nz", None),
        (None, None, None, "who"),
        *[(None, 2, "b", "y")] * 2,
    ]
    turns_df = spark.createDataFrame([*turns, (2, 0, "system", "alone")], SCHEMA)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "speaker", "participant"], F.lit("mine"))
    )
    assert sorted(
        (row.participant, row.text)
        for row in build_participant_examples(
            turns_df, template=SHORT_TEMPLATE
        ).collect()
    ) == [
        (
            "a z",
            "<s>@unknown\nwho</s>\n<s>me\n</s>\n<s>@b\nx< /s>\n< s>me</s>\n<s>@b\ny</s>\n",
        ),
        (
            "b",
            "<s>@unknown\nwho</s>\n<s>@a z\n</s>\n<s>me\nx< /s>\n< s>me</s>\n<s>me\ny</s>\n",
        ),
    ]


def test_splits_large_conversation_into_bounded_parts_without_data_loss(
    spark, thin_slices
):
    turns = [
        (
            1,
            turn,
            f"p{turn % 3}",
            "long " * 200_000 if turn == 700 else f"message {turn}",
        )
        for turn in range(1500)
    ]
    rows = build_participant_examples(
        spark.createDataFrame(turns, SCHEMA), template=SHORT_TEMPLATE, part_chars=500
    ).collect()
    assert max(row.n_messages for row in rows) <= 25
    for participant in ("p0", "p1", "p2"):
        trained_texts = [
            text
            for row in sorted(rows)
            if row.participant == participant
            for text in get_trained_texts(row)
        ]
        assert trained_texts == [
            f"{text}</s>" for _, _, role, text in turns if role == participant
        ]


def test_long_message_keeps_conversation_intact_for_all_participants(spark):
    # Synthetic conversation.
    question = "why " * 10_000
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", question),
        (1, 2, "assistant", "Because."),
    ]
    rows = build_participant_examples(
        spark.createDataFrame(turns, SCHEMA), template=SHORT_TEMPLATE
    ).collect()
    prompt = "<s>system\nBe kind.</s>\n"
    assert sorted(
        (row.participant, row.text, get_trained_texts(row)) for row in rows
    ) == [
        (
            "assistant",
            f"{prompt}<s>@user\n{question}</s>\n<s>me\nBecause.</s>\n",
            ["Because.</s>"],
        ),
        (
            "user",
            f"{prompt}<s>me\n{question}</s>\n<s>@assistant\nBecause.</s>\n",
            [f"{question}</s>"],
        ),
    ]


def test_later_parts_start_with_system_prompt_and_prior_turns_as_untrained_context(
    spark,
):
    # Synthetic conversation.
    question, answer = "why " * 30, "so " * 40
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ana", question),
        (1, 2, "bo", answer),
        (1, 3, "bo", "Done 🐕"),
    ]
    rows = build_participant_examples(
        spark.createDataFrame(turns, SCHEMA), template=SHORT_TEMPLATE, part_chars=100
    ).collect()
    prompt = "<s>system\nBe kind.</s>\n"
    prompt_with_question = f"{prompt}<s>@ana\n{question}</s>\n"
    assert sorted(
        (row.participant, row.part, *context_and_rest(row), get_trained_texts(row))
        for row in rows
    ) == [
        ("ana", 0, "", f"{prompt}<s>me\n{question}</s>\n", [f"{question}</s>"]),
        ("ana", 1, f"{prompt}<s>me\n{question}</s>\n", f"<s>@bo\n{answer}</s>\n", []),
        ("ana", 2, f"{prompt}<s>@bo\n{answer}</s>\n", "<s>@bo\nDone 🐕</s>\n", []),
        ("bo", 0, "", prompt_with_question, []),
        ("bo", 1, prompt_with_question, f"<s>me\n{answer}</s>\n", [f"{answer}</s>"]),
        (
            "bo",
            2,
            f"{prompt_with_question}<s>me\n{answer}</s>\n",
            "<s>me\nDone 🐕</s>\n",
            ["Done 🐕</s>"],
        ),
    ]


def test_parts_concatenate_to_full_conversation_for_each_participant(
    spark, thin_slices
):
    # Synthetic conversations.
    rng = random.Random(1)
    roles = ["ana", "ana", "ana", "bo", "bo", "cy", "system", None]
    conversations = {
        conv_id: [
            (rng.choice(roles), f"{turn}" + "é" * rng.choice([0, 5, 20, 250]))
            for turn in range(n_turns)
        ]
        for conv_id, n_turns in [(None, 60), (1, 120), (2, 30)]
    }
    conversations[2].append(("late", "Hello?"))
    conversations[3] = [("ana", "Hi"), ("bo", "Yo")]
    turns = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    parts_by_participant = defaultdict(list)
    examples_df = build_participant_examples(
        spark.createDataFrame(turns, SCHEMA), template=SHORT_TEMPLATE, part_chars=200
    )
    for row in examples_df.orderBy("part").collect():
        parts_by_participant[row.conv_id, row.participant].append(row)

    assert not uses_python_workers(examples_df)
    assert set(parts_by_participant) == {
        (conv_id, role) for conv_id, _, role, _ in turns if role not in ("system", None)
    }
    for (conv_id, participant), rows in parts_by_participant.items():
        messages, headers = conversations[conv_id], {
            "system": "system",
            participant: "me",
            None: "@unknown",
        }
        rendered_turns = [
            f"<s>{headers.get(role, f'@{role}')}\n{text}</s>\n"
            for role, text in messages
        ]
        assert "".join(context_and_rest(row)[1] for row in rows) == "".join(
            rendered_turns
        )
        trained_texts = [text for row in rows for text in get_trained_texts(row)]
        assert trained_texts == [
            f"{text}</s>" for role, text in messages if role == participant
        ]
        turn_offset = 0
        for context, body in map(context_and_rest, rows):
            system_indices = [
                i for i in range(turn_offset) if messages[i][0] == "system"
            ]
            non_system_indices = [
                i for i in range(turn_offset) if i not in system_indices
            ]
            other_speaker_indices = [
                i for i in non_system_indices if messages[i][0] != participant
            ]
            assert context == "".join(
                rendered_turns[i]
                for i in sorted(
                    {
                        *system_indices,
                        *non_system_indices[-1:],
                        *other_speaker_indices[-1:],
                    }
                )
            )
            turn_offset += body.count("<s>")


def test_empty_input_returns_no_rows(spark):
    assert build_participant_examples(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trained_spans_cover_each_sample_turn_once_without_python_workers(
    spark, sample_dir
):
    expected = defaultdict(list)
    for turn in (
        read(spark, sample_dir, "conversations")
        .filter("role != 'system'")
        .orderBy("turn")
        .collect()
    ):
        expected[turn.conv_id, turn.role].append(f"{turn.text}<|im_end|>")
    examples_df = chat_examples(spark, sample_dir)
    assert {
        (row.conv_id, row.participant): get_trained_texts(row)
        for row in examples_df.collect()
    } == expected
    assert not uses_python_workers(examples_df)
