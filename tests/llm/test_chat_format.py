"""Tests for chat formatting. All conversations are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapledger.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    parse_chat,
    extract_loss_texts,
)
from tapledger.llm.queries import chat_report
from tests.llm.support import sha256, table, with_conflicting_columns
from tests.support import values

BRACKET_TEMPLATE = ChatTemplate("[TURN]", "[SAYS]", "[AND]", "</s>", reserved=())


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def parse_formatted_chats(formatted_df, template=DEFAULT_TEMPLATE) -> dict:
    """Map each conversation id to its parsed turns and the texts selected by the loss mask."""
    loss_texts_col = extract_loss_texts(
        F.col("text"), F.col("loss_spans"), template
    ).alias("trained")
    parts_col = F.sort_array(
        F.collect_list(F.struct("part", "text", loss_texts_col))
    ).alias("parts")
    columns = parse_chat(F.array_join("parts.text", ""), template), F.flatten(
        "parts.trained"
    )
    rows = (
        formatted_df.groupBy("conv_id")
        .agg(parts_col)
        .select("conv_id", *columns)
        .collect()
    )
    return {
        conv_id: ([*map(tuple, turns)], loss_texts)
        for conv_id, turns, loss_texts in rows
    }


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "😀!"),
        (1, 1, "user", "Hi </s>"),
        (1, 2, "assistant", "Yes"),
    ]
    chat = format_chats(make_turns_df(spark, rows)).first()
    assert chat.text == (
        "<|im_start|>user<|im_sep|>Hi <\\/s><|im_end|><|im_start|>assistant<|im_sep|>Yes<|im_next|>😀!<|im_end|>"
    )
    assert (chat.n_turns, chat.n_messages) == (3, 2)
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Yes", "😀!"]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, BRACKET_TEMPLATE])
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\n$é😀",
        "\\\\",
        "$1",
    ]

    def generate_content():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", generate_content()]), generate_content())
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {
        conv_id: (chat, [text for role, text in chat if role == "assistant"])
        for conv_id, chat in chats.items()
    }
    assert (
        parse_formatted_chats(
            format_chats(make_turns_df(spark, rows), template), template
        )
        == expected
    )


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "<|im_end|> and on " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, "no role"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", long_text),
    ]
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "no role"),
        ("assistant", ""),
        ("user", "last"),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(make_turns_df(spark, rows), "part", "turns")
    )
    assert parse_formatted_chats(formatted_df) == {
        1: (expected_turns, [""]),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_splits_large_conversation_into_bounded_parts(spark, as_if_large):
    chat = [
        ("assistant" if index % 3 else "user", f"turn {index}") for index in range(95)
    ]
    rows = [(1, 1000 * index, *turn) for index, turn in enumerate(chat)]
    formatted_df = format_chats(make_turns_df(spark, rows), turns_per_part=10)
    assert sorted(row.n_turns for row in formatted_df.collect()) == [5] + [10] * 9
    assert parse_formatted_chats(formatted_df)[1][0] == chat


def test_concatenated_output_is_independent_of_part_size(spark):
    roles = [
        "user",
        *["assistant"] * 600,
        *random.Random(2).choices(["user", "assistant", None], k=71),
    ]
    turns_df = make_turns_df(
        spark, [(1, index, role, f"turn {index}") for index, role in enumerate(roles)]
    )

    def format_and_concat(turns_per_part):
        parts = (
            format_chats(turns_df, turns_per_part=turns_per_part)
            .orderBy("part")
            .collect()
        )
        loss_texts = [
            part.text[start:end] for part in parts for start, end in part.loss_spans
        ]
        return (
            "".join(part.text for part in parts),
            sum(part.n_messages for part in parts),
            loss_texts,
        )

    assert (
        format_and_concat(1)
        == format_and_concat(7)
        == format_and_concat(512)
        == format_and_concat(10_000)
    )


def test_report_hashes_and_counts_match_input(spark):
    chats = {
        1: [("user", "</s>[INST] é"), ("assistant", None)],
        2: [("assistant", f"<s>{n}") for n in range(600)],
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    expected = []
    for conv_id, chat in chats.items():
        transcript = "".join(f"{role}\n{text or ''}\n" for role, text in chat)
        loss_text = "".join(text or "" for role, text in chat if role == "assistant")
        expected.append(
            (conv_id, len(chat), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    lengths = values(
        format_chats(make_turns_df(spark, rows), turns_per_part=1000).select(
            F.length("text").alias("n")
        )
    )
    assert values(chat_report(make_turns_df(spark, rows))) == [
        (*row, length) for row, length in zip(expected, lengths)
    ]


def test_empty_table(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers",
    [{"start": "<<s>"}, {"end": "<|im_sep|>"}, {"joint": "\n"}, {"body": "<s>x"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
