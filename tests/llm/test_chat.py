"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import astuple

import pytest

from riskframe.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_trained_texts,
    parse_turns,
)
from tests.llm.corpus import create_partitioned_df, with_colliding_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
HEADER_TEMPLATE = ChatTemplate(
    "<|begin|>", "<|role|>", "<|text|>\n", "<|more|>", "<|end|>\n"
)


def collect_chats(spark, rows, template=ChatTemplate(), **options):
    chats_df = format_chats(
        with_colliding_columns(
            create_partitioned_df(spark, rows, TURNS_SCHEMA), "part", "turns", "origin"
        ),
        template,
        **options,
    )
    chats_df = chats_df.withColumn("turns", parse_turns(chats_df.formatted, template))
    chats_df = chats_df.withColumn(
        "trained",
        extract_trained_texts(chats_df.formatted, chats_df.loss_spans, template),
    )
    return chats_df.orderBy("conv_id", "part").collect()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "😀"),
        (1, 0, "user", "</s>hi"),
        (1, 3, "assistant", "ok"),
        (1, 1, "user", None),
    ]
    (chat,) = collect_chats(spark, rows)
    assert (
        chat.formatted
        == "<s>[INST]user[/INST]&#60;/s>hi<sep></s>[INST]assistant[/INST]😀<sep>ok</s>"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["😀", "ok"]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_round_trips_adversarial_text(spark, template):
    rng = random.Random(0)
    fragments = [
        *astuple(template),
        *(token[1:] for token in astuple(template)),
        *"&#<[\n\\é😀",
        "&#60;",
        "&#38;",
    ]
    roles = ["user", "assistant", "assistant", "", template.end]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 8))
    ]
    chats = collect_chats(spark, rows, template)
    assert len(chats) == 150
    for chat in chats:
        expected_turns = [row[2:] for row in rows if row[0] == chat.conv_id]
        assert chat.turns == expected_turns and chat.trained == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_splits_long_conversations_and_preserves_edge_case_rows(spark):
    long_conversation = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(250)
    ]
    edge_case_rows = [
        (None, 0, None, "z" * 500_000),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, None, "user", "last"),
    ]
    chats = collect_chats(spark, long_conversation + edge_case_rows, part_turns=100)
    assert [
        (chat.conv_id, chat.part, chat.n_parts, len(chat.turns)) for chat in chats
    ] == [
        (None, 0, 1, 4),
        (1, 0, 3, 100),
        (1, 1, 3, 100),
        (1, 2, 3, 50),
    ]
    assert [turn for chat in chats for turn in chat.turns] == [
        (role or "", text) for _, _, role, text in edge_case_rows + long_conversation
    ]
    assert collect_chats(spark, []) == []


def test_limits_part_size_regardless_of_turn_numbers(spark):
    tied_turns = [(None, 7, "user", f"{index:03}") for index in range(130)]
    duplicate_turns = [(None, 8, "assistant", "again")] * 130
    unnumbered_turns = [(None, None, "user", "last")] * 130
    sparse_turns = [(1, 10**12 * index, "user", str(index)) for index in range(-50, 50)]
    rows = tied_turns + duplicate_turns + unnumbered_turns + sparse_turns
    chats = collect_chats(
        spark, random.Random(0).sample(rows, len(rows)), part_turns=100
    )
    assert [(chat.conv_id, len(chat.turns)) for chat in chats] == [
        *[(None, 100)] * 3,
        (None, 90),
        (1, 100),
    ]
    assert [turn for chat in chats for turn in chat.turns] == [row[2:] for row in rows]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    format_chats(spark.read.parquet(f"{small_dir}/conversations.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "change", [{"end": ""}, {"end": "<s>x"}, {"joint": "<<"}, {"joint": "&"}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
