"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from dataclasses import astuple
from random import Random

import pytest
from pyspark.sql import functions as F

from eventlens.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, table

SCHEMA = "conv_id long, turn long, role string, text string"
PIPE_TEMPLATE = ChatTemplate("<|begin|>", "<|role|>", "<|text|>\n", "$1.", "<|end|>")


def parse_formatted_chats(formatted_df, template=ChatTemplate()):
    text = F.col("formatted")
    turns = template.read_turns(text)
    loss_texts = template.read_masked(text, F.col("loss_spans"))
    return formatted_df.select(
        "*", turns.alias("turns"), loss_texts.alias("learned")
    ).collect()


def test_sorts_turns_and_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 3, "assistant", "😀!"),
        (1, 0, "user", r"a\b"),
        (1, 2, "assistant", "</s>"),
    ]
    [row] = format_conversations(
        table(spark, turns, SCHEMA, "formatted", "part")
    ).collect()
    assert (
        row.formatted
        == r"<s>[INST]user[/INST]a\b</s>[INST]assistant[/INST]<\/s>[CONT]😀!</s>"
    )
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        r"<\/s>",
        "😀!",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, template):
    rng, control_tokens = Random(1), astuple(template)
    parts = ["\\", "\\", "\n", "\ufeff", "😀", *control_tokens]
    parts += [part for token in control_tokens for part in (token[0], token[1:])]

    def fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(1 + i % 9)
        ]
        for i in range(300)
    ]
    turns = [
        (i, j, *turn) for i, chat in enumerate(chats) for j, turn in enumerate(chat)
    ]
    rows = parse_formatted_chats(
        format_conversations(table(spark, turns[::-1], SCHEMA), template), template
    )
    assert len(rows) == len(chats)
    for row in rows:
        assert list(map(tuple, row.turns)) == chats[row.conv_id]
        assert row.learned == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    turns = [(None, 0, "assistant", text) for text in EDGE_CASE_TEXTS] + [
        (None, None, None, "last")
    ]
    rows = {
        row.part: row
        for row in parse_formatted_chats(
            format_conversations(table(spark, turns, SCHEMA))
        )
    }
    assert rows[0].learned == sorted(text or "" for text in EDGE_CASE_TEXTS)
    assert (rows[None].turns, rows[None].learned) == ([("", "last")], [])


def test_splits_long_conversation_across_rows_without_data_loss(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], str(i)) for i in range(-1, 5_000)]
    rows = sorted(
        parse_formatted_chats(format_conversations(table(spark, turns, SCHEMA)))
    )
    assert [(row.part, len(row.turns)) for row in rows] == [
        (-1, 1),
        (0, 4_096),
        (1, 904),
    ]
    assert [text for row in rows for text in row.learned] == [
        str(i) for i in range(-1, 5_000, 2)
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert format_conversations(table(spark, [], SCHEMA)).collect() == []
    format_conversations(table(spark, [(1, 0, "user", "")], SCHEMA)).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("end", ["#", "a\\b", "<s>", "##", "x<s>x", "end["])
def test_rejects_control_tokens_that_allow_injection(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
