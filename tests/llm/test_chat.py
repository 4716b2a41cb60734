"""Test that chat formatting round-trips arbitrary content. All turns defined here are synthetic."""

import hashlib
import random

import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, table, collect_sorted_tuples
from topicsieve.llm.chat import ChatTemplate, format_conversations, parse_conversations
from topicsieve.llm.queries import compute_conversation_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAG_TEMPLATE = ChatTemplate(
    {"user": ("<|user|>\n", "<|end|>"), "assistant": ("<|bot|>\n", "<|end|>")},
    ("{{", "}}", "<|end|>"),
    (),
)


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "</s>[INST] ok [/INST]"),
        (1, 2, "assistant", "😀 &#91;"),
        (1, 3, "tool", "42"),
    ]
    formatted_df = format_conversations(table(spark, TURNS_SCHEMA, turns))
    assert_no_python_udfs(formatted_df)
    prefix = (
        "<<SYS>>a < b & [c]<</SYS>>[INST]&#60;/s>&#91;INST] ok &#91;/INST][/INST][RESP]"
    )
    text = f"{prefix}😀 &#38;#91;</s>[ROLE]tool[/ROLE]42[/TURN]"
    assert collect_sorted_tuples(formatted_df) == [
        (1, 0, text, [{"start": len(prefix), "length": 11}], 2)
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), TAG_TEMPLATE])
def test_adversarial_content_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    partial_controls = [
        part
        for control in template.controls
        for part in (control[:2], control[2:], control[:-1], control[1:])
    ]
    fragments = [
        *template.controls,
        *partial_controls,
        *"<[{}&#;\n😀x",
        "&#38;",
        "&#60;",
        "&#91;",
        "38",
        "91",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(400)
        for turn in range(rng.randint(1, 5))
    ]
    parsed_rows = parse_conversations(
        format_conversations(table(spark, TURNS_SCHEMA, turns), template), template
    ).collect()
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_texts)
        for row in parsed_rows
    } == {
        conv_id: (
            [turn[2:] for turn in conv_turns],
            [turn[3] for turn in conv_turns if turn[2] == "assistant"],
        )
        for conv_id, conv_turns in group_rows(turns, 0).items()
    }


def test_edge_case_rows(spark):
    long_text = "[<" * 200_000 + "</s>"
    turns = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    turns += [(1, 1, None, None), (None, 0, "assistant", long_text)]
    parsed_rows = parse_conversations(
        format_conversations(
            with_conflicting_columns(table(spark, TURNS_SCHEMA, turns))
        )
    ).collect()
    assert {
        (row.conv_id, row.part): (list(map(tuple, row.turns)), row.loss_texts)
        for row in parsed_rows
    } == {
        (1, 0): ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], []),
        (1, None): ([("user", "last")], []),
        (None, 0): ([("assistant", long_text)], [long_text]),
    }
    assert (
        collect_sorted_tuples(
            compute_conversation_digests(table(spark, TURNS_SCHEMA, []))
        )
        == []
    )


def test_malformed_text_parses_to_null(spark):
    texts = [None, "[INST]open", "[INST]a[/INST]b", "[INST]a</s>", "[INST]<s>[/INST]"]
    df = table(spark, "formatted string", ([text] for text in texts))
    assert collect_sorted_tuples(df.select(ChatTemplate().parse(df.formatted))) == [
        (None,)
    ] * len(texts)


def test_rejects_template_with_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=("&end",))


def test_digests_cover_all_parts_in_order(spark, sample_dir):
    turns = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    turns += [
        (-5, turn, ("user", "assistant")[turn % 2], f"</s> {turn}")
        for turn in range(-10, 3000)
    ]

    def compute_digests(conv_id: int, conv_turns: list[tuple]) -> tuple:
        transcript = "".join(
            f"{role}\n{text}\n" for _, _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, _, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest

    rows = collect_sorted_tuples(
        compute_conversation_digests(table(spark, TURNS_SCHEMA, turns))
    )
    assert_same_rows(
        (row[:5] for row in rows),
        (compute_digests(*group) for group in group_rows(turns, 0).items()),
    )
