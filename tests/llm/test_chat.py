"""Tests for chat formatting round trips and the state machine, checked against a Python loop. All turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    in_order,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.chat import (
    INSTRUCT,
    TurnFormat,
    chat_segments,
    render_chat_blocks,
    render_chats,
)
from tillwatch.llm.queries import chat_digests

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(turns: list[tuple]) -> list[tuple]:
    digests = []
    sorted_turns = in_order(
        (conv, turn is not None, turn, role or "", text or "")
        for conv, turn, role, text in turns
    )
    for conv_id, rows in groupby(sorted_turns, lambda row: row[0]):
        messages, state = [row[-2:] for row in rows], "start"
        for role, _ in messages:
            state = INSTRUCT.transitions.get(state, {}).get(role)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        status_flags = state is not None, state == "answered"
        digests.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                *status_flags,
            )
        )
    return digests


def test_sample_digests_match_reference_without_udfs(spark, medium_shop):
    digests_df = chat_digests(
        spark.read.parquet(f"{medium_shop}/conversations.parquet")
    ).drop("formatted_chars")
    assert collect_sorted(digests_df) == expected_digests(
        stored(medium_shop, "conversations", "conv_id", "turn", "role", "text")
    )
    assert not re.search(
        "Python|Arrow", digests_df._jdf.queryExecution().executedPlan().toString()
    )


def test_renders_segments_and_loss_spans(spark):
    turns = [
        (1, 5, "assistant", "é </s>"),
        (1, 0, "system", "Be brief"),
        (1, 2, "user", "a\\b"),
    ]
    segments_df = chat_segments(table(spark, turns, TURN_SCHEMA))
    texts = [
        "<s><<SYS>>\n",
        "Be brief",
        "\n<</SYS>>\n",
        "[INST] ",
        "a\\\\b",
        " [/INST]",
    ]
    texts += ["[REPLY] ", "é <\\/s>", "</s>"]
    assert collect_sorted(segments_df.select("position", "text", "loss")) == [
        (n, text, n == 7) for n, text in enumerate(texts)
    ]
    start = len("".join(texts[:7]))
    assert collect_sorted(render_chats(table(spark, turns, TURN_SCHEMA))) == [
        (1, "".join(texts), [(start, start + 7)], True, True)
    ]


def test_injected_control_tokens_and_edge_cases_round_trip(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT.controls, *"\\\\<[ \n$é\U0001f600", "/s>", "INST]", "$1"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", "tool", "USER", "", None]
    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -300, *range(6)]),
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(600)
    ]
    turns += [
        *turns[:20],
        (70, 0, "user", None),
        (70, 2**63 - 1, "assistant", "</s>é" * 100_000),
    ]
    turns_df = with_conflicting_columns(table(spark, turns, TURN_SCHEMA))
    assert collect_sorted(
        chat_digests(turns_df).drop("formatted_chars")
    ) == expected_digests(turns)
    content_rows = chat_segments(turns_df).filter(F.col("position") % 3 == 1).collect()
    assert not any(
        control in row.text for row in content_rows for control in INSTRUCT.controls
    )


def test_state_propagates_across_blocks(spark):
    turns = [
        (1, n, "assistant" if n % 2 or n == 700 else "user", str(n))
        for n in range(1000)
    ]
    content_df = chat_segments(table(spark, turns, TURN_SCHEMA), block_turns=7).filter(
        F.col("position") % 3 == 1
    )
    expected = [
        (3 * n + 1, str(n), n < 700, n < 700 and n % 2 == 1) for n in range(1000)
    ]
    assert (
        collect_sorted(content_df.select("position", "text", "in_order", "complete"))
        == expected
    )


def test_concatenated_blocks_match_full_conversation(spark):
    turns = [
        (1, n, "assistant" if n % 2 else "user", f"é{n}") for n in range(-20, 580)
    ] + [(1, None, "system", None)]
    turns_df = with_conflicting_columns(table(spark, turns, TURN_SCHEMA))
    blocks = render_chat_blocks(turns_df, block_turns=10).orderBy("block").collect()
    loss_texts = [
        block.formatted[span.start : span.end]
        for block in blocks
        for span in block.loss_spans
    ]
    assert (
        "".join(block.formatted for block in blocks)
        == render_chats(turns_df).first().formatted
    )
    assert loss_texts == [text for _, _, role, text in turns if role == "assistant"]
    assert [(block.in_order, block.complete) for block in blocks] == [(True, False)] + [
        (True, True)
    ] * 60


def test_custom_template_defines_turn_order_and_loss_mask(spark):
    template = replace(
        INSTRUCT,
        turns={"assistant": TurnFormat("[REPLY]", "</s>", loss=True, suffix_loss=True)},
        transitions={
            "none": {"assistant": "one"},
            "one": {"assistant": "two"},
            "two": {},
        },
    )
    segments_df = chat_segments(
        table(spark, [(1, n, "assistant", "x") for n in range(3)], TURN_SCHEMA),
        template,
    )
    assert collect_sorted(segments_df.select("position", "loss", "in_order")) == [
        (n, n % 3 > 0, n < 6) for n in range(9)
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"controls": (*INSTRUCT.controls, "s><")},
        {"controls": (*INSTRUCT.controls, "#")},
        {"other_separator": ": "},
        {"other": TurnFormat("[INST] x", "</s>")},
        {"transitions": {"start": {"user": "nowhere"}}},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(chat_digests(table(spark, [], TURN_SCHEMA))) == []
    assert collect_sorted(render_chat_blocks(table(spark, [], TURN_SCHEMA))) == []
