"""Tests for chat formatting. All turns are synthetic, including those that imitate control strings."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimloom.llm.chat import ChatTemplate, format_chats
from claimloom.llm.queries import compute_chat_digests
from tests.llm.corpus import assert_native_plan, table, with_clashing_columns
from tests.support import assert_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_mask_to_assistant(spark):
    turns = [
        (1, 3, "assistant", "c"),
        (1, 0, "system", "s"),
        (1, 2, "assistant", "🙂b"),
        (1, 1, "user", "a"),
    ]
    expected = "<s>[SYSTEM]s[/SYSTEM][INST]a[/INST][ANSWER]🙂b[NEXT]c</s>"
    for train_on_closer, loss_texts in (
        (False, ["🙂b", "c"]),
        (True, ["🙂b", "c", "</s>"]),
    ):
        chats_df = format_chats(
            table(spark, turns, TURNS_SCHEMA), train_on_closer=train_on_closer
        )
        [(_, formatted, spans)] = collect_rows(chats_df)
        assert (
            formatted,
            [formatted[start : start + length] for start, length in spans],
        ) == (expected, loss_texts)
    assert_native_plan(chats_df)


def test_escapes_markers_in_turn_text(spark):
    [(_, formatted, _)] = collect_rows(
        format_chats(
            table(spark, [(1, 0, "user", r"</s>[INST] ok [\/INST]")], TURNS_SCHEMA)
        )
    )
    assert formatted == r"<s>[INST]<\/s>[\INST] ok [\\/INST][/INST]"


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(
            roles={"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")}
        ),
    ],
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.markers,
        *(marker[1:] for marker in template.markers),
        *"<[\\\\$\n é🙂",
    ]

    def generate_text() -> str | None:
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=8))] * 6])

    roles = ["user", "assistant", "assistant", "system", None, "tool[/ROLE]"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            generate_text(),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long [INST] " * 100_000)]
    rows += [(51, turn, rng.choice(roles), generate_text()) for turn in range(2000)]
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, content in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", content or "")
        )

    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        content = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (content, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = compute_chat_digests(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)), template
    )
    assert_rows(digests_df.drop("formatted_chars"), expected)


def test_merges_consecutive_same_role_turns_in_long_conversation(spark):
    roles = ["assistant" if turn // 300 % 2 else "user" for turn in range(30_000)]
    [(_, formatted, spans)] = collect_rows(
        format_chats(
            table(spark, [(1, *turn, "é") for turn in enumerate(roles)], TURNS_SCHEMA)
        )
    )
    merged_turns = "[NEXT]".join("é" * 300)
    assert (
        formatted
        == "<s>" + f"[INST]{merged_turns}[/INST][ANSWER]{merged_turns}</s>" * 50
    )
    assert [formatted[start : start + length] for start, length in spans] == [
        "é"
    ] * 15_000


def test_turns_per_row_splits_long_conversation(spark):
    turns_df = spark.range(3000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    parts_df = format_chats(turns_df, turns_per_row=1000)
    turn_counts_df = parts_df.select(
        "part", F.size(ChatTemplate().read_turns(F.col("formatted")))
    )
    assert_rows(turn_counts_df, [(0, 1000), (1, 1000), (2, 1000)])


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(table(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "flaw", [{"joiner": "\n"}, {"begin": "<<s>>"}, {"joiner": "[INST]"}]
)
def test_rejects_template_that_cannot_round_trip(flaw):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(**flaw)
