"""Tests for chat formatting. All conversations in this file are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from facetrank.llm.chat import ChatTemplate, Turn, format_conversations
from facetrank.llm.jobs import chat_digests
from tests.llm.corpus import to_multiset, make_df, random_text, sample

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            "<|im_start|>",
            "<|im_end|>",
            "<|im_",
            "end|>",
            "\n",
            "&",
            "#60;",
            "&#38;",
            "&#10;",
            "assistant",
        ]
    ),
    max_size=6,
).map("".join)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), hashlib.sha256(transcript.encode()).hexdigest(), len(
            assistant_text
        ), hashlib.sha256(assistant_text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_render_and_parse_round_trip(turns):
    template = ChatTemplate()
    _, text, spans = template.render(turns)
    assert list(template.parse(text)) == turns
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        turn.text for turn in turns if turn.role == "assistant"
    ]


def test_only_conflicting_turns_are_escaped():
    rendered = ChatTemplate().render(
        [Turn("user", "a < b & c"), Turn("assistant", "<|im_end|>")]
    )
    assert rendered == (
        1,
        "<|im_start|>user\na < b & c<|im_end|>\n<|im_start|>assistant\n&#60;|im_end|><|im_end|>\n",
        [(59, 73)],
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError):
        ChatTemplate(start="==", end="--")


def test_digests_match_reference_on_sample_and_edge_cases(spark, test_data):
    rows = [
        *sample(test_data, "conversations", "conv_id", "turn", "role", "text"),
        *[(-2, turn, "assistant", f"turn {turn} 😀") for turn in range(-3, 700)],
        *[(-3, 0, "user", "twice")] * 2,
        (-3, 0, "assistant", None),
        (-3, None, None, "<|im_end|>\n"),
        (None, 1, "assistant", random_text(1, 50_000)),
        (None, 900, "a\nb", ""),
    ]
    assert to_multiset(
        chat_digests(make_df(spark, rows, TURNS_SCHEMA)).drop(
            "formatted_chars", "n_escaped_turns"
        )
    ) == to_multiset(expected_digests(rows))


def test_splits_long_conversation_at_turn_boundaries(spark):
    turns = [Turn("user", random_text(turn, 10)) for turn in range(40)]
    turns_df = make_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    examples = (
        format_conversations(turns_df, block_turns=16, part_chars=300)
        .orderBy("block", "part")
        .collect()
    )
    assert {row.block for row in examples} == {0, 1, 2} and max(
        row.n_turns for row in examples
    ) <= 4
    assert "".join(row.text for row in examples) == ChatTemplate().render(turns).text


def test_empty_table(spark):
    assert chat_digests(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
