"""Tests for rendering with black-box chat templates. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import chat
from ebbtide.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import rows, count_shuffles, table

DIALOGUE = [
    {"role": "system", "content": "be brief"},
    {"role": "user", "content": " user: hi "},
    {"role": "assistant", "content": "<think>greet</think>hello"},
    {"role": "user", "content": "bye"},
    {"role": "assistant", "content": "<think>part</think>bye"},
]


def conversations(spark, turns):
    return table(spark, turns, TABLE_SCHEMAS["conversations"])


def extract_spans(rendered, start_key, end_key):
    return [
        rendered["text"][turn[start_key] : turn[end_key]] for turn in rendered["turns"]
    ]


def test_finds_spans_when_template_trims_content_and_omits_turns():
    def render_plain(messages):
        non_system_turns = (turn for turn in messages if turn["role"] != "system")
        return "".join(
            f"{turn['role']}: {turn['content'].strip()}\n" for turn in non_system_turns
        )

    rendered = chat.render_with_spans(render_plain, DIALOGUE[:2] + DIALOGUE[3:4])
    assert not rendered["rewrites_history"]
    assert extract_spans(rendered, "start", "end") == [
        "",
        "user: user: hi\n",
        "user: bye\n",
    ]
    assert extract_spans(rendered, "text_start", "text_end") == ["", "user: hi", "bye"]


def test_detects_history_rewrite_and_finds_spans_when_template_strips_reasoning():
    def render_without_prior_reasoning(messages):
        history = [
            {**turn, "content": re.sub("<think>.*</think>", "", turn["content"])}
            for turn in messages[:-1]
        ]
        return chat.tagged_turns([*history, messages[-1]])

    assert not chat.render_with_spans(render_without_prior_reasoning, DIALOGUE[:3])[
        "rewrites_history"
    ]
    rendered = chat.render_with_spans(render_without_prior_reasoning, DIALOGUE)
    assert rendered["rewrites_history"]
    assert (
        "".join(extract_spans(rendered, "start", "end"))
        == rendered["text"]
        == render_without_prior_reasoning(DIALOGUE)
    )
    texts = extract_spans(rendered, "text_start", "text_end")
    assert texts == ["be brief", " user: hi ", "hello", "bye", "<think>part</think>bye"]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(2)
    fragments = [*chat.CONTROL_STRINGS, *"\\<|>[/s\n\ue000$", "\N{GRINNING FACE}"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *adversarial_texts]
    roles = [
        rng.choice(["user", "assistant", None, rng.choice(adversarial_texts)])
        for _ in texts
    ]
    turns = [(i // 5, i, roles[i], text) for i, text in enumerate(texts)]
    formatted_df = chat.format_conversations(
        with_clashing_columns(conversations(spark, turns))
    )
    parsed_turns = chat.parse_tagged_turns("text")
    parsed_df = formatted_df.select(
        "conv_id", "text", parsed_turns, chat.extract_loss_text()
    )
    actual = parsed_df.collect()
    assert (
        len(actual) == len({turn[0] for turn in turns})
        and count_shuffles(parsed_df) == 1
    )
    for conv_id, text, parsed, loss_text in actual:
        expected = [
            (role or "", content or "")
            for turn_conv_id, _, role, content in turns
            if turn_conv_id == conv_id
        ]
        assert parsed == expected
        assert loss_text == "".join(
            content for role, content in expected if role == "assistant"
        )
        assert text.count("</s>") == len(expected) and "[INST]" not in text


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates(spark):
    turns = [
        (-1, "user", "z"),
        (1, "assistant", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    turns += [(1, "user", "b"), (None, "assistant", "last")]
    formatted_df = chat.format_conversations(
        conversations(spark, [(None, *turn) for turn in turns[::-1]])
    )
    parsed_df = formatted_df.orderBy("part").select(
        F.inline(chat.parse_tagged_turns("text"))
    )
    assert parsed_df.collect() == [turn[1:] for turn in turns]


@pytest.mark.parametrize("turn", ["id", "0"])
def test_long_conversation_is_split_by_max_turns(spark, turn):
    turns_df = spark.range(5000).selectExpr(
        "1 conv_id", f"{turn} turn", "'user' role", "'hi' text"
    )
    formatted_df = chat.format_conversations(turns_df, max_turns=50)
    assert rows(formatted_df, F.size("turns")) == [(50,)] * 100


def test_short_conversation_is_one_part_regardless_of_turn_numbers(spark):
    turn_numbers = [-3, 0, 600, 10**12, None]
    turns = [
        (1, turn, *message.values())
        for turn, message in zip(turn_numbers, DIALOGUE, strict=True)
    ]
    formatted_df = chat.format_conversations(conversations(spark, turns))
    assert rows(formatted_df, "text") == [(chat.tagged_turns(DIALOGUE),)]


@pytest.mark.parametrize("kind", ["default", "numbered", "forgetful", "newest_first"])
def test_concatenated_parts_match_full_rendering(spark, kind):
    def render_numbered(messages):
        return "".join(f"{i}. {turn['content']}\n" for i, turn in enumerate(messages))

    def render_truncated(messages):
        return chat.tagged_turns(messages[-8:])

    def render_reversed(messages):
        return chat.tagged_turns(messages[::-1])

    templates = {
        "numbered": render_numbered,
        "forgetful": render_truncated,
        "newest_first": render_reversed,
    }
    template = templates.get(kind, chat.tagged_turns)
    messages = DIALOGUE * 2
    turns_df = conversations(
        spark, [(1, i, *message.values()) for i, message in enumerate(messages)]
    )
    parts = (
        chat.format_conversations(turns_df, template, max_turns=2)
        .orderBy("part")
        .collect()
    )
    assert "".join(part.text for part in parts) == template(messages)
    assert len(parts) == (1 if kind == "newest_first" else 5)
    assert {part.rewrites_history for part in parts} == {
        kind in ("forgetful", "newest_first")
    }
    full_rendering = chat.render_with_spans(template, messages)
    for span_keys in (("start", "end"), ("text_start", "text_end")):
        assert [
            text for part in parts for text in extract_spans(part, *span_keys)
        ] == extract_spans(full_rendering, *span_keys)


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(conversations(spark, [])).isEmpty()
