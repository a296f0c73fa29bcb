"""Tests for chat formatting, using synthetic conversations."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmill.llm.chat import format_conversations
from cardmill.llm.chat_audit import audit_conversations
from cardmill.llm.chat_template import Message, escape, parse_marked, render_marked
from cardmill.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["#", "### ", "\\", "</turn>", "<", "/turn>", "\n", ": ", "user", "😀"]
    )
).map("".join)
DIALOGUE = [
    ("system", "Be brief."),
    ("user", " Hi "),
    ("assistant", "[hm] Hello"),
    ("user", "2+2?"),
    ("assistant", "[so] 4"),
]


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def format_sample_dialogue(spark, template):
    rows = [(1, turn, *message) for turn, message in enumerate(DIALOGUE)]
    return format_conversations(make_turns_df(spark, rows), template).first()


def spoken(part):
    return [
        turn.text_start and part.text[turn.text_start : turn.text_end]
        for turn in part.turns
    ]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(st.builds(Message, ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY))
)
def test_render_and_parse_round_trip(messages):
    assert parse_marked(render_marked(messages)) == messages


@given(ADVERSARIAL_TEXT_STRATEGY)
def test_escaped_text_contains_no_control_strings(text):
    assert "###" not in escape(text) and "</turn>" not in escape(text)


def test_finds_turn_spans_with_custom_template(spark):
    part = format_sample_dialogue(
        spark,
        lambda messages: "<s>"
        + "".join(f"<{role}>{text.strip()}</s>" for role, text in messages),
    )
    assert not part.rewrites_history
    assert [part.text[turn.start : turn.end] for turn in part.turns[:2]] == [
        "<s><system>Be brief.</s>",
        "<user>Hi</s>",
    ]
    assert spoken(part) == [text.strip() for _, text in DIALOGUE]
    assert [turn.in_loss for turn in part.turns] == [False, False, True, False, True]


def test_detects_history_rewriting_template_and_masks_final_output(spark):
    def render_without_prior_reasoning(messages):
        stripped_messages = [
            *((role, text.rpartition("] ")[2]) for role, text in messages[:-1]),
            messages[-1],
        ]
        return "".join(
            f"{role}: {text}\n" for role, text in stripped_messages if role != "system"
        )

    part = format_sample_dialogue(spark, render_without_prior_reasoning)
    assert part.rewrites_history and {turn.start for turn in part.turns} == {None}
    assert spoken(part) == [None, " Hi ", "Hello", "2+2?", "[so] 4"]


def test_finds_text_deferred_to_next_turn(spark):
    def render_with_inlined_system_prompt(messages):
        return "".join(
            f"[{messages[0].text * (index == 0)}|{text}]"
            for index, (_, text) in enumerate(messages[1:])
        )

    part = format_sample_dialogue(spark, render_with_inlined_system_prompt)
    assert not part.rewrites_history and spoken(part) == [text for _, text in DIALOGUE]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_long_conversation_parts_concatenate_to_full_rendering(request, session):
    spark = request.getfixturevalue(session)
    messages = [
        Message(("user", "assistant")[turn % 2], f"{turn} ###") for turn in range(41)
    ]
    messages += [Message("user", "")] * 9
    rows = [
        (None, min(7 * turn, 300), *message) for turn, message in enumerate(messages)
    ] + [(2, 0, "user", "short")]
    formatted_df = format_conversations(
        make_turns_df(spark, rows),
        lambda history: "<s>" + render_marked(history),
        part_turns=6,
    )
    parts = formatted_df.filter("conv_id IS NULL").orderBy("part").collect()
    assert [part.n_parts for part in parts] == [9] * 9
    assert "".join(part.text for part in parts) == "<s>" + render_marked(messages)
    assert sum(map(spoken, parts), []) == [escape(message.text) for message in messages]
    unsplit_audit_df, split_audit_df = (
        audit_conversations(
            format_conversations(make_turns_df(spark, rows), part_turns=size)
        )
        for size in (512, 6)
    )
    assert set(split_audit_df.collect()) == set(unsplit_audit_df.collect())


def test_edge_case_rows_round_trip_in_turn_order(spark):
    long_text, adversarial_text = "é😀\n" * 300_000, r"\### Assistant: </turn> ok"
    ordered_turns = [
        (0, None, "b"),
        (0, "user", None),
        *[(1, "assistant", adversarial_text)] * 2,
        (None, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, [(5, *row) for row in reversed(ordered_turns)]),
        "part",
        "rows",
        "turns",
    )
    (audit,) = audit_conversations(format_conversations(turns_df)).collect()
    loss_text = adversarial_text + adversarial_text + long_text
    assert (audit.conv_id, audit.n_turns, audit.loss_chars, audit.loss_sha256) == (
        5,
        5,
        len(loss_text),
        sha256_hex(loss_text),
    )
    assert audit.turns_sha256 == sha256_hex(
        "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns)
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(format_conversations(make_turns_df(spark, []))).isEmpty()
