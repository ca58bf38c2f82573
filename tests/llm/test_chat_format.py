"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.chat_format import (
    TURN_BYTES,
    ChatTemplate,
    format_conversations,
    loss_mask,
    audit_formatted_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted, df_from_tuples

TEMPLATE = ChatTemplate()

adversarial_texts = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<[\\|/s>\n ", "/s>", "im_end|>"]), max_size=8
).map("".join)


def conversations(spark, rows):
    return with_conflicting_columns(
        df_from_tuples(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(3)
    )


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(TEMPLATE.render(turns)[0]),
    )


@given(st.lists(st.tuples(adversarial_texts, adversarial_texts), max_size=3))
@settings(deadline=None, database=None, max_examples=300)
def test_render_round_trips_and_escapes_control_strings(turns):
    formatted, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(formatted) == turns
    assert [formatted.count(control) for control in TEMPLATE.controls] == [
        len(turns)
    ] * 3 + [0] * 5


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<s>", "s>>"))


def test_loss_mask_includes_tokens_overlapping_a_span():
    token_offsets = [(0, 3), (3, 4), (3, 4), (4, 8), (8, 9), (9, 12)]
    assert loss_mask(token_offsets, [(3, 5), (8, 8), (10, 12)]).tolist() == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_token_ids_and_loss_mask_match_known_values(spark, bpe_path, library_ids):
    turns_df = conversations(
        spark, [(1, 1, "assistant", "Hi </s>"), (1, 0, "user", "Hello")]
    )
    start_id = 50257
    separator_id = 50258
    end_id = 50259
    prompt_ids = [
        start_id,
        *library_ids("user"),
        separator_id,
        *library_ids("Hello"),
        end_id,
    ]
    prompt_ids += [start_id, *library_ids("assistant"), separator_id]
    response_ids = [*library_ids("Hi <\\/s>"), end_id]
    formatted_df = format_conversations(
        turns_df, bpe_path, ChatTemplate(learn_turn_end=True)
    )
    mask = [False] * len(prompt_ids) + [True] * len(response_ids)
    assert collect_sorted(formatted_df, "part", "ids", "loss_mask") == [
        (None, prompt_ids + response_ids, mask)
    ]


def test_token_ids_and_loss_mask_match_per_turn_encoding(spark, bpe_path, library_ids):
    turns = [
        (role, text or "")
        for text in ["</s>[INST] ok [/INST]", *EDGE_CASE_TEXTS]
        for role in ("user", "assistant")
    ]
    expected = []
    for role, text in turns:
        expected += [
            (token_id, False) for token_id in (50257, *library_ids(role), 50258)
        ]
        expected += [
            *(
                (token_id, role == "assistant")
                for token_id in library_ids(TEMPLATE.escape(text))
            ),
            (50259, False),
        ]
    formatted_df = format_conversations(
        conversations(spark, [(-7, n, *turn) for n, turn in enumerate(turns)]), bpe_path
    )
    assert [
        list(zip(*row)) for row in collect_sorted(formatted_df, "ids", "loss_mask")
    ] == [expected]
    assert collect_sorted(audit_formatted_conversations(formatted_df, bpe_path)) == [
        (-7, *expected_digests(turns))
    ]


def test_edge_case_conversations_round_trip(spark, bpe_path):
    turns = [
        (role, text)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
        for role in ("user", "assistant", "assistant")
    ]
    tied_rows = [
        (2, None, "user", "last"),
        (2, 5, "assistant", "b"),
        *[(2, 5, "assistant", "a")] * 2,
        (2, 0, None, "x"),
    ]
    rows = [
        *((1, turn, *pair) for turn, pair in enumerate(turns)),
        *tied_rows,
        (None, 0, "tool", "<|im_end|>"),
    ]
    assert collect_sorted(
        audit_formatted_conversations(
            format_conversations(conversations(spark, rows), bpe_path), bpe_path
        )
    ) == [
        (None, *expected_digests([("tool", "<|im_end|>")])),
        (1, *expected_digests([(role, text or "") for role, text in turns])),
        (
            2,
            *expected_digests(
                [
                    ("", "x"),
                    ("assistant", "a"),
                    ("assistant", "a"),
                    ("assistant", "b"),
                    ("user", "last"),
                ]
            ),
        ),
    ]


def test_concatenated_parts_match_unsplit_conversation(spark, bpe_path, as_if_large):
    turns = [(("user", "assistant")[n % 2], generate_text(n, 5)) for n in range(50)]
    turns_df = conversations(
        spark, [(1, turn, *pair) for turn, pair in enumerate(turns)]
    )
    split_df = format_conversations(turns_df, bpe_path, max_turns=8)
    ((unsplit_ids,),), parts = collect_sorted(
        format_conversations(turns_df, bpe_path), "ids"
    ), collect_sorted(split_df, "part", "ids")
    assert (
        len(parts) == 7
        and [token_id for _, ids in parts for token_id in ids] == unsplit_ids
    )
    assert collect_sorted(audit_formatted_conversations(split_df, bpe_path)) == [
        (1, *expected_digests(turns))
    ]


def test_parts_are_bounded_by_turn_count_and_byte_size(spark, bpe_path, as_if_large):
    turns_by_conv = {
        None: [("assistant", "again")] * 30,
        1: [("assistant", f"tied {n:02}") for n in range(30)],
        2: [("assistant", "ha " * (TURN_BYTES - 10))] * 7
        + [("user", "ho " * 9 * TURN_BYTES)] * 2,
        3: [("user", "short")],
    }
    turns_df = conversations(
        spark,
        [
            (conv_id, 0, *turn)
            for conv_id, turns in turns_by_conv.items()
            for turn in turns
        ],
    )
    formatted_df = format_conversations(turns_df, bpe_path, max_turns=8)
    for conv_id, part, text in collect_sorted(
        formatted_df, "conv_id", "part", "formatted"
    ):
        *leading_turns, _ = TEMPLATE.parse(text)
        assert (part is None) == (conv_id == 3)
        assert (
            len(leading_turns) < 8
            and sum(len(text) for _, text in leading_turns) < 8 * TURN_BYTES
        )
    audit_df = audit_formatted_conversations(formatted_df, bpe_path)
    assert get_executed_plan(audit_df).count("partial_collect_list") == 2
    assert collect_sorted(audit_df) == [
        (conv_id, *expected_digests(turns)) for conv_id, turns in turns_by_conv.items()
    ]


def test_empty_input_returns_no_rows(spark, bpe_path):
    assert (
        audit_formatted_conversations(
            format_conversations(conversations(spark, []), bpe_path), bpe_path
        ).collect()
        == []
    )
