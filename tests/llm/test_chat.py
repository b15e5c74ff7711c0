"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from seatmeter.llm import chat
from seatmeter.llm.chat import CHATML
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import to_multiset, with_conflicting_columns

BRACKET_TEMPLATE = replace(
    CHATML,
    turn_start="[T]",
    role_end=": ",
    turn_end="[/T]",
    control_strings=("[T]", "[/T]"),
)
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "stranger",
    "-": None,
}


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("train_turn_end", [False, True])
def test_loss_applies_only_to_assistant_segments(spark, train_turn_end):
    turns_df = turns(
        spark, [(1, 1, "assistant", "a <|im_end|>"), (1, 0, "user", "a\\b <|x")]
    )
    (row,) = chat.format_conversations(
        turns_df, replace(CHATML, train_turn_end=train_turn_end)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\na\\b <|x<|im_end|>\n<|im_start|>assistant\na <\\|im_end|><|im_end|>\n"
    )
    assert [seg.text for seg in row.segments if seg.loss] == [
        "a <\\|im_end|>",
        *["<|im_end|>\n"] * train_turn_end,
    ]
    assert (row.is_whole, row.fault) == (True, None)


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_validation_reports_first_fault_regardless_of_chunk_size(spark, turns_per_part):
    cases = {
        "sua": None,
        "uataua": None,
        "a": "out_of_order",
        "uaa": "out_of_order",
        "uasua": "out_of_order",
    }
    cases |= {"uau": "unfinished", "uxa": "unknown_role", "u-": "unknown_role"}
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    rows += [
        (50, 0, "user", ""),
        (50, 0, "user", ""),
        (51, 0, "user", ""),
        (51, None, "assistant", ""),
    ]
    audit = chat.audit_conversations(
        chat.format_conversations(turns(spark, rows), turns_per_part=turns_per_part)
    )
    assert [row.fault for row in sorted(audit.collect())] == [
        *cases.values(),
        "repeated_turn",
        "unnumbered",
    ]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(9)
    fragments = [
        *template.control_strings,
        *(marker[1:] for marker in template.control_strings),
        *"<[\\\\\n $é😀+%",
        ": ",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in "rt")
        for _ in range(1000)
    ]
    turns_df = turns(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    (row,) = chat.format_conversations(turns_df, template).collect()
    assert list(template.parse(row.text)) == messages
    assert sum(map(row.text.count, template.control_strings)) == 2 * len(messages)


def test_long_conversation_is_chunked_and_hashed_in_order(spark, as_at_scale):
    rows = [
        (7, turn - 300, ROLES["ua"[turn % 2]], f"turn {turn} é") for turn in range(3000)
    ]
    formatted = chat.format_conversations(turns(spark, rows), turns_per_part=100)
    loss_text = "".join(text for *_, role, text in rows if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    assert max(len(chunk.segments) for chunk in formatted.collect()) == 300
    assert to_multiset(chat.audit_conversations(formatted)) == to_multiset(
        [
            (
                7,
                3000,
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                len(transcript) + 3000 * 22,
                None,
            )
        ]
    )


def test_duplicate_turn_numbers_are_distributed_across_chunks_in_order(
    spark, as_at_scale
):
    tied_rows = [(None, 0, "user", "the same")] * 1500 + [
        (None, 1, "assistant", f"{i:04}") for i in range(600)
    ]
    turns_df = turns(
        spark, [*reversed(tied_rows), (1, 0, "user", "a"), (1, 1, "assistant", "b")]
    )
    chunk_sizes = to_multiset(
        chat._with_chunk_keys(turns_df, turns_per_part=100).select("stretch")
    )
    assert max(chunk_sizes.values()) < len(tied_rows) / 4
    audit = chat.audit_conversations(
        chat.format_conversations(turns_df, turns_per_part=100)
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in tied_rows)
    assert to_multiset(
        audit.select("conv_id", "n_turns", "turns_sha256", "fault")
    ) == to_multiset(
        [
            (None, 2100, sha256(transcript), "repeated_turn"),
            (1, 2, sha256("user\na\nassistant\nb\n"), None),
        ]
    )


def test_nulls_ties_and_duplicates_sort_deterministically(spark):
    long_text = "x" * 500_000
    messages = [
        (0, "", "b"),
        (0, "user", ""),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "assistant", long_text),
    ]
    rows = [
        (None, turn, role or None, text or None)
        for turn, role, text in reversed(messages)
    ]
    (row,) = chat.audit_conversations(
        chat.format_conversations(with_conflicting_columns(turns(spark, rows)))
    ).collect()
    assert row[:4] == (
        None,
        5,
        sha256("".join(f"{role}\n{text}\n" for _, role, text in messages)),
        len(long_text),
    )


@pytest.mark.parametrize(
    "change", [{"control_strings": ("<<x",)}, {"turn_end": "\n"}, {"role_end": "_"}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit_conversations(chat.format_conversations(turns(spark, []))).collect()
        == []
    )
