"""Tests for line deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatmeter.llm import line_dedup
from tests.llm.corpus import (
    to_multiset,
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_documents, keep_first):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for position, line in enumerate((text or "").split("\n")):
            docs_by_line[normalize(line)].add((doc_id, text))
            first_occurrence.setdefault(normalize(line), (doc_id, text, position))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if not normalize(line)
            or len(docs_by_line[normalize(line)]) < min_documents
            or (
                keep_first
                and first_occurrence[normalize(line)] == (doc_id, text, position)
            )
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (3, True), (1, True)]
)
def test_matches_brute_force(spark, any_scale, min_documents, keep_first):
    rng = random.Random(5)

    def generate_line():
        text = rng.choice(
            ["footer", "", f"line {rng.randrange(60)}", f"rare {rng.randrange(500)}"]
        )
        return rng.choice([text, text.upper(), f" {text}\t\r"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 24))))
        for doc_id in range(200)
    ]
    rows += [*make_edge_case_documents(), (2000, "again\n" * 700)]
    result = line_dedup.drop_common_lines(
        documents(spark, rows), min_documents, keep_first
    )
    assert to_multiset(result) == to_multiset(
        brute_force_line_dedup(rows, min_documents, keep_first)
    )


def test_default_threshold_requires_ten_distinct_documents(spark):
    rows = [(doc_id, "Ten\nnine\nnine\n\nÉ") for doc_id in range(9)] + [(9, " TEN \né")]
    result = line_dedup.drop_common_lines(documents(spark, rows + rows[:1]))
    assert set(to_multiset(result.drop("doc_id"))) == {
        ("nine\nnine\n\nÉ", 5, 1),
        ("é", 2, 1),
    }


@settings(max_examples=200)
@given(st.lists(st.tuples(st.booleans(), st.integers(1, 600)), max_size=8))
def test_bitmap_filter_drops_exactly_the_encoded_positions(runs):
    keep_mask = [flag for flag, length in runs for _ in range(length)]
    bitmap = line_dedup.encode_bitmap(
        position for position, keep in enumerate(keep_mask) if not keep
    )
    lines = [b"%d" % position for position in range(len(keep_mask))]
    assert list(line_dedup.filter_lines(lines, bitmap)) == [
        line for line, keep in zip(lines, keep_mask) if keep
    ]
    assert len(bitmap) <= 6 * len(runs)


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a\nb"), (2, "a")]).selectExpr("*", "'mine' AS N_Lines")
    )
    result = line_dedup.drop_common_lines(docs, 2)
    assert preserves_conflicting_columns(result)
    assert to_multiset(result.select("text", "n_lines")) == to_multiset(
        [("b", 2), ("", 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_common_lines(documents(spark, [])).collect() == []
