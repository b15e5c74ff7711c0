"""Tests for sequence packing: lower bounds against exact optima, and packed sequences against the source tokens."""

import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seatmeter.llm import bins, packing
from seatmeter.llm.tokenization import vocabulary_path
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)


def min_bin_count(sizes, capacity):
    layouts = {()}
    for size in sizes:
        layouts = {
            tuple(sorted((*loads[:bin_index], load + size, *loads[bin_index + 1 :])))
            for loads in layouts
            for bin_index, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, layouts))


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence fits the capacity with no gaps or overlaps, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=9), st.sampled_from([20, 21]))
def test_lower_bound_never_exceeds_optimum(sizes, capacity):
    bound = bins.lower_bound(np.array(sizes, int), capacity)
    assert -(-sum(sizes) // capacity) <= bound <= min_bin_count(sizes, capacity)


@pytest.mark.parametrize(
    ("sizes", "bound"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([80] * 4 + [21] * 4, 5)],
)
def test_lower_bound_is_tighter_than_volume_bound(sizes, bound):
    assert bins.lower_bound(np.array(sizes), 100) == bound


@settings(max_examples=100)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_best_fit_decreasing_picks_fullest_bin_that_fits(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        np.bincount(bins.best_fit_decreasing(np.array(sizes), 50), sizes)
    ) == sorted(loads)


def test_exchanges_between_partitions_improve_packing(spark, as_at_scale):
    rng = random.Random(3)
    rows = [(doc_id, rng.randrange(150, 520)) for doc_id in range(3000)]
    pieces_df = create_local_dataframe(spark, rows, "doc_id long, length long")
    sequence_counts = []
    optimal_counts = []
    for exchanges in (0, 3):
        result = packing.pack(
            pieces_df, capacity=1000, pieces_per_partition=40, exchanges=exchanges
        )
        packed_rows, certificates = (
            result.pieces.collect(),
            result.certificates.collect(),
        )
        assert to_multiset(
            (row.doc_id, row.length) for row in packed_rows
        ) == to_multiset(rows)
        for certificate in certificates:
            partition_rows = [
                row
                for row in packed_rows
                if row.sequence_id >> 32 == certificate.partition
            ]
            assert (
                certificate.n_sequences
                == len({row.sequence_id for row in partition_rows})
                >= certificate.lower_bound
            )
        sequence_counts.append(validate_and_count_sequences(packed_rows, 1000))
        optimal_counts.append(
            sum(row.n_sequences == row.lower_bound for row in certificates)
        )
    assert sequence_counts[1] < sequence_counts[0]
    assert optimal_counts[1] > optimal_counts[0]


def test_sequences_preserve_tokens_of_edge_case_documents(spark, tokenizer):
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path())
    rows = [*make_edge_case_documents(), (1, "a " * 4095), (2, "a " * 4096)]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 4096, tuple(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    result = packing.pack(
        packing.tokenize_and_split(
            with_conflicting_columns(documents(spark, rows)), tokenizer
        )
    )
    actual = [
        (
            part.doc_id,
            part.piece,
            tuple(
                np.frombuffer(sequence.ids, "<u4")[
                    part.offset : part.offset + part.length
                ]
            ),
        )
        for sequence in result.sequences().collect()
        for part in sequence.documents
    ]
    assert to_multiset(actual) == to_multiset(expected)
    packed_rows = result.pieces.collect()
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        == result.certificates.first().lower_bound
    )
    boundary_pieces = sorted(row[:4] for row in packed_rows if row.doc_id in (1, 2))
    assert boundary_pieces == [(1, 0, 0, 4096), (2, 0, 0, 4096), (2, 1, 4096, 1)]


def test_invalid_lengths_get_null_offset_and_extra_columns_are_preserved(spark):
    pieces_df = with_conflicting_columns(
        create_local_dataframe(spark, [(None,), (0,), (11,), (5,), (5,)], "length int")
    )
    packed_df = packing.pack(pieces_df, capacity=10).pieces
    assert preserves_conflicting_columns(packed_df)
    assert to_multiset(packed_df.select("length", "offset")) == to_multiset(
        [(None, None), (0, None), (11, None), (5, 0), (5, 5)]
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        packing.pack(
            packing.tokenize_and_split(documents(spark, []), tokenizer)
        ).pieces.collect()
        == []
    )
