"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from seatmeter.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    to_multiset,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def run_substring_dedup(spark, rows, window):
    return to_multiset(
        remove_repeats(documents(spark, rows), window, single_spaces=True).drop(
            "removed_spans"
        )
    )


def test_finds_duplicate_spans_of_varying_length_and_alignment(spark, any_scale):
    rng = random.Random(7)
    source_words = generate_text(0, 3000).split()
    rows = make_edge_case_documents()
    for doc_id in range(150):
        start = rng.randrange(2900)
        excerpt = "\n\t".join(source_words[start : start + rng.randrange(30, 90)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1, doc_id % 37)} {excerpt}  {generate_text(doc_id + 500, doc_id % 5)}",
            )
        )
    assert run_substring_dedup(spark, rows, 35) == to_multiset(
        brute_force_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 2, 7, 8])
def test_matches_brute_force_with_many_short_duplicates(spark, as_at_scale, window):
    rows = [
        (doc_id, generate_text(doc_id, doc_id, vocabulary=3 if window > 2 else 900))
        for doc_id in range(70)
    ]
    assert run_substring_dedup(spark, rows, window) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


def test_removes_only_duplicates_spanning_a_full_window(spark):
    short = generate_text(1, 34)
    long = generate_text(2, 35)
    rows = [
        (1, f"a {short} b"),
        (2, f"c\n{short}  d\n"),
        (3, f"e\n\n{long} f\tg"),
        (4, f"h i {long}\n"),
    ]
    result = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        rows[0][1],
        rows[1][1],
        "e\n\nf\tg",
        "h i",
    ]
    assert [tuple(span) for span in result[3].removed_spans] == [(1, 36)]


def test_removes_duplicates_within_a_document_including_overlaps(spark):
    rows = [
        (1, "la " * 36),
        (2, "da " * 35),
        (3, f"{generate_text(3, 40)} and {generate_text(3, 40)}"),
        (4, "ha " * 50_000),
    ]
    expected = [
        (1, "", 36, 36),
        (2, ("da " * 35).strip(), 35, 0),
        (3, "and", 81, 80),
        (4, "", 50_000, 50_000),
    ]
    assert run_substring_dedup(spark, rows, 35) == to_multiset(expected)


@pytest.mark.parametrize("fan_out", [256, 3, 2])
def test_removes_passage_shared_by_all_documents_regardless_of_fan_out(
    spark, as_at_scale, monkeypatch, fan_out
):
    monkeypatch.setattr("seatmeter.llm.packets.FAN_OUT", fan_out)
    rows = [
        (doc_id, f"{'own ' * (doc_id % 20)}d{doc_id} {generate_text(9, 60)} e{doc_id}")
        for doc_id in range(300)
    ]
    assert run_substring_dedup(spark, rows, 35) == to_multiset(
        brute_force_substring_dedup(rows, 35)
    )


def test_spans_respect_document_boundaries_with_small_batches(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr("seatmeter.llm.packets._ENTRIES_AT_A_TIME", 5)
    rows = [
        (doc_id, generate_text(doc_id % 4, 40) if doc_id % 5 else "")
        for doc_id in range(60)
    ]
    # Use more partitions than shards so that some tasks map to the same shard.
    result = remove_repeats(documents(spark, rows, partitions=10)).collect()
    spans = {row.doc_id: list(map(tuple, row.removed_spans)) for row in result}
    assert spans == {doc_id: [(0, 40)] if text else [] for doc_id, text in rows}


def test_preserves_extra_columns(spark):
    assert preserves_conflicting_columns(
        remove_repeats(with_conflicting_columns(documents(spark, [(1, "a a a")])), 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
