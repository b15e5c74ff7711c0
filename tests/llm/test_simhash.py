"""Tests for SimHash fingerprints, Golay keys and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from seatmeter.llm import golay, simhash
from seatmeter.llm.components import EDGE_SCHEMA, connected_components
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_codewords_have_golay_weight_distribution():
    weights = Counter(golay.codeword(index).bit_count() for index in range(4096))
    assert weights == {0: 1, 8: 759, 12: 2576, 16: 759, 24: 1}


def test_segments_decode_to_all_nearest_codewords():
    codewords = np.array([golay.codeword(index) for index in range(4096)])
    segments = np.random.default_rng(1).integers(0, 2**24, 300)
    row_indices, codeword_indices = golay.nearest_codewords(segments)
    for row, distances in enumerate(np.bitwise_count(segments[:, None] ^ codewords)):
        assert sorted(codeword_indices[row_indices == row]) == list(
            np.flatnonzero(distances == distances.min())
        )


@pytest.mark.parametrize("seed", range(8))
def test_all_fingerprints_within_three_bits_share_a_key(seed):
    flip_masks = [
        sum(bits)
        for n_bits in range(4)
        for bits in combinations([1 << bit for bit in range(64)], n_bits)
    ]
    original = np.uint64(random.Random(seed).getrandbits(64) if seed else 0)
    row_indices, keys = golay.fuzzy_keys(np.array(flip_masks, np.uint64) ^ original)
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


@pytest.mark.parametrize("distance", range(golay.MAX_HAMMING_DISTANCE + 1))
def test_keys_match_at_each_supported_distance_and_rarely_collide_for_random_fingerprints(
    distance,
):
    def count_key_matches(fingerprints):
        row_indices, keys = golay.fuzzy_keys(
            np.array(fingerprints, np.uint64), distance
        )
        return len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) - 1

    rng = random.Random(distance)
    for original in (rng.getrandbits(64) for _ in range(5)):
        variants = [
            original ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            for _ in range(4000)
        ]
        assert count_key_matches([original, *variants]) == 4000
        assert (
            count_key_matches([original, *(rng.getrandbits(64) for _ in range(4000))])
            < 40
        )


def test_matches_brute_force(spark, any_scale):
    rows = make_edge_case_documents()
    for doc_id in range(160):
        words = generate_text(doc_id % 8, 500).split()
        for position in random.Random(doc_id).sample(range(500), doc_id % 7):
            words[position] = f"Edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = {
            other_id
            for (other_id, _), other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        }
        expected.append((doc_id, fingerprint, min(member_ids - {None}, default=None)))
    actual = simhash.near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(expected)
    assert max(map(len, groups.values())) > 5


@pytest.mark.parametrize("max_distance", [1, 3, 5])
def test_splitting_hot_keys_into_blocks_preserves_components(spark, max_distance):
    rng = random.Random(2)
    fingerprints = {
        rng.getrandbits(12 + 4 * (max_distance - 1)) - 2**40 for _ in range(400)
    }
    edges_df = simhash.spanning_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        block_size=8,
    )
    groups = reference_groups(fingerprints, max_distance)
    expected = {
        (fingerprint, min(group))
        for fingerprint, group in groups.items()
        if fingerprint != min(group)
    }
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
    assert 20 < len(expected) < len(fingerprints) - 20


def generate_similar_fingerprints(size, flips):
    """Generate distinct fingerprints by flipping a few random bits of a common base value."""
    rng, fingerprints = random.Random(5), set()
    while len(fingerprints) < size:
        fingerprints.add(
            sum(1 << bit for bit in rng.sample(range(64), rng.choice(flips))) - 2**63
        )
    return fingerprints


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_bucketing_dense_cluster_by_bit_masks_preserves_components(spark, max_distance):
    fingerprints = generate_similar_fingerprints(600, flips=[3, 4, 5])
    edges_df = simhash.spanning_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        block_size=2,
    )
    groups = reference_groups(fingerprints, max_distance)
    expected = {
        (fingerprint, min(group))
        for fingerprint, group in groups.items()
        if fingerprint != min(group)
    }
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
    assert not max_distance or 20 < len(expected) < len(fingerprints) - 20


def test_bucket_assignments_scale_linearly_with_dense_cluster_size(spark):
    cluster_dfs = (
        create_local_dataframe(
            spark,
            zip(generate_similar_fingerprints(size, flips=[3, 4])),
            "fingerprint long",
        )
        for size in (1000, 4000)
    )
    small_count, large_count = (
        simhash._assign_buckets(df, max_distance=3, block_size=8).count()
        for df in cluster_dfs
    )
    assert large_count < 4.5 * small_count


def test_connected_components_handles_long_chain_and_large_star_graphs(
    spark, as_at_scale
):
    chain = random.Random(4).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (9999, leaf) for leaf in range(1000, 1400)
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1400), 9999]
    ]
    assert to_multiset(
        connected_components(create_local_dataframe(spark, edges, EDGE_SCHEMA))
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A  B c"),
        (2, "A  B c"),
        (None, "a b c"),
        (None, "x"),
        (None, "x"),
        (7, None),
        (8, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (2, "the same id")]))
    )
    assert preserves_conflicting_columns(deduped_df)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(2, "A  B c"), (None, "x"), (7, None), (2, "the same id")]
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 6 bits"):
        simhash.spanning_edges(
            create_local_dataframe(spark, [], "fingerprint long"), max_distance=7
        )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
