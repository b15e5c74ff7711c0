"""Tests that compare full-table queries with their reference SQL or brute-force implementations."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from seatmeter.llm import queries
from seatmeter.llm.tokenization import vocabulary_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_documents
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_simhash import reference_fingerprint, reference_groups

SQL_BY_QUERY = {
    queries.exact_copies: queries.EXACT_COPIES_SQL,
    queries.common_lines: queries.COMMON_LINES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def texts(medium_snapshot):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_snapshot}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, make_edge_case_documents()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_snapshot", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = conn.sql(SQL_BY_QUERY[query])
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_token_digests_and_packed_pieces_match_reference_tokenizer(
    spark, medium_snapshot, texts
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path())
    expected_digests = []
    expected_pieces = []
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
        for piece_index, piece in enumerate(
            np.split(np.array([*ids, 1], "<u4"), range(4096, len(ids) + 1, 4096))
        ):
            expected_pieces.append(
                (doc_id, piece_index, 4096 * piece_index, len(piece), zlib.crc32(piece))
            )
    assert to_multiset(queries.token_digests(spark, medium_snapshot)) == to_multiset(
        expected_digests
    )
    packed_rows = queries.packed_pieces(spark, medium_snapshot).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected_pieces)
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) // 4096 + 2
    )


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, large_snapshot):
    table = pq.read_table(f"{large_snapshot}/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    expected = {
        (query_id, neighbour_id, distance)
        for query_id, _, neighbour_id, distance in brute_force_knn(
            np.array(table["embedding"].to_pylist())
        )
    }
    actual = set(
        to_multiset(queries.nearest_neighbours(spark, large_snapshot).drop("rank"))
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_near_duplicates_match_brute_force(spark, medium_snapshot, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints.values())
    min_doc_ids = {
        fingerprints[doc_id]: doc_id for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", min(map(min_doc_ids.get, groups[fingerprint])))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_multiset(queries.near_copies(spark, medium_snapshot)) == to_multiset(
        expected
    )


def test_class_model_outperforms_unigram_model_on_held_out_documents(
    spark, medium_snapshot, texts
):
    rows = queries.text_scores(spark, medium_snapshot).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_language_detection_covers_all_rows_and_mostly_matches_declared_language(
    spark, medium_snapshot, texts
):
    rows = queries.languages(spark, medium_snapshot).collect()
    pages = [row for row in rows if row.doc_id is None]
    assert len(rows) - len(pages) == len(texts)
    assert len(pages) == pq.read_metadata(f"{medium_snapshot}/pages.parquet").num_rows
    fused_matches, text_only_matches = (
        sum(row[column] == row.declared for row in pages)
        for column in ("language", "text_language")
    )
    assert fused_matches >= text_only_matches >= 0.95 * len(pages)
