"""Tests for the corpus pipeline: each stage's output and its propagation to the next stage."""

import random

import pytest
import tokenizers

import corpus_pipeline
from seatmeter.llm.tasks import stored
from seatmeter.llm.tokenization import vocabulary_path
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_synthetic_text(seed, n_words=400):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ba", "do", "ki", "mu", "ne", "so"], k=3))
        for _ in range(n_words)
    )


def corpus(spark, data_dir, rows):
    records = [
        (doc_id, text, "xx" if doc_id in range(20) else None, None, len(text or ""))
        for doc_id, text in rows
    ]
    with_conflicting_columns(
        create_local_dataframe(spark, records, DOCUMENT_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def run_stages(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, str(data_dir)), name)
        yield docs_df


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean = {
        doc_id: f"{generate_synthetic_text(doc_id)}\n\n  {generate_synthetic_text(doc_id + 100, 9)}\n"
        for doc_id in range(12)
    }
    passage = generate_synthetic_text(200, 60)
    with_passage = {
        33: f"{generate_synthetic_text(33)} {passage}",
        34: f"{passage} {generate_synthetic_text(34)}",
    }
    injected = {30: "1234 5678", 31: None, 32: clean[3].upper(), **with_passage}
    with_footer = {doc_id: f"{text}\nbadoki muneso" for doc_id, text in clean.items()}
    docs_df = corpus(spark, tmp_path, (with_footer | injected).items())
    *filtered_dfs, pieces_df = run_stages(spark, docs_df, tmp_path)

    assert [
        {row.doc_id: row.text for row in stage_df.collect()}
        for stage_df in filtered_dfs
    ] == [
        with_footer | {32: injected[32]} | with_passage,
        clean | {32: injected[32]} | with_passage,
        clean | with_passage,
        clean | {33: generate_synthetic_text(33), 34: generate_synthetic_text(34)},
    ]
    for stage_df in filtered_dfs:
        assert stage_df.dtypes == docs_df.dtypes
        assert stage_df.filter("n_chars != length(text)").isEmpty()
    assert {row.doc_id for row in pieces_df.collect()} == {*clean, 33, 34}
    placement_columns = ("sequence_id", "offset")
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).drop(*placement_columns)
    ) == to_multiset(pieces_df.drop(*placement_columns))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, tmp_path, name, stage
):
    docs_df = corpus(
        spark, tmp_path, [(1, generate_synthetic_text(1)), *make_edge_case_documents()]
    )
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS n_lines", "'mine' AS n_words", "'mine' AS language"
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    assert result_df.dtypes == docs_df.dtypes
    assert preserves_conflicting_columns(result_df)
    assert set(to_multiset(result_df.select("n_lines", "n_words", "language"))) == {
        ("mine",) * 3
    }


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.drop_common_lines, corpus_pipeline.remove_repeated_passages],
)
def test_stage_recomputes_n_chars_regardless_of_column_case_and_type(
    spark, tmp_path, stage
):
    rows = [
        (doc_id, f"own{doc_id}\n{generate_synthetic_text(0, 40)}", 284)
        for doc_id in range(10)
    ]
    docs_df = create_local_dataframe(
        spark, rows, "DOC_ID int, Text string, N_CHARS int"
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"own{doc_id}", 4) for doc_id in range(10)
    )


def test_export_writes_tokens_of_cleaned_documents(spark, tmp_path):
    corpus(
        spark,
        tmp_path,
        [(1, generate_synthetic_text(1)), (2, generate_synthetic_text(1)), (3, None)],
    )
    corpus_pipeline.export(spark, str(tmp_path), f"{tmp_path}/out")
    (document,), (sequence,), (certificate,) = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet").collect()
        for name in ("documents", "sequences", "certificates")
    )
    ids = (
        tokenizers.Tokenizer.from_file(vocabulary_path())
        .encode(generate_synthetic_text(1), add_special_tokens=False)
        .ids
    )
    assert (document.doc_id, list(memoryview(sequence.ids).cast("I"))) == (1, [*ids, 1])
    assert certificate.n_sequences == certificate.lower_bound == 1


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert [
        stage_df.count()
        for stage_df in run_stages(spark, corpus(spark, tmp_path, []), tmp_path)
    ] == [0] * 5
