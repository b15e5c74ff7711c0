"""Tests for the backtracking encoder against rank-ordered BPE merges, and tokenization against the tokenizers library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seatmeter.llm import tokenization
from seatmeter.llm.arrays import lengths_to_offsets
from seatmeter.llm.bpe import BacktrackingEncoder
from seatmeter.llm.tokenization import Tokenizer, vocabulary_path
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aeistIΣİßé1²'.!< \n\t\x1c\x85\xa0\u2003\u0301’",
    "  ",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = vocabulary_path(request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_same_as_library(tokenizer_pair, texts):
    tokenizer, reference_tokenizer = tokenizer_pair
    expected = [
        encoded.ids
        for encoded in reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def apply_bpe_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        position = min(candidates)[1]
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    alphabet = "".join(map(chr, range(256)))
    tokens, merges = ["a", "b", "c"], []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = [*alphabet, *tokens[3:]]
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges, alphabet
    )
    words = [
        "".join(rng.choices(tokens, k=length)) for length in [*range(8)] * 20 + [150]
    ]
    ids, offsets = encoder.encode(
        np.frombuffer("".join(words).encode(), np.uint8),
        lengths_to_offsets(list(map(len, words))),
    )
    actual = [
        [vocabulary[token_id] for token_id in ids[start:stop]]
        for start, stop in pairwise(offsets)
    ]
    assert actual == [apply_bpe_merges(word, merges) for word in words]


@settings(max_examples=150)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(pair, texts):
    assert_same_as_library(pair, texts)


def test_matches_reference_tokenizer_on_common_characters(pair):
    assert_same_as_library(
        pair, [f"a{char}B {char}1 {char}{char}. " for char in map(chr, range(0x2200))]
    )


def test_matches_reference_tokenizer_on_very_long_words(pair):
    random_word = "".join(random.Random(1).choices("abcdefghij", k=30_000))
    assert_same_as_library(pair, ["a" * 100_001, "-" * 5001, random_word, " " * 3000])


def test_invalid_utf8_encodes_as_replacement_characters(tokenizer):
    # The first input is synthetic text with deliberately invalid UTF-8.
    actual, expected = tokenizer.encode(
        pa.array([b"a\xff b\xc3", "a\ufffd b\ufffd".encode()])
    ).to_pylist()
    assert actual == expected


def test_round_trip_matches_reference_tokenizer_on_edge_case_rows(
    spark, tokenizer, any_scale
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path())
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    single_pass_df = tokenization.encode_and_decode(docs_df, tokenizer)
    assert preserves_conflicting_columns(single_pass_df)
    for result_df in (
        single_pass_df,
        tokenization.decode(tokenization.encode(docs_df, tokenizer), tokenizer),
    ):
        rows = result_df.collect()
        assert len(rows) == len(make_edge_case_documents())
        for row in rows:
            assert (
                row.ids
                == reference_tokenizer.encode(
                    row.text or "", add_special_tokens=False
                ).ids
            )
            assert row.decoded == reference_tokenizer.decode(
                row.ids, skip_special_tokens=False
            )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = create_local_dataframe(
        spark, [(None,), ([0, None, -5, 10**6, 49407],)], "ids array<int>"
    )
    assert [
        row.decoded for row in tokenization.decode(ids_df, tokenizer).collect()
    ] == ["", "! <|endoftext|>"]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        tokenization.encode_and_decode(documents(spark, []), tokenizer).collect() == []
    )


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_normalizer_or_pre_tokenizer(tmp_path, change):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps(json.loads(Path(vocabulary_path()).read_bytes()) | change)
    )
    with pytest.raises(ValueError, match="Texts cannot be"):
        Tokenizer(str(path))
