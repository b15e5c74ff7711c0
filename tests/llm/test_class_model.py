"""Tests for the class-based language model against a per-token reference implementation."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from seatmeter.llm import class_model, word_classes
from seatmeter.llm.class_model import ClassModel, ClassModelConfig, _suffix_units
from seatmeter.session import create_local_dataframe
from seatmeter.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = " "
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(7)] for prefix in ("the", "noun", "verb")
]


def generate_sentences(seed, n_sentences=15):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(n_sentences) for words in WORD_CLASSES
    )


def tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def get_word_classes(model, words):
    words = sorted(set(words) - {END_TOKEN})
    word_to_unit = {
        bytes(row.word).decode(): row.unit for row in model.vocabulary.collect()
    }
    units = list(
        map(word_to_unit.get, words, _suffix_units(pa.array(words, pa.binary())))
    )
    return {
        END_TOKEN: 0,
        **dict(zip(words, model.classes[units].tolist(), strict=True)),
    }


def test_move_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 6, (12, 12)) * rng.integers(0, 2, (12, 12))
    classes = rng.integers(0, 4, 12)

    def count_bigrams(assignment):
        return np.eye(5)[assignment].T @ counts @ np.eye(5)[assignment]

    for unit, current_class in enumerate(classes):
        next_counts, prev_counts = (
            np.bincount(classes, weights, 5)
            for weights in (counts[unit], counts[:, unit])
        )
        candidates = [
            count_bigrams(np.where(np.arange(12) == unit, target, classes))
            for target in range(5)
        ]
        expected = [
            word_classes.log_likelihood(c)
            - word_classes.log_likelihood(count_bigrams(classes))
            for c in candidates
        ]
        gains = word_classes.move_gains(
            count_bigrams(classes),
            current_class,
            next_counts,
            prev_counts,
            counts[unit, unit],
        )
        assert gains == pytest.approx(expected, abs=1e-8)


def test_neighbour_counts_are_exact_with_subpartitioned_shards(spark, as_at_scale):
    sequences = [
        [0, *random.Random(seed).choices(range(1, 9), k=30), 0] for seed in range(40)
    ]
    sequences_df = create_local_dataframe(
        spark, zip(sequences), "units array<long>"
    ).repartition(5)

    def to_units(batch):
        return np.array(
            [0, *(unit for units in batch["units"].to_pylist() for unit in units[1:])]
        )

    rows = word_classes.count_neighbours(sequences_df, to_units, 9).collect()
    next_counts = {
        (row.unit, other): count
        for row in rows
        for other, count in zip(row.after, row.after_counts)
    }
    prev_counts = {
        (other, row.unit): count
        for row in rows
        for other, count in zip(row.before, row.before_counts)
    }
    assert (
        next_counts
        == prev_counts
        == Counter(bigram for units in sequences for bigram in pairwise(units))
    )


def test_exchange_separates_parts_of_speech_and_captures_word_order(spark):
    docs = documents(spark, [(seed, generate_sentences(seed)) for seed in range(60)])
    model = ClassModel.fit(docs, ClassModelConfig(classes=9))
    classes = get_word_classes(model, sum(WORD_CLASSES, []))
    class_sets = [{classes[word] for word in words} for words in WORD_CLASSES]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))
    held_out = generate_sentences(100)
    reversed_text = " ".join(reversed(held_out.split()))
    original_row, reversed_row = sorted(
        model.score(documents(spark, enumerate([held_out, reversed_text]))).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < original_row.score
    assert original_row.perplexity < 9


def test_exchange_converges_to_local_optimum(spark):
    sequence = np.array([0, *random.Random(0).choices(range(1, 60), k=1500), 0])
    neighbours = word_classes.count_neighbours(spark.range(1), lambda _: sequence, 60)
    classes, bigram_counts = word_classes.exchange(neighbours, 60, 6, tolerance=0)

    def score_assignment(assignment):
        flat_indices = assignment[sequence[:-1]] * 6 + assignment[sequence[1:]]
        return word_classes.log_likelihood(
            np.bincount(flat_indices, minlength=36).reshape(6, 6)
        )

    moves = [
        np.where(np.arange(60) == unit, target, classes)
        for unit in range(1, 60)
        for target in range(1, 6)
    ]
    assert word_classes.log_likelihood(bigram_counts) == pytest.approx(
        score_assignment(classes)
    )
    assert max(map(score_assignment, moves)) <= score_assignment(classes) + 1e-6


def test_every_frequent_word_has_its_own_bigram_counts(spark, monkeypatch):
    rows = []

    def exchange_spy(neighbours, *args):
        rows.extend(neighbours.filter("size(after) > 0").collect())
        return word_classes.exchange(neighbours, *args)

    monkeypatch.setattr(class_model, "exchange", exchange_spy)
    text = " ".join(f"the word{i}ing" for i in range(13_000))
    ClassModel.fit(
        documents(spark, enumerate([text] * 10)), ClassModelConfig(classes=2)
    )
    assert Counter(sum(row.after_counts) for row in rows if row.unit) == {
        130_000: 1,
        10: 13_000,
    }


def test_words_with_same_suffix_are_clustered_by_context(spark):
    # All these words share a suffix, so only their context distinguishes the two groups.
    groups = {
        prefix: [f"{prefix}{i}ing" for i in range(6500)] for prefix in ("left", "right")
    }
    texts = [
        " ".join(f"{prefix} {word} {prefix}most" for word in words)
        for prefix, words in groups.items()
    ]
    model = ClassModel.fit(documents(spark, enumerate(texts * 10)))
    eval_texts = [
        f"{prefix} {word} {prefix}most"
        for word in ("left999ing", "right999ing")
        for prefix in groups
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(documents(spark, enumerate(eval_texts))).collect()
        )
    ]
    assert scores[0] > scores[1] and scores[3] > scores[2]


def test_units_and_scores_are_independent_of_broadcast_vocabulary(spark, as_at_scale):
    long_word = "long" * 20
    texts = [
        f"{generate_sentences(seed, 4)} {long_word} ten{seed % 3} rare{seed % 4}"
        for seed in range(30)
    ] + [None]
    docs = documents(spark, enumerate(texts))
    counts = Counter(word for text in texts for word in tokenize(text)[:-1])
    frequent_words = sorted(
        (word for word in counts if counts[word] >= 10),
        key=lambda word: (-counts[word], word),
    )
    scores = []
    for broadcast_words in (0, 1000):
        model = ClassModel.fit(
            docs, ClassModelConfig(classes=6, broadcast_words=broadcast_words)
        )
        word_to_unit = {
            bytes(row.word).decode(): row.unit
            for row in model.vocabulary.filter("unit > 4093").collect()
        }
        assert word_to_unit == {
            word: unit for unit, word in enumerate(frequent_words, 4094)
        }
        assert len(model.lexicon.words) <= broadcast_words
        classes = get_word_classes(model, counts)
        class_counts = np.bincount(
            [classes[token] for text in texts for token in tokenize(text)], minlength=6
        )
        assert model.grams.sum(axis=(0, 1)).tolist() == class_counts.tolist()
        scores.append([row.score for row in sorted(model.score(docs).collect())])
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_non_broadcast_words_are_joined_without_shuffling_texts(spark, as_at_scale):
    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    # Random hex words resist shuffle compression. The first word of each text is too long to be broadcast.
    rng = random.Random(0)
    words = [rng.randbytes(32).hex() for _ in range(2000)]
    texts = [" ".join(["long" * 20, *rng.choices(words, k=1000)]) for _ in range(100)]
    docs = materialize(documents(spark, enumerate(texts)), "test").coalesce(2)
    baseline_bytes = get_shuffle_write_bytes()
    scores = ClassModel.fit(docs, ClassModelConfig(classes=2)).score(docs).collect()
    assert [row.n_known for row in scores] == [1002] * 100
    assert get_shuffle_write_bytes() - baseline_bytes < sum(map(len, texts)) / 2


def test_bigram_scores_match_brute_force(spark, any_scale):
    train_rows = [
        (seed, f"{generate_sentences(seed, 3)} Rare{seed % 25} once{seed}")
        for seed in range(50)
    ] + make_edge_case_documents()
    config = ClassModelConfig(6, 2, broadcast_words=30, order=2)
    model = ClassModel.fit(documents(spark, train_rows), config)
    eval_rows = [*train_rows, (7000, "never seen NOUN1"), (7001, None)]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    classes = get_word_classes(
        model, (token for _, text in eval_rows for token in tokenize(text))
    )
    bigram_counts = Counter(
        pair
        for _, text in train_rows
        for pair in pairwise(map(classes.get, [END_TOKEN, *tokenize(text)]))
    )
    class_counts = Counter(map(classes.get, counts.elements()))
    vocab_sizes = Counter(map(classes.get, counts))
    n_successors = Counter()
    n_successors.update(prev_class for prev_class, _ in bigram_counts)
    total = counts.total()

    def bigram_probability(prev_token, token):
        prev_class = classes[prev_token]
        class_id = classes[token]
        prior = (class_counts[class_id] + 0.5) / (total + 0.5 * 6)
        weight = max(n_successors[prev_class], 1)
        emission = (
            (counts[token] + 0.5)
            / (class_counts[class_id] + 0.5 * (vocab_sizes[class_id] + 1))
            if class_id
            else 1
        )
        return (
            (bigram_counts[prev_class, class_id] + weight * prior)
            / (class_counts[prev_class] + weight)
            * emission
        )

    rows = sorted(
        model.score(
            documents(spark, enumerate(text for _, text in eval_rows))
        ).collect()
    )
    for row, (_, text) in zip(rows, eval_rows, strict=True):
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *tokens])
        )
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            total,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )
    assert model.transitions().sum(axis=1) == pytest.approx(1)


def test_higher_order_scores_match_brute_force_and_respect_document_boundaries(
    spark, as_at_scale
):
    texts = [
        *(generate_sentences(seed, seed % 4) for seed in range(60)),
        None,
        "one",
        "verb1 the2",
        generate_text(1, 400),
    ]
    docs = documents(spark, enumerate(texts))
    model = ClassModel.fit(docs, ClassModelConfig(classes=5, order=4))
    counts = Counter(token for text in texts for token in tokenize(text))
    classes = get_word_classes(model, counts)
    weights = model.class_weights()

    def get_ngrams(text):
        padded = [classes[token] for token in [END_TOKEN] * 3 + tokenize(text)]
        return [tuple(padded[start : start + 4]) for start in range(len(padded) - 3)]

    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in get_ngrams(text)
        for start in range(4)
    )

    def transition_prob(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / (counts.total() + 0.5 * 5)
        next_counts = [ngram_counts[*ngram[:-1], next_class] for next_class in range(5)]
        n_successors = max(np.count_nonzero(next_counts), 1)
        return (ngram_counts[ngram] + n_successors * transition_prob(ngram[1:])) / (
            sum(next_counts) + n_successors
        )

    for row, text in zip(sorted(model.score(docs).collect()), texts, strict=True):
        emissions = [
            (counts[token] + 0.5) / weights[classes[token]] for token in tokenize(text)
        ]
        assert row.score == pytest.approx(
            sum(map(math.log10, [*emissions, *map(transition_prob, get_ngrams(text))]))
        )
    assert model.transitions().sum(axis=-1) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
def test_rejects_order_below_minimum_or_too_large_to_broadcast(order):
    with pytest.raises(ValueError, match="order"):
        ClassModelConfig(order=order)


@pytest.mark.parametrize("order", [2, 3])
def test_model_fit_on_empty_corpus_scores_edge_cases_and_empty_input(spark, order):
    model = ClassModel.fit(documents(spark, []), ClassModelConfig(order=order))
    assert model.score(documents(spark, [])).collect() == []
    scores = model.score(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert preserves_conflicting_columns(scores)
    metrics = [
        (row.n_known, row.train_tokens, row.base_score) for row in scores.collect()
    ]
    assert metrics == [(0, 0, pytest.approx(0, abs=1e-6))] * len(
        make_edge_case_documents()
    )
