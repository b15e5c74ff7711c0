"""Count and smooth word class n-grams. There are few classes, so all n-gram counts fit in one dense array."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatmeter.llm.arrays import squeeze, decompress_ints
from seatmeter.llm.tasks import Results, Batches, map_partitions, map_shards, stored
from seatmeter.llm.word_classes import BOUNDARY

_COUNTS_SCHEMA = "shard int, counts binary"


def ngram_indices(sequence: np.ndarray, n_classes: int, order: int) -> np.ndarray:
    """Return the flat array index of the n-gram ending at each position after the leading boundary.

    Contexts never cross into the previous text: positions before a boundary are padded with ``BOUNDARY``.
    """
    indices, previous = sequence[1:], sequence[:-1]
    for lag in range(1, order):
        indices = indices + previous * n_classes**lag
        previous = np.where(
            previous == BOUNDARY, BOUNDARY, np.append(BOUNDARY, previous[:-1])
        )
    return indices


def count_ngrams(
    texts_df: DataFrame,
    to_classes: Callable[[pa.RecordBatch], np.ndarray],
    n_classes: int,
    order: int,
) -> np.ndarray:
    """Count class n-grams of length ``order``, returning an array with one axis per n-gram position.

    ``to_classes`` converts a batch of ``texts_df`` to a single class sequence, with a boundary around every text.
    Partial counts from each task are sharded by the n-gram's first class and then summed.
    """

    def count_partition(batches: Batches) -> Results:
        counts = np.zeros(n_classes**order, np.int64)
        for batch in batches:
            np.add.at(counts, ngram_indices(to_classes(batch), n_classes, order), 1)
        yield {
            "shard": np.arange(n_classes),
            "counts": list(map(squeeze, counts.reshape(n_classes, -1))),
        }

    def merge_counts(first_class: int, batches: Batches) -> Results:
        total = sum(
            decompress_ints(counts, np.int64)
            for batch in batches
            for counts in batch["counts"].to_pylist()
        )
        yield {"shard": [first_class], "counts": [squeeze(total)]}

    totals_df = stored(
        map_shards(
            map_partitions(texts_df, count_partition, _COUNTS_SCHEMA),
            n_classes,
            merge_counts,
            _COUNTS_SCHEMA,
        ),
        "class_grams",
    )
    ngram_counts = np.zeros((n_classes,) * order)
    for first_class, counts in totals_df.collect():
        ngram_counts[first_class].flat = decompress_ints(counts, np.int64)
    return ngram_counts


def marginalize_counts(ngram_counts: np.ndarray, order: int) -> np.ndarray:
    """Sum over the leading axes to get the counts of the last ``order`` classes."""
    return ngram_counts.sum(axis=tuple(range(ngram_counts.ndim - order)))


def witten_bell_probabilities(
    ngram_counts: np.ndarray, pseudocount: float
) -> np.ndarray:
    """Return the conditional probability of each n-gram's last class given its context.

    Witten-Bell smoothing interpolates with the next lower order, whose weight grows with the number of distinct
    classes seen after the context.
    """
    unigram_counts = marginalize_counts(ngram_counts, 1) + pseudocount
    probabilities = unigram_counts / unigram_counts.sum()
    for order in range(2, ngram_counts.ndim + 1):
        counts = marginalize_counts(ngram_counts, order)
        n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
        probabilities = (counts + n_successors * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + n_successors
        )
    return probabilities
