"""Exact substring deduplication using fixed-size blocks as anchors.

1. Split each document into half-window blocks and index them by hash. Every window contains one complete block.
2. Probe the index with the rolling hash at every word position, so every occurrence of a repeated window gets a hit.
3. Extend each hit left and right to the full windows that contain it. These candidate windows (extensions) are
   confirmed when their words match, and overlapping or adjacent confirmed windows are merged into maximal spans.

Candidates are grouped by a 128-bit digest of their words rather than compared pairwise. The cost is therefore linear
in the number of copies of a passage, and two candidates that match each other but not a third are still found.
Duplicate hashes are resolved at the earliest stage that sees them, and only one copy is shuffled or held in memory.

Hashes are shuffled without their row keys. Each task numbers its words sequentially and sends only that global
position (``place``). Matched positions are routed to one home shard per task, which maps them back to its documents.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, length

from seatmeter.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    run_starts,
)
from seatmeter.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    keyed_texts,
    unwrap_documents,
    utf8,
    wrap_documents,
)
from seatmeter.llm.packets import (
    PACKET_SCHEMA,
    Entries,
    Route,
    group_by_kind,
    coalesce_entries,
    receive,
)
from seatmeter.llm.tasks import (
    Results,
    Batches,
    apply_arrow_function,
    map_partitions,
    required_shards,
    shuffle_partitions,
    stored,
)
from seatmeter.llm.words import WHITESPACE, Words, word_starts

# Bound per-task memory: the bytes of text indexed, or the number of candidate windows, per shard.
TEXT_BYTES_PER_SHARD = 64 * 2**20
EXTENSIONS_PER_SHARD = 500_000

# Entry kinds, in the order a shard reads them.
_INDEXED, _PROBE, _SETTLED, _DOCUMENT = map(np.int8, range(4))
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# A global position stores the partition id in its high bits and the word index in this many low bits.
_WORD_BITS = 38
# Maps a batch of documents, their words and their global start positions to entries and the keys to match them on.
_HashFunction = Callable[[pa.RecordBatch, Words, np.ndarray], tuple[Entries, pa.Array]]

_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, window: int = 35, single_spaces: bool = False
) -> DataFrame:
    """Remove the spans found by :func:`repeated_spans` from the texts in ``docs``.

    Every row is returned with ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, overwriting existing
    columns of those names. Whitespace between the remaining words is preserved, so a text without repeats is unchanged,
    unless ``single_spaces`` is set, which joins the words with one space. Null texts become empty strings. Texts are
    never truncated, other columns pass through, and empty input returns no rows.
    """
    joined_df = wrap_documents(docs).join(repeated_spans(docs, window), ROW_KEY, "left")
    joined_df = joined_df.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    remove_spans = partial(_remove_spans, single_spaces=single_spaces)
    result_col = apply_arrow_function(
        remove_spans,
        "text binary, n_words long, n_removed long",
        utf8("document.text"),
        col("spans"),
    )
    return unwrap_documents(
        joined_df.withColumn("outcome", result_col),
        text=col("outcome.text").cast("string"),
        n_words=col("outcome.n_words"),
        n_removed=col("outcome.n_removed"),
        removed_spans=col("spans"),
    )


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return the row key and the maximal ``spans`` of repeated words for each document that has any.

    A word is repeated if it is part of a sequence of ``window`` words that also occurs at another position, including
    in the same document or a duplicate row. All occurrences count, including the first. Spans are zero-based word
    ranges with an exclusive ``stop``. Null texts and texts shorter than a window have no spans; null ids are allowed.
    ``docs`` is scanned several times, so it should be a materialized table rather than the result of a shuffle.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    block = (window + 1) // 2
    texts = keyed_texts(docs)
    num_partitions = shuffle_partitions(docs.sparkSession)

    text_bytes = texts.agg(F.sum(length("text"))).first()[0]
    route = Route(
        max(num_partitions, required_shards(text_bytes, TEXT_BYTES_PER_SHARD))
    )
    hash_blocks = partial(_blocks_and_probes, block=block, shards=route.shards)
    window_starts_df = stored(
        _matching_spans(texts, hash_blocks, route, before=window - block, after=1),
        "anchor_hits",
    )

    num_windows = (
        window_starts_df.select(inline("spans"))
        .agg(F.sum(col("stop") - col("start")))
        .first()[0]
    )
    route = Route(
        max(num_partitions, required_shards(num_windows, EXTENSIONS_PER_SHARD))
    )
    hash_windows = partial(_hash_candidate_windows, window=window, shards=route.shards)
    candidates_df = texts.join(window_starts_df, ROW_KEY)
    return stored(
        _matching_spans(candidates_df, hash_windows, route, before=0, after=window),
        "repeated_spans",
    )


def _matching_spans(
    texts: DataFrame, hash_func: _HashFunction, route: Route, before: int, after: int
) -> DataFrame:
    """Find positions with matching hashes and merge their ``[position - before, position + after)`` spans."""

    def hash_partition(batches: Batches) -> Results:
        next_position = TaskContext.get().partitionId() << _WORD_BITS
        for docs in batches:
            words = Words(docs["text"].to_pylist())
            # Leave a gap after each document so its spans cannot merge with those of the next.
            offsets = next_position + lengths_to_offsets(words.counts + before + after)
            first_places = offsets[:-1]
            next_position = offsets[-1]
            distinct, duplicates = _distinct_and_repeated(
                *hash_func(docs, words, first_places)
            )
            yield from route.send(distinct)
            yield from route.send(_route_to_home_shards(duplicates, route))
            yield from route.send(_document_entries(docs, words, first_places, route))

    def match_shard(arrivals: Iterator[Entries]) -> Results:
        for matches in coalesce_entries(_find_shard_matches(arrivals, route)):
            yield from route.send(matches)

    # Sort so that a retried task assigns the same global positions regardless of input row order.
    packets_df = map_partitions(
        texts.sortWithinPartitions(*ROW_KEY), hash_partition, PACKET_SCHEMA
    )
    assign_spans = partial(_spans_by_document, before=before, after=after)
    spans_df = receive(
        receive(packets_df, route, match_shard, PACKET_SCHEMA),
        route,
        assign_spans,
        f"{ROW_KEY_SCHEMA}, spans {_SPANS_TYPE}",
    )
    # Deduplicate by row key. Duplicate rows each produce their own spans, and any one result is valid for all.
    return spans_df.groupBy(*ROW_KEY).agg(F.max("spans").alias("spans"))


def _blocks_and_probes(
    _: pa.RecordBatch, words: Words, first_places: np.ndarray, block: int, shards: int
) -> tuple[Entries, pa.Array]:
    """Build index and probe entries from 32 bits of each rolling hash. Window verification discards collisions."""
    row, first_word = words.windows(block)
    position = first_word - words.bounds[row]
    hashes = _rolling_hashes(words, first_word, block)
    entries = Entries(
        place=first_places[row] + position,
        hash=hashes.astype(np.uint32),
        kind=np.where(position % block == 0, _INDEXED, _PROBE),
        shard=(hashes >> 33).astype(np.int32) % shards,
    )
    return entries, pa.array(hashes)


def _rolling_hashes(words: Words, first_words: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each word n-gram from the difference of two prefix sums."""
    word_hashes = _mix_hashes(
        np.add.reduceat(_BYTE_HASHES[words.data], words.starts[:-1])
    )
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes), base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
    return _mix_hashes(
        (prefix_sums[first_words + width] - prefix_sums[first_words])
        * inverse_powers[first_words]
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ hashes >> 32) * np.uint64(_BASE)
    return mixed ^ mixed >> 29


def _hash_candidate_windows(
    docs: pa.RecordBatch,
    words: Words,
    first_places: np.ndarray,
    window: int,
    shards: int,
) -> tuple[Entries, pa.Array]:
    """Compute the digest of each window that contains an anchor hit."""
    span_row = np.repeat(np.arange(len(docs)), docs["spans"].value_lengths().to_numpy())
    start, stop = (field.to_numpy() for field in docs["spans"].flatten().flatten())
    lengths = np.maximum(
        np.minimum(stop, words.counts[span_row] - window + 1) - start, 0
    )
    row = np.repeat(span_row, lengths)
    position = concat_ranges(start, lengths)
    phrases = words.phrases(words.bounds[row] + position, window)
    digests = np.fromiter(map(xxhash.xxh3_128_digest, phrases), "V16", len(row))
    entries = Entries(
        place=first_places[row] + position,
        hash=digests,
        kind=np.full(len(row), _INDEXED),
        shard=digests.view(np.int32)[::4] % shards,
    )
    return entries, _as_keys(digests)


def _as_keys(hashes: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(hashes.itemsize),
        len(hashes),
        [None, pa.py_buffer(hashes.view(np.uint8))],
    )


def _distinct_and_repeated(entries: Entries, keys: pa.Array) -> tuple[Entries, Entries]:
    """Return the first entry per key (marked indexed if any in its group is) and all entries with duplicate keys."""
    group_ids = keys.dictionary_encode().indices.to_numpy()
    distinct = entries.at(np.flatnonzero(run_starts(np.maximum.accumulate(group_ids))))
    distinct.kind[group_ids[entries.kind == _INDEXED]] = _INDEXED
    return distinct, entries.at(np.flatnonzero(np.bincount(group_ids)[group_ids] > 1))


def _home(positions: np.ndarray, route: Route) -> np.ndarray:
    return ((positions >> _WORD_BITS) % route.shards).astype(np.int32)


def _route_to_home_shards(matches: Entries, route: Route) -> Entries:
    """Mark entries as ``_SETTLED``, drop their hashes and assign them to their home shards."""
    count = len(matches.place)
    return Entries(
        matches.place,
        np.empty(count, "V0"),
        np.full(count, _SETTLED),
        _home(matches.place, route),
    )


def _document_entries(
    docs: pa.RecordBatch, words: Words, first_places: np.ndarray, route: Route
) -> Entries:
    """Build one entry per document, with its row key and word count packed into the hash field."""
    metadata = np.column_stack(
        [*(docs[name].to_numpy() for name in ROW_KEY), words.counts]
    )
    return Entries(
        first_places,
        metadata.ravel().view("V24"),
        np.full(len(docs), _DOCUMENT),
        _home(first_places, route),
    )


def _find_shard_matches(arrivals: Iterator[Entries], route: Route) -> Iterator[Entries]:
    """Yield both sides of every match in a shard, plus pass-through entries, all routed to their home shards."""
    index = None
    for kind, batches in group_by_kind(coalesce_entries(arrivals)):
        if kind == _INDEXED:
            for batch in batches:
                combined = Entries.joined([index, batch]) if index else batch
                index, duplicates = _distinct_and_repeated(
                    combined, _as_keys(combined.hash)
                )
                yield _route_to_home_shards(duplicates, route)
        elif kind != _PROBE:
            yield from batches
        elif index:
            yield from (
                _route_to_home_shards(hits, route) for hits in _probe(index, batches)
            )


def _probe(blocks: Entries, probes: Iterator[Entries]) -> Iterator[Entries]:
    """Look up streamed probes in an index of distinct blocks. Yield the matched probes, then the matched blocks."""
    index = pd.Index(blocks.hash.view(np.uint32))
    is_hit = np.zeros(len(blocks.place), bool)
    for batch in probes:
        block_indices = index.get_indexer(batch.hash.view(np.uint32))
        is_hit[block_indices[block_indices >= 0]] = True
        yield batch.at(np.flatnonzero(block_indices >= 0))
    yield blocks.at(is_hit)


def _spans_by_document(arrivals: Iterator[Entries], before: int, after: int) -> Results:
    """Merge the spans around a home shard's matched positions, then assign them to its streamed documents."""
    starts, stops = np.empty((2, 0), np.int64)
    for batch in coalesce_entries(arrivals):
        if batch.kind[0] == _SETTLED:
            starts, stops = _merge_spans(
                np.append(starts, batch.place - before),
                np.append(stops, batch.place + after),
            )
            continue
        *row_key, n_words = batch.hash.view(np.int64).reshape(len(batch.place), -1).T
        first_span = np.searchsorted(stops, batch.place, "right")
        counts = np.searchsorted(starts, batch.place + n_words) - first_span
        span_indices, doc_starts = concat_ranges(first_span, counts), np.repeat(
            batch.place, counts
        )
        relative_bounds = [
            np.maximum(positions[span_indices] - doc_starts, 0)
            for positions in (starts, stops)
        ]
        yield {
            **{
                name: column[counts > 0]
                for name, column in zip(ROW_KEY, row_key, strict=True)
            },
            "spans": to_list_array(
                lengths_to_offsets(counts[counts > 0]),
                pa.StructArray.from_arrays(relative_bounds, ["start", "stop"]),
            ),
        }


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. A gap occurs wherever every span started so far has ended."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = starts[1:] > stops[:-1]
    return starts[np.append(True, is_gap)], stops[np.append(is_gap, True)]


def _remove_spans(
    texts: pa.Array, spans: pa.Array, single_spaces: bool
) -> list[tuple[bytes, int, int]]:
    results = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        starts = np.append(word_starts(text), len(text))
        n_words = len(starts) - 1
        bounds = [
            0,
            *(starts[span[field]] for span in doc_spans for field in ("start", "stop")),
            len(text),
        ]
        cleaned_text = b"".join(
            text[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )
        if single_spaces:
            cleaned_text = b" ".join(cleaned_text.split())
        elif doc_spans and doc_spans[-1]["stop"] == n_words:
            cleaned_text = cleaned_text.rstrip(WHITESPACE)
        results.append(
            (
                cleaned_text,
                n_words,
                sum(span["stop"] - span["start"] for span in doc_spans),
            )
        )
    return results
