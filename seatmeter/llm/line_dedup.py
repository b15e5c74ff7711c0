"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and notices.

Lines are compared by hash only. Occurrences are range-partitioned by line hash and document, which spreads even the
most frequent line across many tasks to avoid skew. Each task reads a line's occurrences by document and position.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array

from seatmeter.llm.arrays import run_starts
from seatmeter.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    keyed_texts,
    unwrap_documents,
    utf8,
    wrap_documents,
)
from seatmeter.llm.tasks import (
    Results,
    Batches,
    apply_arrow_function,
    map_partitions,
    map_batches,
    stored,
)
from seatmeter.llm.words import WHITESPACE

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SORT_COLUMNS = [*_HASH_COLUMNS, *ROW_KEY, "position"]
_OCCURRENCE_SCHEMA = f"hash_high long, hash_low long, {ROW_KEY_SCHEMA}, position long"
_DROP_CANDIDATE_SCHEMA = f"{_OCCURRENCE_SCHEMA}, undecided boolean"
_MAX_RUN_LENGTH = 255


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the lines that :func:`build_keep_bitmaps` marks as dropped from each document's ``text``.

    Returns every row with ``n_lines`` (before removal) and ``n_dropped``, overwriting existing columns of those names.
    The output text is empty if the input is null or all its lines are removed. Texts are never truncated, other
    columns pass through, and empty input returns no rows.
    """
    docs_with_bitmaps = wrap_documents(docs).join(
        build_keep_bitmaps(docs, min_documents, keep_first), ROW_KEY, "left"
    )
    filter_result = apply_arrow_function(
        _apply_bitmaps,
        "text binary, n_lines long, n_dropped long",
        utf8("document.text"),
        col("bitmap"),
    )
    return unwrap_documents(
        docs_with_bitmaps.withColumn("outcome", filter_result),
        text=col("outcome.text").cast("string"),
        n_lines=col("outcome.n_lines"),
        n_dropped=col("outcome.n_dropped"),
    )


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return the row key and a run-length encoded ``bitmap`` for each document with lines to drop.

    Texts are split on line feeds; null or empty text counts as one empty line. Lines are compared by a 128-bit hash
    after trimming whitespace and lowercasing A-Z. Blank lines are always kept. Any other line that appears in at least
    ``min_documents`` documents is dropped everywhere, except that ``keep_first`` retains its first occurrence by id
    and position. Rows with the same id and text count as one document, and null ids sort last.
    """
    if min_documents < 1:
        raise ValueError("min_documents has to be at least 1")
    find_drops = partial(
        _find_lines_to_drop, min_documents=min_documents, keep_first=keep_first
    )
    # Range partitioning scans its input twice, so materialize the hashes to avoid recomputing them.
    occurrences = stored(
        map_batches(keyed_texts(docs), _hash_lines, _OCCURRENCE_SCHEMA), "line_hashes"
    )
    partitioned = occurrences.repartitionByRange(
        *_HASH_COLUMNS, *ROW_KEY
    ).sortWithinPartitions(*_SORT_COLUMNS)
    candidates = stored(
        map_partitions(
            partitioned, partial(find_drops, open_ends=True), _DROP_CANDIDATE_SCHEMA
        ),
        "line_verdicts",
    )
    # Each partition defers at most ``min_documents`` documents for each of its first and last lines to a second pass.
    boundary_rows = (
        candidates.filter("undecided")
        .repartition(*_HASH_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    boundary_drops = map_partitions(
        boundary_rows, partial(find_drops, open_ends=False), _DROP_CANDIDATE_SCHEMA
    )
    dropped = candidates.filter("NOT undecided").unionByName(boundary_drops)
    positions = dropped.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("position")).alias("positions")
    )
    bitmap = apply_arrow_function(
        lambda column: list(map(encode_bitmap, column.to_pylist())),
        "binary",
        col("positions"),
    )
    return positions.select(*ROW_KEY, bitmap.alias("bitmap"))


def encode_bitmap(dropped: Iterable[int]) -> bytes:
    """Run-length encode ascending line numbers as (keep count, drop count) byte pairs. Trailing lines are kept."""
    runs = bytearray()
    n_encoded = 0
    for position in dropped:
        if runs and position == n_encoded and runs[-1] < _MAX_RUN_LENGTH:
            runs[-1] += 1
        else:
            full_runs, remainder = divmod(position - n_encoded, _MAX_RUN_LENGTH)
            runs.extend([_MAX_RUN_LENGTH, 0] * full_runs + [remainder, 1])
        n_encoded = position + 1
    return bytes(runs)


def filter_lines(lines: list[bytes], bitmap: bytes) -> Iterator[bytes]:
    """Yield the lines that ``bitmap`` marks as kept."""
    position = 0
    for n_kept, n_dropped in zip(bitmap[::2], bitmap[1::2], strict=True):
        yield from lines[position : position + n_kept]
        position += n_kept + n_dropped
    yield from lines[position:]


def _hash_lines(docs: pa.RecordBatch) -> Results:
    digests = bytearray()
    row_indices = []
    positions = []
    for row_index, text in enumerate(docs["text"].to_pylist()):
        for position, line in enumerate(text.lower().split(b"\n")):
            if normalized := line.strip(WHITESPACE):
                digests += xxhash.xxh3_128_digest(normalized)
                row_indices.append(row_index)
                positions.append(position)
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    row_keys = {name: docs[name].to_numpy()[row_indices] for name in ROW_KEY}
    yield {"hash_high": high, "hash_low": low, **row_keys, "position": positions}


def _find_lines_to_drop(
    occurrences: Batches, min_documents: int, keep_first: bool, open_ends: bool
) -> Results:
    """Stream sorted occurrences and yield those to drop.

    Only the current line's first ``min_documents`` documents are buffered. With ``open_ends``, the first and last
    lines may span partition boundaries, so their first ``min_documents`` documents are emitted as ``undecided``.
    """

    def build_result(rows: np.ndarray, undecided: bool) -> dict:
        return {
            **dict(zip(_SORT_COLUMNS, rows, strict=True)),
            "undecided": np.full(rows.shape[1], undecided),
        }

    def select_drops(rows: np.ndarray) -> dict:
        line_ids, doc_ranks, is_first = _rank_occurrences(rows)
        is_common = np.isin(line_ids, line_ids[doc_ranks == min_documents - 1])
        return build_result(rows[:, is_common & ~(is_first & keep_first)], False)

    buffered_rows = np.empty((len(_SORT_COLUMNS), 0), np.int64)
    first_line_on_boundary = open_ends
    for batch in occurrences:
        rows = np.hstack(
            [buffered_rows, [batch[name].to_numpy() for name in _SORT_COLUMNS]]
        )
        rows = rows[:, run_starts(*rows)]
        line_ids, doc_ranks, _ = _rank_occurrences(rows)
        below_threshold = doc_ranks < min_documents
        yield build_result(rows[:, ~below_threshold], False)
        buffered_rows = rows[:, below_threshold & (line_ids == line_ids[-1])]
        if line_ids[-1] > 0:
            on_boundary = (line_ids == 0) & first_line_on_boundary
            yield build_result(rows[:, below_threshold & on_boundary], True)
            yield select_drops(
                rows[:, below_threshold & ~on_boundary & (line_ids < line_ids[-1])]
            )
            first_line_on_boundary = False
    yield (
        build_result(buffered_rows, True) if open_ends else select_drops(buffered_rows)
    )


def _rank_occurrences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's line id, zero-based dense document rank for that line, and first-occurrence flag."""
    is_first = run_starts(*rows[: len(_HASH_COLUMNS)])
    line_ids = np.cumsum(is_first) - 1
    running_doc_count = np.cumsum(run_starts(*rows[:-1]))
    return line_ids, running_doc_count - running_doc_count[is_first][line_ids], is_first


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> list[tuple[bytes, int, int]]:
    results = []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True):
        filtered_text = (
            b"\n".join(filter_lines(text.split(b"\n"), bitmap)) if bitmap else text
        )
        results.append(
            (filtered_text, text.count(b"\n") + 1, sum(bitmap[1::2]) if bitmap else 0)
        )
    return results
