"""Exchange clustering: assign words to classes to maximize the likelihood of a class bigram model.

With ``f(x) = x log x``, the objective is the sum of ``f`` over all class pair counts, minus twice its sum over all
class counts. Each step sends the current assignments to the tasks, which find the best class for a subset of the words.
Simultaneous moves can conflict, so a step that does not improve the likelihood is rolled back and its words are
retried in two halves (following Uszkoreit and Brants, 2008). A sweep ends once every word has been evaluated.
"""

import logging
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from seatmeter.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    group_indices_by_label,
    run_bounds,
    squeeze,
    decompress_ints,
)
from seatmeter.llm.tasks import (
    Results,
    Batches,
    batch_by_size,
    map_partitions,
    map_shards,
    map_batches,
    required_shards,
    shuffle_partitions,
    stored,
)
from seatmeter.session import default_settings

# Unit 0 marks the boundary between texts and is the only member of class 0.
BOUNDARY = 0
PAIR_PACKET_SCHEMA = "shard int, steps binary, counts binary"

_CELLS_PER_SHARD = 2**21
_MIN_SHARDS = 256
_CELLS_PER_MERGE = 500_000
_PAIRS_PER_FLUSH = 1_000_000
_SMALL_COUNT = 2
_SIDES = ("after", "before")
# Each block holds an entire record batch, so Spark must not read thousands of blocks at a time.
_BLOCK_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


class PairCounter:
    """Sharded bigram counter. Each shard aggregates the nonzero cells in the matrix rows and columns of its units."""

    def __init__(self, n_units: int, max_pairs: int) -> None:
        self.units = n_units
        self.shards = min(
            n_units,
            max(
                _MIN_SHARDS, required_shards(len(_SIDES) * max_pairs, _CELLS_PER_SHARD)
            ),
        )

    def packets(self, sequences: Iterator[np.ndarray]) -> Results:
        """Yield partial neighbour counts for the unit sequences as ``PAIR_PACKET_SCHEMA`` rows."""
        pairs = (sequence[:-1] * self.units + sequence[1:] for sequence in sequences)
        for pending in batch_by_size(pairs, _PAIRS_PER_FLUSH):
            yield from self._flush(np.concatenate(pending))

    def combined(self, salted_shard: int, packets: Batches) -> Results:
        """Merge all packets of a salted shard (a shard ID plus a multiple of ``shards``) into one packet."""
        yield self._rows([(salted_shard % self.shards, *self._sums(packets))])

    def neighbours(self, shard: int, packets: Batches) -> Results:
        """Aggregate all packets of a shard into one row of neighbour counts per unit."""
        shard_units, (cells, counts) = np.arange(
            shard, self.units, self.shards
        ), self._sums(packets)
        row, sides, neighbour = np.unravel_index(
            cells, (len(shard_units), len(_SIDES), self.units)
        )
        result = {"unit": shard_units}
        for side, name in enumerate(_SIDES):
            mask = sides == side
            offsets = lengths_to_offsets(
                np.bincount(row[mask], minlength=len(shard_units))
            )
            result |= {
                name: to_list_array(offsets, neighbour[mask]),
                f"{name}_counts": to_list_array(offsets, counts[mask]),
            }
        yield result

    @staticmethod
    def _sums(packets: Batches) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct cell indices in the packets, in ascending order, and their total counts."""
        partials = (
            (
                np.cumsum(decompress_ints(packet["steps"], np.int64)),
                decompress_ints(packet["counts"], np.int64),
            )
            for batch in packets
            for packet in batch.to_pylist()
        )
        cells = counts = np.zeros(0, np.int64)
        for pending in batch_by_size(
            partials, _CELLS_PER_MERGE, lambda partial: len(partial[0])
        ):
            cells, counts = map(
                np.concatenate, zip((cells, counts), *pending, strict=True)
            )
            order = np.argsort(cells, kind="stable")
            starts = run_bounds(cells[order])[:-1]
            cells = cells[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
        return cells, counts

    def _flush(self, pairs: np.ndarray) -> Results:
        for side in range(len(_SIDES)):
            if side:
                pairs = pairs % self.units * self.units + pairs // self.units
            pairs.sort()
            bounds = run_bounds(pairs)
            unit, neighbour = np.divmod(pairs[bounds[:-1]], self.units)
            cells, counts = (
                unit // self.shards * len(_SIDES) + side
            ) * self.units + neighbour, np.diff(bounds)
            yield self._rows(
                [
                    (shard, cells[indices], counts[indices])
                    for shard, indices in group_indices_by_label(unit % self.shards)
                ]
            )

    @staticmethod
    def _rows(packets: list[tuple[int, np.ndarray, np.ndarray]]) -> dict:
        return {
            "shard": [shard for shard, _, _ in packets],
            "steps": [squeeze(np.diff(cells, prepend=0)) for _, cells, _ in packets],
            "counts": [squeeze(counts) for _, _, counts in packets],
        }


def count_neighbours(
    texts: DataFrame,
    to_units: Callable[[pa.RecordBatch], np.ndarray],
    n_units: int,
    max_pairs: int = 0,
) -> DataFrame:
    """Return the units ``after`` and ``before`` each ``unit``, with their ``after_counts`` and ``before_counts``.

    ``to_units`` converts a batch of ``texts`` to a single sequence of units, with the boundary unit around every text.
    ``max_pairs`` is an estimated upper bound on the number of distinct pairs, used only to choose the shard count.
    """
    counter = PairCounter(n_units, max_pairs)
    packets = map_partitions(
        texts,
        lambda batches: counter.packets(map(to_units, batches)),
        PAIR_PACKET_SCHEMA,
    )
    # The shard count depends only on the input. With more partitions than shards, salt the shards and pre-aggregate.
    n_salts = required_shards(shuffle_partitions(texts.sparkSession), counter.shards)
    if n_salts > 1:
        salted = packets.withColumn(
            "shard", col("shard") + spark_partition_id() % n_salts * counter.shards
        )
        packets = map_shards(
            salted, n_salts * counter.shards, counter.combined, PAIR_PACKET_SCHEMA
        )
    schema = ", ".join(
        [
            "unit int",
            *(f"{side} array<int>, {side}_counts array<long>" for side in _SIDES),
        ]
    )
    return map_shards(packets, counter.shards, counter.neighbours, schema)


def exchange(
    neighbours: DataFrame, n_units: int, n_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram counts, clustering from an initial round-robin assignment.

    Stops when a sweep over all units improves the log-likelihood by no more than ``tolerance`` per token.
    """
    splits = np.array_split(np.random.default_rng(0).permutation(n_units), 2)
    in_first_half = np.zeros(n_units, bool)
    in_first_half[splits[0]] = True

    def to_blocks(batch: pa.RecordBatch) -> Results:
        mask = in_first_half[batch["unit"].to_numpy()]
        yield {
            "first": [_serialize_block(batch.filter(mask))],
            "second": [_serialize_block(batch.filter(~mask))],
        }

    # Each step processes one half of the units, so store the halves in separate columns to allow column pruning.
    all_blocks = stored(
        map_batches(neighbours, to_blocks, "first binary, second binary"), "neighbours"
    )
    halves = [
        (all_blocks.select(all_blocks[name].alias("block")), split)
        for name, split in zip(all_blocks.columns, splits, strict=True)
    ]
    classes = np.append(BOUNDARY, np.arange(n_units - 1) % (n_classes - 1) + 1).astype(
        np.min_scalar_type(n_classes)
    )
    pair_counts = sum(
        count_class_pairs(blocks, classes, n_classes) for blocks, _ in halves
    )
    while True:
        previous_likelihood = log_likelihood(pair_counts)
        classes, pair_counts = _sweep(halves, classes, pair_counts)
        gain = (log_likelihood(pair_counts) - previous_likelihood) / max(
            pair_counts.sum(), 1
        )
        logging.getLogger(__name__).info(
            "A sweep over %d units gained %.6f per token", n_units, gain
        )
        if gain <= tolerance:
            return classes, pair_counts


def count_class_pairs(
    blocks: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count how often a word of each class (row) is followed by a word of each class (column)."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _sum_by_class(
            _neighbour_class_counts(batch, "after", classes, n_classes),
            classes[batch["unit"].to_numpy()],
        )

    return _sum_pair_counts(blocks, count_batch, n_classes)


def pair_count_deltas(
    blocks: DataFrame, classes: np.ndarray, new_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Compute the change in :func:`count_class_pairs` from ``classes`` to ``new_classes``, using only reassigned units.

    The second unit of each pair is updated before the first, so pairs in which both move are counted correctly.
    """

    def compute_batch_deltas(batch: pa.RecordBatch) -> np.ndarray:
        units = batch["unit"].to_numpy()
        batch = batch.filter(classes[units] != new_classes[units])
        old, new = (
            assignment[batch["unit"].to_numpy()]
            for assignment in (classes, new_classes)
        )
        after = _neighbour_class_counts(batch, "after", new_classes, n_classes)
        before = _neighbour_class_counts(batch, "before", classes, n_classes)
        return (
            _sum_by_class(after, new)
            - _sum_by_class(after, old)
            + (_sum_by_class(before, new) - _sum_by_class(before, old)).T
        )

    return _sum_pair_counts(blocks, compute_batch_deltas, n_classes)


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return float(_xlogx(pair_counts).sum() - 2 * _xlogx(pair_counts.sum(axis=1)).sum())


def move_gains(
    pair_counts: np.ndarray,
    current_class: ArrayLike,
    after: ArrayLike,
    before: ArrayLike,
    self_loops: ArrayLike,
) -> np.ndarray:
    """Return the log-likelihood gain of moving a unit from ``current_class`` to each class, with other units fixed.

    ``after`` and ``before`` are its neighbour counts by class, and ``self_loops`` is how often it follows itself.
    Also accepts multiple units, one per row.
    """
    shape = np.shape(after)
    current_class = np.atleast_1d(current_class)
    self_loops = np.atleast_1d(self_loops)
    after, before = (np.array(side, np.float64, ndmin=2) for side in (after, before))
    current_idx = (np.arange(len(current_class)), current_class)
    frequency = after.sum(axis=1)
    after[current_idx] -= self_loops
    before[current_idx] -= self_loops
    gains = _xlogx_delta(
        pair_counts.diagonal() + after, before + self_loops[:, None]
    ) - _xlogx_delta(pair_counts.diagonal(), before)
    gains -= 2 * _xlogx_delta(pair_counts.sum(axis=1), frequency[:, None])
    # Counts for the current class, excluding the unit itself.
    within_class = (
        pair_counts[current_class, current_class]
        - after[current_idx]
        - before[current_idx]
        - self_loops
    )
    class_total = pair_counts.sum(axis=1)[current_class] - frequency
    current_row = pair_counts[current_class] - after
    current_column = pair_counts.T[current_class] - before
    current_row[current_idx] = current_column[current_idx] = within_class
    gains[current_idx] = _xlogx_delta(
        within_class + after[current_idx], before[current_idx] + self_loops
    ) - _xlogx_delta(within_class, before[current_idx])
    gains[current_idx] -= 2 * _xlogx_delta(class_total, frequency)
    for counts, increments, same_side, opposite_side in (
        (pair_counts.T, after, current_row, current_column),
        (pair_counts, before, current_column, current_row),
    ):
        side_gains = np.zeros_like(gains)
        rows = np.flatnonzero(increments[current_idx])
        side_gains[rows] = _xlogx_delta(
            opposite_side[rows], increments[current_idx][rows, None]
        )
        terms = _xlogx(counts.T)[current_class]
        terms[current_idx] = _xlogx(within_class + increments[current_idx])
        baseline_gain = (terms - _xlogx(same_side)).sum(axis=1)
        increments[current_idx] = 0
        side_gains += _sum_xlogx_deltas(np.ascontiguousarray(counts), increments)
        side_gains[current_idx] = baseline_gain
        gains += side_gains
    return (gains - gains[current_idx][:, None]).reshape(shape)


def _sum_xlogx_deltas(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """For each row ``i`` of ``increments``, sum ``_xlogx_delta(counts[j], increments[i, j])`` over all ``j``.

    Most increments take a few small values, so each distinct delta is computed once. The smallest use matrix products.
    """
    total = sum(
        (increments == amount).astype(np.float64) @ _xlogx_delta(counts, amount)
        for amount in range(1, _SMALL_COUNT + 1)
    )
    columns, rows = np.nonzero(increments.T > _SMALL_COUNT)
    unique_keys, inverse = np.unique(
        increments[rows, columns].astype(np.int64) * len(counts) + columns,
        return_inverse=True,
    )
    amounts, count_rows = np.divmod(unique_keys, len(counts))
    deltas = _xlogx(counts[count_rows] + amounts[:, None])
    deltas -= _xlogx(counts)[count_rows]
    for start, stop in pairwise(run_bounds(columns)):
        total[rows[start:stop]] += deltas[inverse[start:stop]]
    return total


def _sweep(
    halves: list[tuple[DataFrame, np.ndarray]],
    classes: np.ndarray,
    pair_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass over all units and return the updated classes and pair counts. Each half is ``(blocks, units)``."""
    pending = list(halves)
    while pending:
        (blocks, candidates), is_candidate = pending.pop(), np.zeros(len(classes), bool)
        is_candidate[candidates] = True
        new_classes = _best_classes(blocks, classes, pair_counts, is_candidate)
        moved_units = candidates[new_classes[candidates] != classes[candidates]]
        new_pair_counts = (
            pair_counts
            + pair_count_deltas(blocks, classes, new_classes, len(pair_counts))
            if len(moved_units)
            else pair_counts
        )
        if log_likelihood(new_pair_counts) > log_likelihood(pair_counts):
            classes = new_classes
            pair_counts = new_pair_counts
        elif len(moved_units) > 1:
            pending += [(blocks, subset) for subset in np.array_split(moved_units, 2)]
    return classes, pair_counts


def _best_classes(
    blocks: DataFrame,
    classes: np.ndarray,
    pair_counts: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    def propose_moves(batch: pa.RecordBatch) -> dict:
        units = batch["unit"].to_numpy()
        mask = (
            is_candidate[units]
            & (units != BOUNDARY)
            & (batch["after"].value_lengths().to_numpy() > 0)
        )
        after, before = (
            _neighbour_class_counts(batch, side, classes, len(pair_counts))[mask]
            for side in _SIDES
        )
        units = units[mask]
        self_loops = batch["loops"].to_numpy()[mask]
        gains = move_gains(pair_counts, classes[units], after, before, self_loops)[
            :, 1:
        ]
        is_better = gains.max(axis=1) > 1e-6
        return {"unit": units[is_better], "best": 1 + gains.argmax(axis=1)[is_better]}

    proposals = map_partitions(
        blocks,
        lambda batches: map(propose_moves, _deserialize_blocks(batches)),
        "unit int, best int",
    )
    with default_settings(blocks.sparkSession, _BLOCK_SETTINGS):
        moves = proposals.toArrow()
    new_classes = classes.copy()
    new_classes[moves["unit"].to_numpy()] = moves["best"].to_numpy()
    return new_classes


def _sum_pair_counts(
    blocks: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], n_classes: int
) -> np.ndarray:
    """Apply ``count_fn`` to each block and sum the resulting class pair matrices."""

    def sum_partition(batches: Batches) -> Results:
        total = sum(
            map(count_fn, _deserialize_blocks(batches)),
            np.zeros((n_classes, n_classes)),
        )
        yield {"counts": [squeeze(total.astype(np.int64).ravel())]}

    with default_settings(blocks.sparkSession, _BLOCK_SETTINGS):
        partial_sums = map_partitions(blocks, sum_partition, "counts binary").collect()
    totals = sum(
        (decompress_ints(row.counts, np.int64) for row in partial_sums),
        np.zeros(n_classes**2),
    )
    return totals.reshape(n_classes, n_classes)


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch of neighbour rows to one binary value, so Spark does not convert every number on each read.

    Adds a ``loops`` column with the number of times each unit follows itself.
    """
    row, neighbour, counts = _neighbour_entries(batch, "after")
    self_loops = np.bincount(
        row, counts * (neighbour == batch["unit"].to_numpy()[row]), len(batch)
    )
    batch = batch.append_column("loops", pa.array(self_loops))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(batches: Batches) -> Batches:
    """Deserialize each block and yield the non-empty record batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"].to_pylist():
            yield from filter(len, pa.ipc.open_stream(block, options=options))


def _neighbour_entries(
    batch: pa.RecordBatch, side: str, row_width: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    neighbours = batch[side]
    row = np.repeat(
        np.arange(len(batch)) * row_width, neighbours.value_lengths().to_numpy()
    )
    return (
        row,
        neighbours.flatten().to_numpy(),
        batch[f"{side}_counts"].flatten().to_numpy(),
    )


def _neighbour_class_counts(
    batch: pa.RecordBatch, side: str, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count each unit's neighbours on the given side by class."""
    cells, neighbour, counts = _neighbour_entries(batch, side, row_width=n_classes)
    cells += classes.take(neighbour)
    return np.bincount(cells, counts, len(batch) * n_classes).reshape(-1, n_classes)


def _sum_by_class(neighbour_counts: np.ndarray, unit_classes: np.ndarray) -> np.ndarray:
    """Sum the per-unit rows of ``neighbour_counts``, grouped by ``unit_classes``."""
    n_classes = neighbour_counts.shape[1]
    cells = unit_classes.astype(np.int64)[:, None] * n_classes + np.arange(n_classes)
    return np.bincount(cells.ravel(), neighbour_counts.ravel(), n_classes**2).reshape(
        n_classes, n_classes
    )


def _xlogx_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _xlogx(counts + increments) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    np.log(terms, out=terms)
    terms *= counts
    return terms
