"""Pack documents into as few training sequences as possible, splitting only those longer than one sequence.

Document pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A partition whose sequence
count meets its lower bound is provably optimal. Partitions that exceed their bound pool the documents of their unfilled
sequences and repack them. Bin packing uses only the lengths; tokens are shuffled once, at the end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from seatmeter.llm.bins import best_fit_decreasing, lower_bound, offsets
from seatmeter.llm.documents import unwrap_documents, utf8
from seatmeter.llm.tasks import (
    Results,
    Batches,
    map_partitions,
    map_shards,
    map_batches,
    required_shards,
    share,
    stored,
)
from seatmeter.llm.tokenization import Tokenizer

SEQUENCE_LENGTH = 4096
SEPARATOR_ID = 1
PIECES_PER_PARTITION = 20_000

_PARTITIONS_PER_EXCHANGE = 8
_PARTITION_SCHEMA = "partition long, n_sequences long, lower_bound long, items array<long>, lengths array<long>, bins array<long>"


@dataclass(frozen=True)
class PackingResult:
    """The result of :func:`pack`.

    Attributes:
        pieces: The input rows with ``sequence_id`` and ``offset`` added, overwriting any columns of those names.
        certificates: ``n_sequences`` and its ``lower_bound`` for each ``partition``. If the two are equal, that
            partition is packed optimally. The upper 32 bits of a sequence id hold its partition id.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Assemble pieces from :func:`tokenize_and_split` into packed ``ids`` and ``documents`` per ``sequence_id``."""
        parts = sort_array(
            collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
        ).alias("parts")
        return (
            self.pieces.filter("sequence_id IS NOT NULL")
            .groupBy("sequence_id")
            .agg(parts)
            .select(
                "sequence_id",
                aggregate(
                    "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
                ).alias("ids"),
                transform("parts", lambda part: part.dropFields("ids")).alias(
                    "documents"
                ),
            )
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each full ``text``, append the separator, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32 token ids).
    A null or empty text produces only the separator. Duplicate rows and rows with null ids are processed normally, and
    other columns are ignored.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)
    separator = separator_id.to_bytes(4, "little")

    def tokenize_batch(batch: pa.RecordBatch) -> Results:
        pieces = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(),
            broadcast_tokenizer.value.encode(batch["text"]),
            strict=True,
        ):
            token_bytes = encoded.values.to_numpy().astype("<u4").tobytes() + separator
            for piece_index, start in enumerate(
                range(0, len(token_bytes) // 4, capacity)
            ):
                piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
                pieces.append(
                    (doc_id, piece_index, start, len(piece_bytes) // 4, piece_bytes)
                )
        yield dict(
            zip(
                ("doc_id", "piece", "start", "length", "ids"),
                zip(*pieces, strict=True),
                strict=True,
            )
        )

    texts_df = docs.select(col("doc_id").cast("long"), utf8().alias("text"))
    return map_batches(
        texts_df,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchanges: int = 3,
) -> PackingResult:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity`` tokens, with contiguous offsets.

    Each row is a separate piece, including duplicates. Rows whose length is null or outside 1 to ``capacity`` get a
    null ``sequence_id`` and ``offset``. Partitions above their lower bound are repacked together for up to
    ``exchanges`` rounds, which never increases the sequence count. Pieces of equal length are placed in read order,
    other columns pass through, and empty input returns no rows.
    """
    indexed_df = pieces.select(
        monotonically_increasing_id().alias("item"), struct("*").alias("document")
    )
    indexed_df = stored(indexed_df, "pieces")
    items_df = indexed_df.select(
        "item", col("document.length").cast("long").alias("length")
    )
    items_df = items_df.filter(col("length").between(1, capacity))
    n_shards = required_shards(items_df.count(), pieces_per_partition)
    sharded_df = items_df.withColumn("shard", pmod(xxhash64("item"), lit(n_shards)))
    partitions_df = stored(
        map_shards(
            sharded_df,
            n_shards,
            partial(_pack_partition, capacity=capacity),
            _PARTITION_SCHEMA,
            ["item"],
        ),
        "packed",
    )

    for attempt in range(exchanges):
        above_bound_df = partitions_df.filter("n_sequences > lower_bound")
        if (n_above_bound := above_bound_df.count()) < 2:
            break
        n_shards = required_shards(n_above_bound, _PARTITIONS_PER_EXCHANGE)
        sharded_df = above_bound_df.withColumn(
            "shard", pmod(xxhash64("partition", lit(attempt)), lit(n_shards))
        )
        repacked_df = map_shards(
            sharded_df,
            n_shards,
            partial(_repack_unfilled_bins, capacity=capacity),
            _PARTITION_SCHEMA,
            ["partition"],
        )
        partitions_df = partitions_df.filter("n_sequences = lower_bound").union(
            stored(repacked_df, "repacked")
        )

    placements_df = map_partitions(
        partitions_df, _emit_placements, "item long, sequence_id long, offset long"
    )
    packed_df = unwrap_documents(
        indexed_df.join(placements_df, "item", "left"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )
    return PackingResult(
        packed_df, partitions_df.select("partition", "n_sequences", "lower_bound")
    )


class _Bins(NamedTuple):
    """Items with their lengths and bin assignments. Bin ids are contiguous and start at 0."""

    items: np.ndarray
    lengths: np.ndarray
    bins: np.ndarray

    @classmethod
    def packed(cls, items: np.ndarray, lengths: np.ndarray, capacity: int) -> Self:
        return cls(items, lengths, best_fit_decreasing(lengths, capacity))

    def loads(self) -> np.ndarray:
        return np.bincount(self.bins, self.lengths)

    def only(self, bin_ids: np.ndarray) -> Self:
        mask = np.isin(self.bins, bin_ids)
        renumbered = np.unique(self.bins[mask], return_inverse=True)[1]
        return self._make((self.items[mask], self.lengths[mask], renumbered))

    def plus(self, other: Self) -> Self:
        shifted = other._replace(bins=other.bins + len(self.loads()))
        return self._make(map(np.concatenate, zip(self, shifted, strict=True)))

    def certified(self, partition: int, capacity: int) -> dict:
        row = {
            "n_sequences": len(self.loads()),
            "lower_bound": lower_bound(self.lengths, capacity),
            **self._asdict(),
        }
        return {"partition": [partition]} | {
            name: [value] for name, value in row.items()
        }


def _read(partitions: Batches) -> Iterator[tuple[int, _Bins]]:
    for batch in partitions:
        for row_index, partition in enumerate(batch["partition"].to_pylist()):
            yield partition, _Bins(
                *(batch[name][row_index].values.to_numpy() for name in _Bins._fields)
            )


def _pack_partition(partition: int, pieces: Batches, capacity: int) -> Results:
    items = pa.concat_batches(list(pieces))
    yield _Bins.packed(
        items["item"].to_numpy(), items["length"].to_numpy(), capacity
    ).certified(partition, capacity)


def _repack_unfilled_bins(_: int, partitions: Batches, capacity: int) -> Results:
    """Pool the unfilled bins of several partitions, repack their items, and redistribute the bins.

    The fullest bins are assigned first, concentrating slack in the last partition so the others can meet their bounds.
    """
    packings = dict(_read(partitions))
    unfilled_ids = {
        partition: np.flatnonzero(packing.loads() < capacity)
        for partition, packing in packings.items()
    }
    pool = _Bins(*np.empty((3, 0), np.int64))
    for partition, packing in packings.items():
        pool = pool.plus(packing.only(unfilled_ids[partition]))
    pool = min(
        _Bins.packed(pool.items, pool.lengths, capacity),
        pool,
        key=lambda bins: len(bins.loads()),
    )
    ids_by_load = np.argsort(-pool.loads(), kind="stable")
    for partition, packing in packings.items():
        assigned_ids, ids_by_load = np.split(
            ids_by_load, [len(unfilled_ids[partition])]
        )
        full_bins = packing.only(np.flatnonzero(packing.loads() == capacity))
        yield full_bins.plus(pool.only(assigned_ids)).certified(partition, capacity)


def _emit_placements(partitions: Batches) -> Results:
    for partition, packing in _read(partitions):
        yield {
            "item": packing.items,
            "sequence_id": partition << 32 | packing.bins,
            "offset": offsets(packing.lengths, packing.bins),
        }
