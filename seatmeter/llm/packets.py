"""Compact shuffle that uses a few bytes per word, where one Spark row per word would cost ten times as much.

A task packs all its entries for one destination into a single row. This is only efficient when rows hold many entries,
so each task sends to at most ``FAN_OUT`` destinations. With more shards, entries are regrouped in intermediate stages:
one shuffle supports 256 shards, two support 65,536, and three support 16 million.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from seatmeter.llm.arrays import group_indices_by_label, squeeze, decompress_ints
from seatmeter.llm.tasks import (
    Results,
    Batches,
    batch_by_size,
    map_shards,
    required_shards,
)

PACKET_SCHEMA = "shard int, kind int, hashes binary, steps binary, destinations binary"
FAN_OUT = 256
NUM_KINDS = 4

_ENTRIES_AT_A_TIME = 400_000


class Entries(NamedTuple):
    """A columnar batch of words: position (``place``), fixed-width ``hash``, ``kind`` and destination ``shard``."""

    place: np.ndarray
    hash: np.ndarray
    kind: np.ndarray
    shard: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[Self]) -> Self:
        """Concatenate one or more batches of entries."""
        return cls._make(map(np.concatenate, zip(*batches, strict=True)))

    def at(self, selector: np.ndarray) -> Self:
        """Select entries by index array or boolean mask."""
        return self._make(column[selector] for column in self)


class Route:
    """A shuffle plan for at least ``shards`` shards. Each stage moves an entry to within a stride of its target."""

    def __init__(self, shards: int) -> None:
        self.strides = [1]
        while self.strides[0] * FAN_OUT < shards:
            self.strides.insert(0, self.strides[0] * FAN_OUT)
        self.shards = required_shards(shards, self.strides[0]) * self.strides[0]

    def send(self, entries: Entries) -> Results:
        """Encode entries as ``PACKET_SCHEMA`` rows for the first stage. Must be called inside a Spark task."""
        return _encode_packets(
            entries, self.strides[0], TaskContext.get().partitionId()
        )


def receive(
    packets: DataFrame,
    route: Route,
    task_fn: Callable[[Iterator[Entries]], Results],
    schema: str,
) -> DataFrame:
    """Stream each shard's entries through ``task_fn``, one single-kind packet at a time, in ascending kind order."""
    for stride in route.strides[1:]:
        packets = map_shards(
            packets,
            route.shards,
            partial(_relay, stride=stride),
            PACKET_SCHEMA,
            ["kind"],
        )
    return map_shards(
        packets,
        route.shards,
        lambda _, pieces: task_fn(_decode_packets(pieces)),
        schema,
        ["kind"],
    )


def group_by_kind(
    batches: Iterable[Entries],
) -> Iterator[tuple[int, Iterator[Entries]]]:
    """Group consecutive single-kind batches by kind, skipping empty batches."""
    return groupby(
        (batch for batch in batches if len(batch.place)), lambda batch: batch.kind[0]
    )


def coalesce_entries(batches: Iterable[Entries]) -> Iterator[Entries]:
    """Merge consecutive batches of the same kind into larger batches of bounded size."""
    for _, group in group_by_kind(batches):
        yield from map(
            Entries.joined,
            batch_by_size(group, _ENTRIES_AT_A_TIME, lambda batch: len(batch.place)),
        )


def _relay(station: int, pieces: Batches, stride: int) -> Results:
    for entries in coalesce_entries(_decode_packets(pieces)):
        yield from _encode_packets(entries, stride, station)


def _encode_packets(entries: Entries, stride: int, source_partition: int) -> Results:
    """Serialize entries into packets. Positions are delta-encoded and take little more than a byte each."""
    rows = []
    for label, indices in group_indices_by_label(
        entries.shard // stride * NUM_KINDS + entries.kind
    ):
        batch, (shard_group, kind) = entries.at(indices), divmod(label, NUM_KINDS)
        deltas = squeeze(np.diff(batch.place, prepend=0))
        destinations = squeeze(batch.shard.astype(np.int32))
        rows.append(
            (
                shard_group * stride + source_partition % stride,
                kind,
                batch.hash.tobytes(),
                deltas,
                destinations,
            )
        )
    if rows:
        yield dict(
            zip(
                ("shard", "kind", "hashes", "steps", "destinations"),
                zip(*rows, strict=True),
                strict=True,
            )
        )


def _decode_packets(pieces: Batches) -> Iterator[Entries]:
    for batch in pieces:
        for packet in batch.to_pylist():
            positions = np.cumsum(decompress_ints(packet["steps"], np.int64))
            yield Entries(
                positions,
                hash=np.ndarray(
                    len(positions),
                    f"V{len(packet['hashes']) // len(positions)}",
                    packet["hashes"],
                ),
                kind=np.full(len(positions), packet["kind"], np.int8),
                shard=decompress_ints(packet["destinations"], np.int32),
            )
