"""A cuckoo filter for approximate set membership. It supports deletion and uses about two bytes per digest."""

from array import array
from collections.abc import Collection
from typing import Self

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two candidate buckets of four slots each.

    There are no false negatives, and the false positive rate is below one in 8,000.
    """

    def __init__(self, table: bytes) -> None:
        self._slots = array("H", table)
        self.cells = len(self._slots) // _SLOTS_PER_BUCKET

    @classmethod
    def of(cls, digests: Collection[bytes] = (), cells: int = 16) -> Self:
        """Build a filter from distinct digests, doubling the bucket count ``cells`` (a power of two) until all fit."""
        while True:
            candidate = cls(bytes(2 * _SLOTS_PER_BUCKET * cells))
            if len(digests) <= _SLOTS_PER_BUCKET * cells and all(
                map(candidate.add, digests)
            ):
                return candidate
            cells *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._home(digest)
        return self._find(fingerprint, bucket, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest that is not already in the set.

        Returns False on overflow: a fingerprint has been dropped, and the filter must be rebuilt from its keys.
        """
        fingerprint, bucket = self._home(digest)
        for attempt in range(_MAX_EVICTIONS):
            slot = self._find(_EMPTY_SLOT, bucket, fingerprint)
            if slot is not None:
                self._slots[slot] = fingerprint
                return True
            slot = (
                bucket * _SLOTS_PER_BUCKET + (fingerprint + attempt) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other_cell(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest that is in the set. Removing any other digest could delete a colliding fingerprint."""
        fingerprint, bucket = self._home(digest)
        slot = self._find(fingerprint, bucket, fingerprint)
        if slot is None:
            raise KeyError(digest.hex())
        self._slots[slot] = _EMPTY_SLOT

    def _home(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:8]) % self.cells

    def _other_cell(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % self.cells

    def _find(self, value: int, bucket: int, fingerprint: int) -> int | None:
        """Return the index of a slot holding ``value`` in either candidate bucket of ``fingerprint``, or None."""
        for start in (
            bucket * _SLOTS_PER_BUCKET,
            self._other_cell(bucket, fingerprint) * _SLOTS_PER_BUCKET,
        ):
            if value in self._slots[start : start + _SLOTS_PER_BUCKET]:
                return self._slots.index(value, start)
        return None
