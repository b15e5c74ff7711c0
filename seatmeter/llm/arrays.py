"""Small array routines that the tasks share."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by their total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of some non-negative labels with the places that hold it, both ascending."""
    # NumPy sorts narrow integers in linear time.
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(run_bounds(labels[order])):
        yield int(labels[order[start]]), order[start:stop]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut into lists at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def squeeze(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle. Their bytes are grouped by significance, so small values take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), level=1)


def decompress_ints(data: bytes, dtype: DTypeLike) -> np.ndarray:
    """The integers that :func:`squeeze` was given."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
