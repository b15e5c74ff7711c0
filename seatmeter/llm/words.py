"""Vectorized word tokenization for a batch of texts, without allocating a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from seatmeter.llm.arrays import lengths_to_offsets, concat_ranges

# Words are delimited by spaces and by the control characters from tab to carriage return.
WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Translation tables for ``bytes.translate``.
PRESERVE_CASE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWER_CASE = PRESERVE_CASE.lower()

_SPACE = ord(" ")


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across all texts.

    ``translation_table`` is applied to each byte first; bytes that it maps to a space are word delimiters.

    Attributes:
        data: The bytes of all words, each followed by one space.
        starts: The offset of each word in ``data``, followed by the length of ``data``.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = PRESERVE_CASE
    ) -> None:
        padded = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = padded != _SPACE
        word_offsets = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        self.data = padded[1:][in_word[1:] | in_word[:-1]]
        self.starts = np.append(0, np.flatnonzero(self.data == _SPACE) + 1)
        self.bounds = np.searchsorted(
            word_offsets, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def to_arrow(self) -> pa.BinaryArray:
        """Return all words as a single Arrow array."""
        offsets = (self.starts - np.arange(len(self.starts))).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data[self.data != _SPACE]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def phrases(
        self, start_indices: np.ndarray, widths: int | np.ndarray
    ) -> Iterator[bytes]:
        """Return the space-joined n-grams of ``widths`` words that start at the given word indices."""
        starts = self.starts[start_indices]
        stops = self.starts[start_indices + widths] - 1
        return map(
            self.data.tobytes().__getitem__,
            map(slice, memoryview(starts), memoryview(stops)),
        )


def word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset of each word in the original text."""
    in_word = np.frombuffer(b" " + text.translate(PRESERVE_CASE), np.uint8) != _SPACE
    return np.flatnonzero(in_word[1:] & ~in_word[:-1])
