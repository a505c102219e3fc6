"""Utilities for processing Arrow text batches within a task using bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD_BYTE = np.ones(256, dtype=bool)
_IS_WORD_BYTE[list(b" \t\n\v\f\r")] = False


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most one item."""
    _, starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // target_size, return_index=True
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(
    texts: pa.Array, target_size: int, min_size: int = 0
) -> Iterator[slice]:
    """Return slices of about ``target_size`` bytes, counting each text as at least ``min_size``."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().clip(min_size), target_size
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordIndex:
    """Index of words split on ASCII whitespace, numbered consecutively across a batch of texts."""

    def __init__(self, texts: pa.Array):
        newline, separator = (pa.scalar(text, texts.type) for text in ("\n", ""))
        lines = pc.binary_join_element_wise(texts.fill_null(""), newline, separator)
        self.data, self.text_offsets = flatten_bytes(lines)
        self._in_word = _IS_WORD_BYTE[self.data]
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first_word = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first_word)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def window_starts(self, length: int | np.ndarray) -> np.ndarray:
        """Return the word indices at which a window of ``length`` words fits within its text."""
        remaining_words = self.first_word[self.owner + 1] - np.arange(len(self.owner))
        return np.flatnonzero(remaining_words >= length)

    def hashed(
        self,
        starts: np.ndarray,
        length: int | np.ndarray,
        hash_function: Callable[[bytes], int | bytes],
        dtype: str,
    ) -> np.ndarray:
        """Hash the ``length`` words from each word index in ``starts``, joined by single spaces."""
        byte_mask = self._in_word.copy()
        byte_mask[self.ends] = True
        normalized = np.where(self._in_word, self.data, np.uint8(ord(" ")))[
            byte_mask
        ].tobytes()
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        spans = zip(
            memoryview(offsets[starts]), memoryview(offsets[starts + length] - 1)
        )
        hashes = (hash_function(normalized[start:end]) for start, end in spans)
        return np.fromiter(hashes, dtype, len(starts))
