"""A distributed count-min sketch for duplicate detection, too large to fit on one machine.

The counters of all sketch rows form one flat array. Each data partition updates only a few of them,
so its sketch is stored sparsely as the indices of its nonzero counters. A ``tally`` over these
indices merges the per-partition sketches and tells each partition which of its counters have
reached two. The full sketch is never held in one place.
"""

from dataclasses import dataclass

import numpy as np

from squallmark.llm.tally import Counted, decode_integers, encode_integers


@dataclass(frozen=True)
class SparseSketch:
    """Sketch dimensions: ``depth`` rows of ``width`` counters."""

    width: int
    depth: int

    def __post_init__(self):
        if min(self.width, self.depth) < 1 or self.width * self.depth > 2**62:
            raise ValueError("a sketch needs counters, and at most 2 ** 62 of them")

    def touched(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return counter indices for a partition's 64-bit ``hashes`` and a mask of counts > 1."""
        indices, counts = np.unique(self._counters(hashes), return_counts=True)
        return indices, counts > 1

    def seems_repeated(self, hashes: np.ndarray, is_repeated: np.ndarray) -> np.ndarray:
        """Flag items whose minimum count is at least two, given that mask per ``touched`` counter.

        Counters can only overestimate, so there are no false negatives.
        """
        inverse_indices = Counted.of(self._counters(hashes)).which
        return is_repeated[inverse_indices].reshape(self.depth, -1).all(axis=0)

    def shard_of(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        """Range-partition counter indices into equal-width shards."""
        return keys // -(-self.width * self.depth // n_shards)

    def write(self, keys: np.ndarray, is_repeated: np.ndarray) -> bytes:
        """Serialize the first counter index, then index deltas, each packed with a repeat flag."""
        entries = is_repeated.astype(np.int64)
        entries[1:] += 2 * (keys[1:] - keys[:-1])
        return keys[:1].astype("<i8").tobytes() + encode_integers(entries)

    def read(self, payload: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize the counter indices and repeat flags encoded by ``write``."""
        first_key = int.from_bytes(payload[:8], "little")
        entries = decode_integers(payload[8:])
        return first_key + (entries >> 1).cumsum(), entries & 1 == 1

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Compute each item's counter index per row by double hashing, in row-major order."""
        stride = hashes >> np.uint64(32) | hashes << np.uint64(32)
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return (
            (rows * width + (hashes + rows * stride) % width).astype(np.int64).ravel()
        )
