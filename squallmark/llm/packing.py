"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers.

A block stores each value as a delta from the block's minimum. Deltas are bit-packed at the width
of a chosen percentile, so a few outliers do not increase the width of the whole block. Outliers
are patched from an exception list. All numbers are little-endian::

    minimum u32 | width u8 | exceptions u8 | bytes per patch u8 | low bits of every delta
    | index of each exception u8 | high bits of each exception
"""

from collections.abc import Iterator

import numpy as np

from squallmark.llm.batches import sizes_to_offsets

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the byte size of each block.

    A partial final block is padded by repeating its last value.
    """
    padded = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), mode="edge")
    blocks = padded.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    rank = max(int(np.ceil(BLOCK_VALUES * percentile / 100)) - 1, 0)

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(sorted_blocks[:, rank] - sorted_blocks[:, 0])
    deltas = blocks - sorted_blocks[:, :1]
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["patch"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    patch_sizes = headers["exceptions"] * (1 + headers["patch"].astype(np.int64))
    sizes = _packed_end(headers) + patch_sizes
    starts = sizes_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    data[_byte_offsets(starts, _HEADER_DTYPE.itemsize).ravel()] = headers.view(np.uint8)
    for width, block_ids, offsets in _group_by_bit_width(headers, starts):
        bits = np.unpackbits(deltas[block_ids].view(np.uint8), bitorder="little")
        data[offsets.ravel()] = np.packbits(
            bits.reshape(-1, 32)[:, :width], bitorder="little"
        )

    exception_blocks, index_offsets, patch_offsets = _locate_exceptions(headers, starts)
    data[index_offsets] = np.nonzero(high_bits)[1]
    patches = high_bits[high_bits > 0]
    for byte in range(4):
        has_byte = headers["patch"][exception_blocks] > byte
        data[patch_offsets[has_byte] + byte] = (patches[has_byte] >> 8 * byte) & 0xFF
    return data, sizes


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``, including any padding."""
    headers = data[_byte_offsets(starts, _HEADER_DTYPE.itemsize).ravel()].view(
        _HEADER_DTYPE
    )
    deltas = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width, block_ids, offsets in _group_by_bit_width(headers, starts):
        bits = np.zeros((len(block_ids) * BLOCK_VALUES, 32), np.uint8)
        bits[:, :width] = np.unpackbits(data[offsets], bitorder="little").reshape(
            -1, width
        )
        low_bits = np.packbits(bits, bitorder="little").view("<u4")
        deltas[block_ids] = low_bits.reshape(-1, BLOCK_VALUES)

    exception_blocks, index_offsets, patch_offsets = _locate_exceptions(headers, starts)
    patches = np.zeros(len(exception_blocks), "<u4")
    for byte in range(4):
        has_byte = headers["patch"][exception_blocks] > byte
        patches[has_byte] |= (
            data[patch_offsets[has_byte] + byte].astype("<u4") << 8 * byte
        )
    deltas[exception_blocks, data[index_offsets]] |= (
        patches << headers["width"][exception_blocks]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _packed_end(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        BLOCK_VALUES // 8
    )


def _byte_offsets(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _group_by_bit_width(
    headers: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-zero bit width, its block indices and the offsets of their packed bytes."""
    for width in np.unique(headers["width"][headers["width"] > 0]).tolist():
        block_ids = np.flatnonzero(headers["width"] == width)
        length = width * BLOCK_VALUES // 8
        yield width, block_ids, _byte_offsets(
            starts[block_ids] + _HEADER_DTYPE.itemsize, length
        )


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block and the byte offsets of its stored index and high bits."""
    counts = headers["exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(headers)), counts)
    ordinals = np.arange(len(block_ids)) - sizes_to_offsets(counts)[block_ids]
    base = (starts + _packed_end(headers))[block_ids]
    return (
        block_ids,
        base + ordinals,
        base + counts[block_ids] + ordinals * headers["patch"][block_ids],
    )
