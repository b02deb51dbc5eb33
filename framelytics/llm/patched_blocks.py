"""Vectorized patched frame-of-reference (PFOR) encoding of token ids.

The scheme is from Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block holds 128 ids:

    header      the minimum id, the bit width, the number of exceptions, the bytes per exception
    planes      one 16-byte bit plane per bit of the width, over each id's delta from the minimum
    positions   one byte per exception (an id whose delta does not fit the bit width)
    overflows   the bits of each exception above the bit width, little-endian
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from framelytics.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

IDS_PER_BLOCK = 128
PERCENTILE = 90

HEADER = np.dtype(
    [
        ("lowest", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("overflow_bytes", "u1"),
    ]
)
_PLANE_BYTES = IDS_PER_BLOCK // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a mask that selects the first ``counts[i]`` elements of row ``i``."""
    return np.arange(n_columns) < counts[:, None]


def encode_blocks(
    ids: np.ndarray, percentile: int = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the encoded bytes and the block offsets.

    Each block's bit width fits ``percentile`` percent of its ids. The last block is padded with its last id.
    """
    blocks = (
        np.append(ids, ids[-1:].repeat(-ids.size % IDS_PER_BLOCK))
        .astype("<u4")
        .reshape(-1, IDS_PER_BLOCK)
    )
    min_ids = blocks.min(axis=1)
    deltas = blocks - min_ids[:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    width = _bit_length(
        sorted_deltas[:, max(-(-percentile * IDS_PER_BLOCK // 100) - 1, 0)]
    )
    overflow_bytes = (_bit_length(sorted_deltas[:, -1]) - width + 7) // 8

    planes = np.empty((len(blocks), width.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(deltas & (1 << bit) != 0, axis=1)
    overflows = (deltas >> width.astype("<u4")[:, None]).astype("<u4", copy=False)
    block_idx, positions = np.nonzero(overflows)
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))
    overflow_data = overflows[block_idx, positions].view(np.uint8).reshape(-1, 4)

    sections = (
        (
            np.rec.fromarrays([min_ids, width, n_exceptions, overflow_bytes], HEADER),
            np.ones(len(blocks), int),
        ),
        (planes[_prefix_mask(width, planes.shape[1])].ravel(), width * _PLANE_BYTES),
        (positions.astype(np.uint8), n_exceptions),
        (
            overflow_data[_prefix_mask(overflow_bytes[block_idx], 4)],
            n_exceptions * overflow_bytes,
        ),
    )
    columns = [
        binary_column(values, lengths_to_offsets(counts)) for values, counts in sections
    ]
    return get_bytes_and_offsets(pc.binary_join_element_wise(*columns, b""))


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` and return all their ids."""
    headers = data[starts[:, None] + np.arange(HEADER.itemsize)].ravel().view(HEADER)
    width, n_exceptions, overflow_bytes = (
        headers[name].astype(np.int64) for name in HEADER.names[1:]
    )
    plane_starts = starts + HEADER.itemsize
    position_starts = plane_starts + width * _PLANE_BYTES

    planes = np.zeros((starts.size, width.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(width, planes.shape[1])] = data[
        concat_ranges(plane_starts, width * _PLANE_BYTES)
    ].reshape(-1, _PLANE_BYTES)
    ids = np.zeros((starts.size, IDS_PER_BLOCK), "<u4")
    for bit in reversed(range(planes.shape[1])):
        ids <<= 1
        ids |= np.unpackbits(planes[:, bit], axis=1)

    block_idx = np.repeat(np.arange(starts.size), n_exceptions)
    overflow_data = np.zeros((block_idx.size, 4), np.uint8)
    overflow_data[_prefix_mask(overflow_bytes[block_idx], 4)] = data[
        concat_ranges(position_starts + n_exceptions, n_exceptions * overflow_bytes)
    ]
    ids[block_idx, data[concat_ranges(position_starts, n_exceptions)]] |= (
        overflow_data.ravel().view("<u4") << headers["width"][block_idx]
    )
    ids += headers["lowest"][:, None]
    return ids.ravel()
