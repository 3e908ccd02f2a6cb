"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., ICDE 2006).

Ids are encoded in blocks of 128, as deltas from the block minimum. The bit width is chosen to fit
90% of the deltas; the high bits of the rest are stored in an exception list.

    minimum      4 bytes, little-endian
    width        1 byte
    exceptions   1 byte, the exception count
    patch bytes  1 byte, the number of bytes needed for the largest exception's high bits
    low bits     one 16-byte bit plane per bit of width, lowest first: that bit of all 128 ids
    positions    1 byte per exception
    patches      one byte plane per patch byte, lowest first: that byte of all exceptions

An index of block offsets lets a reader decode any block independently. The last block is padded
with copies of the last id.
"""

from __future__ import annotations

import numpy as np

from tallyflow.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 128
PERCENTILE = 90
MAX_EXCEPTIONS = IDS_PER_BLOCK * (100 - PERCENTILE) // 100
PLANE_BYTES = IDS_PER_BLOCK // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _stored_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return masks of the bytes each block stores of its padded header, low bits, positions and patches."""
    plane_mask = np.arange(headers["width"].max()) < headers["width"][:, None]
    position_mask = np.arange(MAX_EXCEPTIONS) < headers["exceptions"][:, None]
    patch_masks = [
        position_mask & (byte < headers["patch_bytes"][:, None]) for byte in range(4)
    ]
    header_mask = np.ones((len(headers), HEADER_DTYPE.itemsize), bool)
    return [
        header_mask,
        plane_mask.repeat(PLANE_BYTES, axis=1),
        position_mask,
        np.hstack(patch_masks),
    ]


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array of ids, returning the data and the byte offset of each block."""
    blocks = np.pad(ids.astype("u4"), (0, -len(ids) % IDS_PER_BLOCK), "edge").reshape(
        -1, IDS_PER_BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = minimum = sorted_blocks[:, 0]
    headers["width"] = _bit_length(sorted_blocks[:, -1 - MAX_EXCEPTIONS] - minimum)
    deltas = blocks - minimum[:, None]

    high_bits = deltas >> headers["width"][:, None]
    block_idx, position = np.nonzero(high_bits)
    headers["exceptions"] = exception_counts = np.bincount(
        block_idx, minlength=len(blocks)
    )
    exception_idx = (
        np.arange(len(block_idx)) - lengths_to_offsets(exception_counts)[block_idx]
    )
    positions = np.zeros((len(blocks), MAX_EXCEPTIONS), np.uint8)
    patches = np.zeros((len(blocks), MAX_EXCEPTIONS), np.uint32)
    positions[block_idx, exception_idx], patches[block_idx, exception_idx] = (
        position,
        high_bits[block_idx, position],
    )
    headers["patch_bytes"] = (_bit_length(patches.max(axis=1)) + 7) // 8

    planes = [
        np.packbits(deltas & np.uint32(1 << bit) != 0, axis=1)
        for bit in range(headers["width"].max())
    ]
    patch_bytes = [(patches >> 8 * byte).astype(np.uint8) for byte in range(4)]
    header_bytes = headers.view(np.uint8).reshape(len(blocks), -1)
    is_stored = np.hstack(_stored_byte_masks(headers))
    data = np.hstack([header_bytes, *planes, positions, *patch_bytes])[is_stored]
    return data.tobytes(), lengths_to_offsets(is_stored.sum(axis=1))[:-1]


def decode_ids(
    data: bytes, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the ids in the range ``[start, stop)``, decoding only the blocks that contain them."""
    if start >= stop:
        return np.empty(0, "<u4")
    offsets = block_starts[start // IDS_PER_BLOCK : (stop - 1) // IDS_PER_BLOCK + 1]
    encoded = np.frombuffer(data, np.uint8)
    headers = encoded[offsets[:, None] + np.arange(HEADER_DTYPE.itemsize)].view(
        HEADER_DTYPE
    )[:, 0]
    masks = _stored_byte_masks(headers)
    is_stored = np.hstack(masks)
    padded = np.zeros(is_stored.shape, np.uint8)
    padded[is_stored] = encoded[offsets[0] : offsets[0] + np.count_nonzero(is_stored)]
    section_offsets = np.cumsum([mask.shape[1] for mask in masks[:-1]])
    _, planes, positions, patch_bytes = np.hsplit(padded, section_offsets)

    ids = np.zeros((len(offsets), IDS_PER_BLOCK), "<u4")
    for bit in reversed(range(headers["width"].max())):
        ids <<= 1
        ids |= np.unpackbits(
            planes[:, bit * PLANE_BYTES : (bit + 1) * PLANE_BYTES], axis=1
        )
    patches = sum(
        plane.astype("u4") << 8 * byte
        for byte, plane in enumerate(np.hsplit(patch_bytes, 4))
    )
    block_idx, exception_idx = np.nonzero(patches)
    ids[block_idx, positions[block_idx, exception_idx]] |= (
        patches[block_idx, exception_idx] << headers["width"][block_idx]
    )
    ids += headers["minimum"][:, None]
    return ids.ravel()[start % IDS_PER_BLOCK :][: stop - start]
