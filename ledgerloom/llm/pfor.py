"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are split into blocks of 128. Each block stores deltas from its minimum value, bit-packed at the width needed
for a chosen percentile. Deltas that need more bits are exceptions, whose upper bits are stored separately:

    header      minimum value (4 bytes), width, number of exceptions, bytes per exception (1 byte each)
    lower bits  `width` planes of 16 bytes; plane b holds bit b of every delta
    positions   1 byte per exception
    upper bits  each exception's delta, shifted right by `width`

Integers and bit planes are little-endian. The last block is padded by repeating the last value.
"""

import math

import numpy as np

BLOCK_VALUES = 128

_HEADER = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("upper_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8


def encode(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded bytes and the byte offset of each block."""
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_VALUES), "edge"
    )
    blocks = blocks.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    block_min, cutoff, block_max = sorted_blocks[
        :, [0, math.ceil(percentile / 100 * BLOCK_VALUES) - 1, -1]
    ].T
    deltas = blocks - block_min[:, None]

    headers = np.zeros(len(blocks), _HEADER)
    headers["least"] = block_min
    headers["width"] = _bit_length(cutoff - block_min)
    headers["upper_bytes"] = (
        _bit_length(block_max - block_min) - headers["width"] + 7
    ) // 8
    upper_bits = deltas >> headers["width"][:, None]
    exception_indices = np.flatnonzero(upper_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_VALUES, minlength=len(blocks)
    )

    planes = np.empty((len(blocks), headers["width"].max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(
            delta_bytes & (1 << bit % 8), bitorder="little"
        ).reshape(-1, _PLANE_BYTES)

    sections = (
        headers.view(np.uint8),
        planes[_stored_planes(headers)].ravel(),
        exception_indices % BLOCK_VALUES,
        upper_bits.ravel()[exception_indices]
        .view(np.uint8)
        .reshape(-1, 4)[_stored_upper_bytes(headers)],
    )
    sizes = _section_sizes(headers)
    section_ids = _section_of_each_byte(sizes)
    encoded = np.empty(len(section_ids), np.uint8)
    for section_id, section in enumerate(sections):
        encoded[section_ids == section_id] = section
    block_sizes = sizes.sum(axis=1)
    return encoded.tobytes(), np.cumsum(block_sizes) - block_sizes


def decode(
    encoded: bytes, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values in the non-empty range [start, stop), reading only the blocks that contain them."""
    first_block = start // BLOCK_VALUES
    end_block = math.ceil(stop / BLOCK_VALUES)
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        data[block_offsets[first_block:end_block, None] + np.arange(_HEADER.itemsize)]
        .view(_HEADER)
        .ravel()
    )
    section_ids = _section_of_each_byte(_section_sizes(headers))
    data = data[block_offsets[first_block] :][: len(section_ids)]

    planes = np.zeros((len(headers), headers["width"].max(), _PLANE_BYTES), np.uint8)
    planes[_stored_planes(headers)] = data[section_ids == 1].reshape(-1, _PLANE_BYTES)
    deltas = np.zeros(len(headers) * BLOCK_VALUES, "<u4")
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], bitorder="little")
    deltas = deltas.reshape(-1, BLOCK_VALUES)

    patched_blocks = np.repeat(np.arange(len(headers)), headers["exceptions"])
    upper_bits = np.zeros((len(patched_blocks), 4), np.uint8)
    upper_bits[_stored_upper_bytes(headers)] = data[section_ids == 3]
    patches = upper_bits.view("<u4").ravel() << headers["width"][patched_blocks]
    deltas[patched_blocks, data[section_ids == 2]] |= patches
    return (deltas + headers["least"][:, None]).ravel()[start % BLOCK_VALUES :][
        : stop - start
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the size in bytes of each block's four sections."""
    width, exceptions, upper_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    header_bytes = np.full(len(headers), _HEADER.itemsize)
    return np.column_stack(
        [header_bytes, width * _PLANE_BYTES, exceptions, exceptions * upper_bytes]
    )


def _section_of_each_byte(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile(np.arange(4, dtype=np.uint8), len(sizes)), sizes.ravel())


def _stored_planes(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max()) < headers["width"][:, None]


def _stored_upper_bytes(headers: np.ndarray) -> np.ndarray:
    return (
        np.arange(4) < np.repeat(headers["upper_bytes"], headers["exceptions"])[:, None]
    )
