"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) of sorted integers.

The deltas between n sorted random integers below U are roughly geometric, so each takes about log2(U / n) + 1.5 bits.
All remainders are stored before all unary quotients, which allows vectorised decoding of both.
"""

import struct

import numpy as np

# Header fields: value count, remainder bit width, first value.
_HEADER_FORMAT = "<IBQ"


def encode(values: np.ndarray) -> bytes:
    """Compress one or more ascending, non-negative 64-bit integers."""
    deltas = np.diff(values)
    width = max(int(deltas.mean()).bit_length() - 1, 0) if len(deltas) else 0
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    end_offsets = np.cumsum((deltas >> width) + 1)
    unary = np.zeros(end_offsets[-1] if len(deltas) else 0, np.uint8)
    unary[end_offsets - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(values), width, values[0])
        + np.packbits(np.append(remainders, unary)).tobytes()
    )


def decode(message: bytes) -> np.ndarray:
    """Decompress the output of `encode` into the original integers."""
    count, width, first = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = np.zeros((count - 1, 64), np.uint8)
    remainders[:, :width] = bits[: (count - 1) * width].reshape(count - 1, width)
    quotients = np.diff(np.flatnonzero(bits[(count - 1) * width :]), prepend=-1) - 1
    deltas = quotients << width | np.packbits(remainders, bitorder="little").view("<i8")
    return np.cumsum(np.append(np.int64(first), deltas))
