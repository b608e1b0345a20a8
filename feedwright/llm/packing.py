"""Compact binary encodings of text and integer arrays, used to reduce shuffle size."""

import struct

import numpy as np
import pyarrow as pa

# Header formats: the uncompressed byte length for text; the element count and low-bit width for a list.
_TEXT_HEAD, _LIST_HEAD = "<I", "<IB"


def compress_text(text: str) -> bytes:
    """Compress text with zstd, to about two thirds of the size that shuffle compression alone achieves."""
    encoded = text.encode()
    return struct.pack(_TEXT_HEAD, len(encoded)) + pa.compress(
        encoded, "zstd", asbytes=True
    )


def decompress_text(data: bytes) -> str:
    """Decompress the output of ``compress_text``."""
    (size,) = struct.unpack_from(_TEXT_HEAD, data)
    return pa.decompress(
        data[struct.calcsize(_TEXT_HEAD) :], size, "zstd", asbytes=True
    ).decode()


def rice_encode(values: np.ndarray) -> bytes:
    """Rice-encode unsigned integers: the low bits verbatim, and the quotient (about 1 on average) in unary."""
    if not len(values):
        return b""
    values = values.astype("<u8")
    width = min(int(values.mean() / 2).bit_length(), 63)
    low_bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)[
        :, :width
    ]
    unary_ends = np.cumsum((values >> width).astype(np.int64) + 1)
    unary = np.zeros(unary_ends[-1], np.uint8)
    unary[unary_ends - 1] = 1
    return (
        struct.pack(_LIST_HEAD, len(values), width)
        + np.packbits(np.concatenate((low_bits.ravel(), unary))).tobytes()
    )


def rice_decode(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of ``rice_encode``."""
    if not data:
        return np.zeros(0, dtype)
    size, width = struct.unpack_from(_LIST_HEAD, data)
    bits = np.unpackbits(
        np.frombuffer(data, np.uint8, offset=struct.calcsize(_LIST_HEAD))
    )
    low_bits = np.zeros((size, 64), np.uint8)
    low_bits[:, :width] = bits[: size * width].reshape(size, width)
    quotients = np.diff(np.flatnonzero(bits[size * width :].view(bool)), prepend=-1) - 1
    return (
        quotients.astype(np.uint64) << width
        | np.packbits(low_bits, bitorder="little").view("<u8")
    ).astype(dtype)


def delta_encode(values: np.ndarray) -> bytes:
    """Encode ascending unsigned integers as Rice-coded deltas."""
    return rice_encode(np.concatenate((values[:1], np.diff(values))))


def delta_decode(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of ``delta_encode``."""
    return np.cumsum(rice_decode(data, dtype))
