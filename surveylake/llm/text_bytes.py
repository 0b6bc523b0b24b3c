"""Byte-level helpers shared by the text operators: one document's UTF-8 bytes as NumPy arrays.

Everything here works on one document at a time, so memory follows the longest text, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hashes (the 64-bit golden ratio) and the two of the final mixing step.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

#: A fixed random 64-bit value for each byte, so that texts of few letters still spread over all bits.
BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def powers(count: int, base: int = _BASE) -> np.ndarray:
    """The first ``count`` powers of the hash multiplier, modulo 2**64; the longest table asked for is kept."""
    if len(_powers.get(base, ())) < count:
        table = np.full(max(count, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:count]


def inverse_powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the multiplier's inverse, which take a shift out of a hash."""
    return powers(count, pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection, so it adds no collisions)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive values; equal runs have equal hashes anywhere.

    Built by doubling: runs of 1, 2, 4, ... are combined until they make up ``width``.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    total, done, run, length = None, 0, values, 1
    while True:
        if width & length:
            part = run[done : len(values) - width + 1 + done]
            total = part.copy() if total is None else total * np.uint64(pow(_BASE, length, 2**64)) + part
            done += length
        if length * 2 > width:
            return mix(total)
        run = run[:-length] * np.uint64(pow(_BASE, length, 2**64)) + run[length:]
        length *= 2


def batch_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text of an Arrow string or binary array as a view of its bytes; null gives no bytes."""
    if isinstance(column, pa.ChunkedArray):
        for chunk in column.chunks:
            yield from batch_texts(chunk)
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for known, start, end in zip(valid, bounds[:-1].tolist(), bounds[1:].tolist()):
        yield raw[start:end] if known else raw[:0]
