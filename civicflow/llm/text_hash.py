"""Word hashing over UTF-8 bytes with numpy, used inside Arrow-batched tasks.

A text becomes an array of 64-bit word hashes in text order, without a Python
object per word.  Words are maximal runs of the bytes that a 256-entry table
admits; A-Z are lower-cased first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Word bytes of the two splitting rules: everything but white space (space, tab to
# carriage return), and digits, letters a-z and all non-ASCII bytes.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80
                         for b in range(256)])

BLOCK = 1 << 18  # bytes hashed at a time
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that any of their bits can be used."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def word_bounds(data: bytes, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of already lower-cased ``data``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = member[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit polynomial hash per word; equal words have equal hashes wherever they stand."""
    out = np.empty(len(starts), dtype=np.uint64)
    codes = np.frombuffer(data, dtype=np.uint8)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + BLOCK, side="right"))
        if j <= i:  # a single word longer than a block
            digest = hashlib.blake2b(data[low:int(ends[i])], digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        high = int(ends[j - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[codes[low:high]] * _UP[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def text_words(data: bytes | None, member: np.ndarray) -> np.ndarray:
    """Word hashes of a text; none for null."""
    if not data:
        return np.empty(0, dtype=np.uint64)
    data = data.translate(LOWER)
    return hash_words(data, *word_bounds(data, member))


def chain(*parts: np.ndarray) -> np.ndarray:
    """One order-sensitive hash for each position of equally long hash arrays."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * _U(0x2545F4914F6CDD1D) + part)
    return out


def text_parts(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``size`` bytes of text in ``column``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    low = total = 0
    for at, n in enumerate(sizes):
        if at > low and total + n > size:
            yield batch.slice(low, at - low)
            low, total = at, 0
        total += n
    if sizes:
        yield batch.slice(low)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of each value of a string column."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
