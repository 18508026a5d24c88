"""Vectorized scanning and hashing of whole Arrow batches of UTF-8 text.

Texts are handled as one byte buffer with offsets. Runs of bytes of a class (words, lines, letters)
are found and hashed with NumPy for all texts of a chunk at once, so there is no Python loop over
words. A run's hash is a polynomial over per-byte codes modulo 2**64, taken from one running sum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The code travels with each task (pickled by value), so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text that is scanned at a time; the arrays made from it take some hundred bytes per byte.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def codes(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table over the 256 byte values, from inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def folded_codes(seed: int = 7) -> np.ndarray:
    """Byte codes in which A-Z count as a-z."""
    table = codes(256, seed)
    table[65:91] = table[97:123]
    return table


NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
NON_NEWLINE = ~byte_class((0x0A, 0x0A))
LETTERS = byte_class((65, 90), (97, 122), (0x80, 0xFF))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into chunks of about ``CHUNK_BYTES``: first row, end row, bytes, offsets.

    NULL counts as the empty text. A text longer than the limit is a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def smaller_batches(batch: pa.RecordBatch, text: int, max_bytes: int = 8 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its text column (by index) has gathered about ``max_bytes``."""
    sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(sizes):
        before = sizes[row - 1] if row else 0
        end = max(int(np.searchsorted(sizes, before + max_bytes, side="right")), row + 1)
        yield batch.slice(row, end - row)
        row = end


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs where ``inside`` holds, never across texts.

    Returns the runs' start and end bytes, and for each text the index of its first run (plus the
    total number of runs at the end).
    """
    filled = offsets[:-1] < offsets[1:]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, stop = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begin] = inside[begin]
    last[stop] = inside[stop]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS: dict[str, np.ndarray] = {}


def _power_series(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; only those for usual chunks are kept."""
    bases = {"up": _BASE, "down": pow(_BASE, -1, 1 << 64)}
    if n > CHUNK_BYTES + 1:
        return _power_series(bases["up"], n), _power_series(bases["down"], n)
    if not _POWERS:
        _POWERS.update({name: _power_series(base, CHUNK_BYTES + 1) for name, base in bases.items()})
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_hashes(
    data: np.ndarray, starts: np.ndarray, stops: list[np.ndarray], table: np.ndarray
) -> list[np.ndarray]:
    """64-bit hashes of the byte runs that begin at ``starts``, for each array of end bytes.

    Equal bytes (under ``table``) give equal hashes anywhere.
    """
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * up[:-1], out=total[1:])
    before, shift = total[starts], down[starts]
    return [mix((total[stop] - before) * shift + (stop - starts).astype(np.uint64)) for stop in stops]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run."""
    return prefix_hashes(data, starts, [ends], table)[0]
