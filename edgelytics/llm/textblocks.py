"""Vectorised access to the text of Arrow batches.

A batch's string column is one run of UTF-8 bytes plus row offsets, so words,
rolling hashes and lines of thousands of documents come out of a few numpy
passes instead of a Python loop over rows. All sizes below are in bytes; blocks
are bounded so that the working arrays of a task stay small however long its
partition is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_POWERS: dict[str, np.ndarray] = {}
#: The 64-bit value that stands for each byte in rolling hashes.
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Space, tab, newline, vertical tab, form feed and carriage return part words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a block: where each starts and ends, its row, and a 64-bit hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    value: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows back to back and the ``rows + 1`` offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    ends = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8, int(ends[-1] - ends[0]), int(ends[0])), ends - ends[0]


def bounded_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES, rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice has about ``limit`` bytes of text and at most ``rows`` rows.

    A row longer than the limit stands alone.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < len(total):
            done = total[first - 1] if first else 0
            last = max(first + 1, min(first + rows, int(np.searchsorted(total, done + limit, "right"))))
            yield batch.slice(first, last - first)
            first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            np.multiply.accumulate(factors, out=factors)
            _POWERS[name] = factors
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns differences of it into hashes of any span."""
    up, _ = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=total[1:])
    return total


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split every row into its words, runs of bytes other than white space."""
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(solid)
    before[:1] = False
    before[1:] = solid[:-1]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty_like(solid)
    after[-1:] = False
    after[:-1] = solid[1:]
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, span_hashes(prefix_hashes(data), start, end))


def ngram_hashes(words: Words, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; only meaningful where they share a row."""
    count = max(0, len(words.value) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + words.value[k : k + count]
    return mix(total)
