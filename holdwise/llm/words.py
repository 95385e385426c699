"""Vectorised text primitives over Arrow columns: spans, words, fingerprints, n-grams.

A block of documents is one byte array with offsets. Everything below works on
whole blocks at numpy speed, so no Python loop runs per word or per byte.
Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels hold many numbers for each byte of a block, in every Python worker of an executor.
BLOCK_BYTES = 1 << 18
LONG_SPAN = 512

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * i)) - 1 for i in range(8)] + [2**64 - 1], np.uint64)
SALTS = _A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(32)


def blocks(batch: pa.RecordBatch, text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole documents of about ``limit`` bytes: rows, bytes, offsets."""
    column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield slice(at, end), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end
    # Workers wait for further tasks with all the memory that they keep.
    pa.default_memory_pool().release_unused()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _B
    return h ^ (h >> _SHIFT)


def span_hash(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the byte strings at ``starts``, eight bytes a step."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = mix(lengths.astype(np.uint64) * _A + (eight[starts] & _KEEP[np.minimum(lengths, 8)]))
    left, step = np.flatnonzero((lengths > 8) & (lengths <= LONG_SPAN)), 8
    while len(left):
        part = eight[starts[left] + step] & _KEEP[np.minimum(lengths[left] - step, 8)]
        h[left] = mix(h[left] * _A + part)
        step += 8
        left = left[lengths[left] > step]
    for i in np.flatnonzero(lengths > LONG_SPAN):
        h[i] = int.from_bytes(blake2b(data[starts[i]:starts[i] + lengths[i]], digest_size=8).digest(), "little")
    return h


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and document of every word of a block."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_WHITE[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    first[cuts] = last[cuts] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) - starts, np.searchsorted(offsets, starts, "right") - 1


def ngrams(hashes: np.ndarray, documents: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``n`` words, and the index of each run's first word."""
    size = len(hashes) - n + 1
    if size <= 0:
        return hashes[:0], np.zeros(0, np.int64)
    h = hashes[:size]
    for i in range(1, n):
        h = mix(h * _A + hashes[i:i + size])
    at = np.flatnonzero(documents[:size] == documents[n - 1:])
    return h[at], at


def within(hashes: np.ndarray, documents: np.ndarray, n: int) -> tuple[np.ndarray, np.uint64]:
    """Sortable keys with the document (of ``n``) in the top bits and the fingerprint below; and their split."""
    bits = max(1, int(n - 1).bit_length())
    split = np.uint64(64 - bits)
    return (documents.astype(np.uint64) << split) | (hashes >> np.uint64(bits)), split


def distinct(hashes: np.ndarray, documents: np.ndarray, n: int) -> np.ndarray:
    """Number of different fingerprints in each of ``n`` documents."""
    keys, split = within(hashes, documents, n)
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> split).astype(np.int64), minlength=n)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.append(twice[:-1][twice[1:] != twice[:-1]], twice[-1])
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of a per-byte (or per-word) array's flags lie between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
