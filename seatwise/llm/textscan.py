"""Vectorised reading of text columns inside tasks.

Texts of an Arrow batch lie one after another in one byte buffer, so words
are found and hashed with a few numpy operations over that buffer instead of
a Python loop over strings. A word is a run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return; ``A-Z`` count as
``a-z``. Missing texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text is handled alone, as a whole.
SLICE_BYTES = 2 << 20

WHITESPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@cache
def _folded_bytes(separators: bytes) -> np.ndarray:
    """Value of each byte in a word's hash: 0 for separators, equal for the
    two cases of a letter."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


_powers: dict[str, np.ndarray] = {}
#: The tables of powers grow in steps of this length, as far as texts need them.
_POWER_STEP = 1 << 18


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = -(-n // _POWER_STEP) * _POWER_STEP
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts, in order."""

    hashes: np.ndarray  #: uint64 per word
    starts: np.ndarray  #: byte position of each word in ``data``
    bounds: np.ndarray  #: words ``bounds[i]:bounds[i + 1]`` belong to text i
    data: np.ndarray  #: bytes of all texts
    offsets: np.ndarray  #: bytes ``offsets[i]:offsets[i + 1]`` are text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the bounds of each text in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def scan_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE) -> Words:
    data, offsets = flat(texts)
    values = _folded_bytes(separators)[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64), data, offsets)
    up, down = power_tables(len(data))
    values *= up[:len(data)]
    hashes = mixed(np.add.reduceat(values, starts) * down[starts])
    return Words(hashes, starts, np.searchsorted(starts, offsets), data, offsets)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_texts(found: Words, which: np.ndarray, separators: bytes = WHITESPACE) -> pa.Array:
    """The words numbered ``which``, in lower case."""
    starts = found.starts[which]
    ends = np.append(np.flatnonzero(_folded_bytes(separators)[found.data] == 0), len(found.data))
    text_ends = found.offsets[np.searchsorted(found.offsets, starts, side="right")] if len(starts) else starts
    lengths = np.minimum(ends[np.searchsorted(ends, starts)], text_ends) - starts
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int64)),
        pa.py_buffer(_LOWER[found.data[ranges(starts, lengths)]])]).cast(pa.string())


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring hashes; one per start."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i:len(hashes) - n + 1 + i]
    return mixed(total + np.uint64(n))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text,
    or one row."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to
