"""Pack token sequences into fixed windows with little padding.

Every document longer than a window fills whole windows by itself; what is
left of each document (fewer ids than a window) is combined with others by
minimum bin slack: a bitset dynamic programme over the multiset of remaining
lengths finds the subset that comes closest to the free space, and the counts
of each length are traced back from the stored bitsets.

Packing works on blocks of a couple of million ids inside each task. A block ends
in at most a few partly filled windows, so padding stays near zero at every
corpus size, no document waits for another task, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from seatwise.llm.subwords import ENCODE_BYTES, word_encoder
from seatwise.llm.textscan import slices

#: Ids packed together; memory per task is about 12 bytes an id.
BLOCK_TOKENS = 1 << 21

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def fill_windows(available: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Windows that use up ``available[length]`` pieces of each length.

    Yields ``({length: count}, times)``: a window's content, and how many
    windows in a row get the same. Each starts from the longest piece left.
    """
    left = {int(n): int(available[n]) for n in np.flatnonzero(available)[::-1] if n}
    while left:
        longest = next(iter(left))
        room = capacity - longest
        reached, steps, within = 1, [], (1 << (room + 1)) - 1
        for length, count in left.items():
            if reached >> room & 1:
                break
            count = min(count - (length == longest), room // length)
            if count <= 0:
                continue
            steps.append((length, reached))
            part = 1
            while count > 0:  # counts in binary: 1, 2, 4, ... and the rest
                part = min(part, count)
                reached |= reached << (length * part) & within
                count -= part
                part *= 2
        used, total = {longest: 1}, reached.bit_length() - 1
        for length, before in reversed(steps):
            while not before >> total & 1:
                total -= length
                used[length] = used.get(length, 0) + 1
        times = min(left[n] // k for n, k in used.items())
        yield used, times
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]


def place(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents with ``tokens`` ids each, in document order:
    document, start, length, window and offset in the window."""
    whole, rest = np.divmod(tokens, capacity)
    n_pieces = whole + (rest > 0)
    doc = np.repeat(np.arange(len(tokens)), n_pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    start = number * capacity
    length = np.minimum(tokens[doc] - start, capacity)
    window, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    full = length == capacity
    window[full] = np.arange(full.sum())
    n_windows = int(full.sum())

    partial = np.flatnonzero(~full)
    partial = partial[np.argsort(length[partial], kind="stable")]
    by_length = np.bincount(length[partial], minlength=capacity)
    upcoming = np.cumsum(by_length) - by_length
    for used, times in fill_windows(by_length, capacity):
        filled = 0
        for n, k in used.items():
            chosen = partial[upcoming[n]:upcoming[n] + k * times]
            upcoming[n] += k * times
            window[chosen] = n_windows + np.repeat(np.arange(times), k)
            offset[chosen] = filled + np.tile(np.arange(k) * n, times)
            filled += n * k
        n_windows += times
    return doc, start, length, window, offset


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, append ``end_id`` to each, and pack the ids.

    Returns one row per piece: the document's id, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (ids of the document with its end id),
    ``sequence_id`` and ``offset`` in that sequence. Offsets of a sequence
    are gapless from 0, and every id lies in exactly one piece.

    A missing or empty text is its end id alone. Rows with a repeated or
    missing id are packed like any other; other columns are not read. An
    empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        first = TaskContext.get().partitionId() << 33  # sequence ids of this task
        docs, parts, counts, held = [], [], [], 0
        for batch in batches:
            for part in slices(batch, text_column, ENCODE_BYTES):
                ids, bounds = encoder.encode(part.column(text_column))
                docs.append(part.column(id_column))
                parts.append(np.insert(ids, bounds[1:], end_id))
                counts.append(np.diff(bounds) + 1)
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    out, n = packed(docs, parts, counts, first)
                    yield out
                    first += n
                    docs, parts, counts, held = [], [], [], 0
        if held:
            yield packed(docs, parts, counts, first)[0]

    def packed(docs: list, parts: list, counts: list, first: int) -> tuple[pa.RecordBatch, int]:
        ids, tokens = np.concatenate(parts).astype("<u4"), np.concatenate(counts)
        doc, start, length, window, offset = place(tokens, capacity)
        bounds = np.concatenate(([0], np.cumsum(length))) * 4
        pieces = pa.Array.from_buffers(pa.binary(), len(doc),
                                       [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])
        names = pa.chunked_array(docs).combine_chunks().cast(pa.int64())
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(doc)), pa.array(start), pa.array(length), pieces, pa.array(tokens[doc]),
             pa.array(first + window), pa.array(offset)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        ), int(window.max()) + 1

    return documents.select(id_column, text_column).mapInArrow(pack, PIECES)
