"""Token ids of whole texts, encoded once per distinct piece of text.

Splitting tokenizers never join characters across certain boundaries, so a
text's ids are the ids of its pieces in order. Natural text repeats its
words; each distinct piece is encoded once per worker process and found again
by a 64-bit hash (among a million pieces, two share one with a chance of
about 1 in 40 million).
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from seatwise.llm.textscan import flat, mixed, power_tables

#: Text bytes encoded at once; a worker needs some 30 times as much memory.
ENCODE_BYTES = 1 << 20
#: Distinct pieces a worker process remembers before it starts afresh.
REMEMBERED = 1_000_000

_BYTE_VALUES = np.arange(1, 257, dtype=np.uint64)


def ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begins[i], begins[i] + 1, ...`` for ``counts[i]`` numbers each."""
    ends = np.cumsum(counts)
    return np.repeat(begins - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids.

    ``encode`` takes the bytes of distinct pieces, one after another, with
    each piece's length, and returns all their ids and the number of ids of
    each. ``pieces`` prepares a text's bytes and marks where pieces start.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 pieces: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self._encode, self._pieces = encode, pieces
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # sorted
        self._begins = np.zeros(0, np.int64)  # of each key's ids
        self._counts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> None:
        """Remember new pieces, given by their sorted keys."""
        ids, counts = self._encode(data[ranges(begins, lengths)], lengths)
        starts = len(self._ids) + np.cumsum(counts) - counts
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._begins = np.insert(self._begins, at, starts)
        self._counts = np.insert(self._counts, at, counts)
        self._ids = np.concatenate((self._ids, ids))

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[at] != keys

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text's ids in them."""
        data, offsets = flat(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        data, cut = self._pieces(data)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        up, down = power_tables(len(data))
        keys = mixed(np.add.reduceat(_BYTE_VALUES[data] * up[:len(data)], starts) * down[starts])
        distinct, first, where = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        new = self._unknown(distinct)
        if new.any():
            lengths = np.diff(np.append(starts, len(data)))
            self._learn(distinct[new], data, starts[first[new]], lengths[first[new]])
        rows = np.searchsorted(self._keys, distinct)[where]
        counts = self._counts[rows]
        totals = np.concatenate(([0], np.cumsum(counts)))
        return self._ids[ranges(self._begins[rows], counts)], totals[np.searchsorted(starts, offsets)]


#: White space becomes a space and ``A-Z`` become ``a-z``.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[list(b"\t\n\v\f\r")] = 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~")] = True


def _word_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces start at white space, and at a mark that follows a letter.

    Special tokens such as ``<|endoftext|>`` hold such marks and keep their
    case, so texts with ``<|`` are cut at white space only and left as they are.
    """
    if ((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any():
        return data, (data == 32) | (data == 10)
    data = _PLAIN[data]
    cut = data == 32
    cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    return data, cut


#: Pieces joined into one text for the library, which slows down on long texts.
_JOINED = 1000

_encoders: dict[str, PieceEncoder] = {}


def word_encoder(tokenizer_file: str) -> PieceEncoder:
    """Encoder for a lower-casing ``tokenizers`` file that drops white space
    and keeps words and marks apart. Adds no special tokens. One encoder is
    kept per file and process."""
    if tokenizer_file not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)

        def encode(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # A line feed before each piece keeps pieces apart; a token belongs
            # to the piece that holds its first character.
            begins = np.cumsum(lengths) - lengths
            lines = np.insert(data, begins, 10)
            begins += np.arange(len(begins))
            characters = np.add.reduceat((lines & 0xC0) != 0x80, begins, dtype=np.int64)
            ids, counts = [], []
            for i in range(0, len(begins), _JOINED):
                to = begins[i + _JOINED] if i + _JOINED < len(begins) else len(lines)
                found = tokenizer.encode(lines[begins[i]:to].tobytes().decode(), add_special_tokens=False)
                ends = np.cumsum(characters[i:i + _JOINED])
                at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
                ids.append(np.array(found.ids, np.uint32))
                counts.append(np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(ends)))
            return np.concatenate(ids), np.concatenate(counts)

        _encoders[tokenizer_file] = PieceEncoder(encode, _word_pieces)
    return _encoders[tokenizer_file]
