"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text's characters are merged pair by pair: an agenda holds all neighbouring
pairs whose concatenation is a piece of the vocabulary, ordered by the piece's
score and then from left to right; the best pair is merged and its new
neighbours enter the agenda. Characters that are no piece become their bytes.

Words repeat, and no piece of such a vocabulary reaches over the start of a
word, so every distinct word is merged once per worker process. Each batch of
new words is checked against the sentencepiece library, which decides where
the two disagree.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from seatwise.llm.subwords import ENCODE_BYTES, PieceEncoder
from seatwise.llm.textscan import slices

SPACE = "▁"  # stands for a space in the vocabulary
#: Words checked by one call of the library.
_CHECKED = 1000
#: Texts decoded by one call of the library.
_DECODED = 64


@cache
def _library(model_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


class MergeVocabulary:
    """Pieces of a model file with their costs (negative scores) and ids."""

    def __init__(self, model_file: str):
        self.library = model = _library(model_file)
        numbers = range(model.get_piece_size())
        plain = [i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.costs = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids):
            raise ValueError("pieces of this vocabulary reach over the start of a word")

    def merge(self, text: str) -> list[str]:
        """Pieces of a text, by an agenda of neighbouring pairs."""
        symbols: list[str | None] = list(text)
        n, costs = len(symbols), self.costs
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(costs[p], i, p) for i in range(n - 1) if (p := text[i:i + 2]) in costs]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if symbols[left] is None or right == n or symbols[left] + symbols[right] != piece:
                continue  # one of the two was merged since
            symbols[left], symbols[right] = piece, None
            after[left] = beyond = after[right]
            if beyond < n:
                before[beyond] = left
                if (p := piece + symbols[beyond]) in costs:
                    heappush(agenda, (costs[p], left, p))
            if (i := before[left]) >= 0 and (p := symbols[i] + piece) in costs:
                heappush(agenda, (costs[p], i, p))
        return [s for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in self.merge(word.replace(" ", SPACE)):
            found = self.ids.get(piece)
            ids.extend([found] if found is not None else [self.bytes[b] for b in piece.encode()])
        return ids

    def checked(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, as the library gives them."""
        ids = [self.encode_word(w) for w in words]
        line = self.bytes[10]
        expected = self.library.encode("\n" + "\n".join(words), num_threads=1)
        own = self.library.encode("\n")[:-1]
        for found in ids:
            own.append(line)
            own.extend(found)
        if own != expected:
            start = len(self.library.encode("\n"))
            ids = [self.library.encode("\n" + w)[start:] for w in words]
        return ids


def _word_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words start at the first of their spaces; line feeds stand alone."""
    cut, line = data == 32, data == 10
    cut[1:] &= data[:-1] != 32
    cut |= line
    cut[1:] |= line[:-1]
    return data, cut


@cache
def _encoder(model_file: str) -> PieceEncoder:
    vocabulary = MergeVocabulary(model_file)

    def encode(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw, ends = data.tobytes(), np.cumsum(lengths).tolist()
        words = [raw[a:b].decode() for a, b in zip([0, *ends], ends)]
        ids = [x for i in range(0, len(words), _CHECKED) for x in vocabulary.checked(words[i:i + _CHECKED])]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum())), counts

    return PieceEncoder(encode, _word_starts)


def _encoded(texts: pa.Array, model_file: str) -> pa.Array:
    encoder, end = _encoder(model_file), _library(model_file).eos_id()
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", ENCODE_BYTES):
        column = pc.fill_null(part.column("text"), "")
        spaced = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        found, bounds = encoder.encode(spaced)
        ids.append(np.insert(found, bounds[1:], end).astype(np.int32))
        counts.append(np.diff(bounds) + 1)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(ids)))


def _decoded(lists: pa.Array, model_file: str) -> pa.Array:
    model = _library(model_file)
    parts = [pa.array([], pa.string())]
    for at in range(0, len(lists), _DECODED):
        found = model.decode(pc.fill_null(lists.slice(at, _DECODED), []).to_pylist(), num_threads=1)
        parts.append(pa.array(found, pa.string()))
    return pc.if_else(lists.is_valid(), pa.concat_arrays(parts), None)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids of whole texts, followed by the end id.

    A missing or empty text is its end id alone.
    """
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model_file)

    # Marked so that Spark never runs it twice for two uses of the ids.
    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Texts of id lists, by the library; a missing list gives a missing text."""
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model_file)

    return decode(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """``ids`` as by :func:`encode_pieces` and ``decoded``, their text again.

    Both come from one Python worker, where encoding and decoding in two
    columns would keep two workers with a vocabulary each.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model_file)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model_file)], names=["ids", "decoded"])

    return both.asNondeterministic()(text)
