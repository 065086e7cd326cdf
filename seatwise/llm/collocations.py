"""Phrases whose words occur together far more often than by chance.

Each word of a text begins one window: the word and those that follow it in the
same piece of a sentence, up to ``LONGEST`` words, in lead columns. Only these
longest windows are counted. A ROLLUP over the columns then sums them into the
counts of every shorter prefix, which are the counts of all phrases; its total
per language is the number of words.

Most windows occur once. A window is therefore cut (the remaining columns stay
empty) before the first word that makes it too rare to be a phrase, and rare
words leave an empty window. Blocks of texts learn in two rounds which of their
words and pairs, and then which of the longer runs of frequent pairs, are
frequent, by an exchange of hashes as described in
:mod:`seatwise.llm.packets`. Two hashes that collide can only make a window
longer than needed, so all counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.packets import cell, cells, content, lists, rows_of, segment_of, segments_for, sum_of
from seatwise.llm.storage import stored
from seatwise.llm.textscan import combined, mixed, scan_words, slices, word_texts

#: Words of the longest phrase, and occurrences that a phrase needs.
LONGEST, MIN_COUNT = 5, 100
#: Phrases reported for each language.
TOP_PHRASES = 2000
#: First words of a window that decide which segment counts it.
DEALT_BY = 3
#: A window in a segment takes so many times the bytes of a word in its block.
WINDOW_SIZE = 4
#: Text bytes in a block; one longer text makes a block of its own.
BLOCK_BYTES = 8 << 20

#: Pieces end at these characters; words within them at a space or tab.
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\v\f\r", b" \t"

_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_COLUMNS = [f"w{i}" for i in range(LONGEST)]

#: Texts of a block in order of their languages: ``sequence`` numbers the words
#: of ``words`` from 1, with 0 between two that do not belong together;
#: ``lengths`` of it belong to each language, which has ``others`` more words.
BLOCKS = ("block bigint, langs array<string>, lengths binary, others binary, words array<string>, sequence binary, bytes bigint")


def _block(number, langs: pa.Array, lang: np.ndarray, names: np.ndarray, apart: np.ndarray, words: pa.Array,
           others: np.ndarray) -> pa.RecordBatch:
    """``names`` of words, each of language number ``lang``; ``apart`` tells
    which do not follow the one before them."""
    gaps = np.flatnonzero(apart)
    sequence = cell(np.insert(names + 1, gaps, 0).astype("<u4"))
    lengths = np.bincount(np.insert(lang, gaps, lang[gaps]), minlength=len(langs))
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), lists(langs, np.array([len(langs)])), cell(lengths), cell(others), lists(words, np.array([len(words)])),
         sequence, pa.array([len(names) * 5])], names=["block", "langs", "lengths", "others", "words", "sequence", "bytes"])


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            found = scan_words(part.column("text"), PIECE_ENDS + WORD_ENDS)
            langs = part.column("lang").dictionary_encode()
            text = found.text_of_word()
            lang = langs.indices.to_numpy()[text]
            order = np.argsort(lang, kind="stable")
            _, first, names = np.unique(found.hashes, return_index=True, return_inverse=True)
            pieces = (np.cumsum(_ENDS[found.data], dtype=np.int64)[found.starts] if len(text) else text)[order]
            apart = np.append(True, (np.diff(pieces) != 0) | (np.diff(text[order]) != 0))[:len(text)]
            yield _block(number, langs.dictionary, lang[order], names[order], apart,
                         word_texts(found, first, PIECE_ENDS + WORD_ENDS), np.zeros(len(langs.dictionary), np.int64))
            number += 1


class _Runs:
    """Runs of neighbouring words in a block, for several numbers of words."""

    def __init__(self, row: pa.RecordBatch, orders: tuple[int, ...], n: int):
        self.langs, self.words = row.column("langs").flatten(), row.column("words").flatten()
        self.sequence = content(row, "sequence", "<u4").astype(np.int64)
        self.lang = np.repeat(np.arange(len(self.langs)), content(row, "lengths", "<i8"))
        salts = np.array([crc32(x.encode()) for x in self.langs.to_pylist()], np.uint64)
        hashes = mixed(np.append(np.uint64(0), scan_words(self.words).hashes)[self.sequence] ^ salts[self.lang])
        broken = np.append(0, np.cumsum(self.sequence == 0))
        self.starts = []
        for k in orders:
            self.starts.append(np.flatnonzero(broken[k:] == broken[:-k]) if len(broken) > k else np.zeros(0, np.int64))
        keys = [combined(hashes, k)[at] for k, at in zip(orders, self.starts)]
        self.keys, self.place, self.counts = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True, return_counts=True)
        self.sizes = np.bincount(segment_of(self.keys, n), minlength=n)

    def frequent(self, row: pa.RecordBatch) -> list[np.ndarray]:
        """For each number of words, which places begin a frequent run."""
        marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=size) for m, size in zip(row.column("marks").flatten().to_pylist(), self.sizes)]
        marked = np.concatenate([np.zeros(0, np.uint8), *marks])[self.place] > 0
        result = []
        for at, own in zip(self.starts, np.split(marked, np.cumsum([len(x) for x in self.starts])[:-1])):
            begins = np.zeros(len(self.sequence), bool)
            begins[at[own]] = True
            result.append(begins)
        return result


def _key_packets(orders: tuple[int, ...], n: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            runs = _Runs(row, orders, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n)), pa.array(np.full(n, row.column("block")[0].as_py())), cells(runs.keys.astype("<u4"), runs.sizes),
                 cells(np.minimum(runs.counts, MIN_COUNT).astype("u1"), runs.sizes)], names=["segment", "block", "keys", "counts"])
    return send


def _mark_frequent(table: pa.Table) -> pa.Table:
    """For every block, which of its keys in this segment are frequent overall."""
    keys, counts = (np.concatenate([np.frombuffer(x.as_py(), t) for x in table.column(c)]) for c, t in (("keys", "<u4"), ("counts", "u1")))
    distinct, where = np.unique(keys, return_inverse=True)
    frequent = np.bincount(where, counts, len(distinct))[where] >= MIN_COUNT
    sizes = [len(x.as_py()) for x in table.column("counts")]
    marks = [np.packbits(x).tobytes() for x in np.split(frequent, np.cumsum(sizes)[:-1])]
    return pa.table({"segment": table.column("segment"), "block": table.column("block"), "marks": pa.array(marks, pa.binary())})


def _with_marks(blocks: DataFrame, orders: tuple[int, ...], n: int) -> DataFrame:
    """Blocks with ``marks``: which of their runs of ``orders`` words are frequent."""
    packets = blocks.mapInArrow(_key_packets(orders, n), "segment bigint, block bigint, keys binary, counts binary")
    marks = packets.groupBy("segment").applyInArrow(_mark_frequent, "segment bigint, block bigint, marks binary")
    return blocks.join(marks.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("segment", "marks")))["marks"].alias("marks")), "block")


def _without_rare(n: int):
    """Blocks without their rare words, cut between the words of rare pairs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            runs = _Runs(row, (1, 2), n)
            known, paired = runs.frequent(row)
            paired &= known  # a collision may mark a pair whose first word is rare
            kept = np.flatnonzero(known)
            dropped = np.bincount(runs.lang[(runs.sequence > 0) & ~known], minlength=len(runs.langs))
            used, names = np.unique(runs.sequence[kept] - 1, return_inverse=True)
            yield _block(row.column("block")[0].as_py(), runs.langs, runs.lang[kept], names, ~np.append(False, paired)[kept],
                         runs.words.take(pa.array(used)), dropped)
    return cut


def _dealt(hashes: np.ndarray, windows: np.ndarray, n: int) -> np.ndarray:
    """Segment of each window, by its first ``DEALT_BY`` words: all windows of one
    frequent word would be far more than a segment can hold. ``windows`` number
    the words of ``hashes`` from 1."""
    first = np.append(mixed(np.ones(1, np.uint64)), hashes)[windows[:, :DEALT_BY]]
    return segment_of(combined(first.ravel(), DEALT_BY)[::DEALT_BY], n)


def _window_packets(n: int):
    """Lead columns of every word, counted in each block; a segment receives its
    windows as words joined by spaces."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            runs = _Runs(row, tuple(range(3, LONGEST + 1)), n)
            at = np.flatnonzero(runs.sequence)
            padded = np.append(runs.sequence, np.zeros(LONGEST, np.int64))
            lead = [runs.lang[at], padded[at], padded[at + 1]]
            for i, begins in enumerate(runs.frequent(row), 2):
                lead.append(np.where(begins[at] & (lead[-1] > 0), padded[at + i], 0))
            lead = np.stack(lead, 1)
            alone = lead[:, 2] == 0
            singles, times = np.unique(lead[alone, 0] * (len(runs.words) + 1) + lead[alone, 1], return_counts=True)
            more, counts = np.unique(lead[~alone], axis=0, return_counts=True)
            single = np.zeros((len(singles) + len(runs.langs), LONGEST + 1), np.int64)
            single[:len(singles), :2] = np.stack(np.divmod(singles, len(runs.words) + 1), 1)
            single[len(singles):, 0] = np.arange(len(runs.langs))  # the empty windows of rare words
            windows = np.concatenate((single, more))
            columns = [runs.words.take(pa.array(np.maximum(w - 1, 0), mask=w == 0)) for w in windows[:, 1:].T]
            phrases = pc.binary_join_element_wise(*columns, " ", null_handling="replace")
            segment = _dealt(scan_words(runs.words).hashes, windows[:, 1:], n)
            order, sizes = np.argsort(segment, kind="stable"), np.bincount(segment, minlength=n)
            counts = np.concatenate((times, content(row, "others", "<i8"), counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n)), lists(runs.langs.take(pa.array(windows[order, 0])), sizes),
                 lists(phrases.take(pa.array(order)), sizes), cells(counts[order], sizes)], names=["segment", "langs", "phrases", "counts"])
    return count


def _add_up(table: pa.Table) -> pa.Table:
    """Corpus-wide counts of a segment's windows."""
    counts = np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in table.column("counts")])
    rows = pa.table({"lang": pc.list_flatten(table.column("langs")), "phrase": pc.list_flatten(table.column("phrases")), "n": counts})
    return rows.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])


def count_phrases(documents: DataFrame) -> DataFrame:
    """Occurrences ``f`` of every phrase of up to ``LONGEST`` words that occurs
    at least ``MIN_COUNT`` times in its language, as ``lang, words, f``; the row
    without words has the number of all words. ``documents`` has ``lang`` and
    ``text``, neither missing."""
    blocks = stored(documents.select("lang", "text").mapInArrow(_to_blocks, BLOCKS), "word-blocks")
    n = segments_for(documents.sparkSession, WINDOW_SIZE * sum_of(blocks, "bytes"))
    cut = stored(_with_marks(blocks, (1, 2), n).mapInArrow(_without_rare(n), BLOCKS), "frequent-words")
    windows = _with_marks(cut, tuple(range(3, LONGEST + 1)), n).mapInArrow(
        _window_packets(n), "segment bigint, langs array<string>, phrases array<string>, counts binary")
    counted = windows.groupBy("segment").applyInArrow(_add_up, "lang string, phrase string, n bigint")
    words = F.split("phrase", " ")
    longest = counted.select("lang", *(F.nullif(F.get(words, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(_COLUMNS)), "n")
    # grouping_id has a bit per column that ROLLUP left out, the last column's lowest.
    rolled = longest.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    phrase = F.filter(F.array(*_COLUMNS), lambda w: w.isNotNull())
    length = LONGEST - F.bit_count("left_out")
    return rolled.where(F.col("left_out") < 1 << LONGEST).select("lang", phrase.alias("words"), length.alias("length"), "f").where(
        (F.size("words") == F.col("length")) & ((F.col("f") >= MIN_COUNT) | (F.col("length") == 0))).drop("length")


def find_collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The strongest phrases of every language.

    A phrase of 2 to ``LONGEST`` words is cut in two at every place; its score is
    ``1000 * a * n / (l * r)``, rounded down, at the weakest cut: its own count
    ``a`` and those of the two parts against the number of words ``n``. Phrases
    that occur only inside a longer one are left out. Returns ``lang, rank,
    phrase, a, l, r, n, score``: the first ``TOP_PHRASES`` by score, count and
    phrase.

    A missing language counts as ``und``; missing and empty texts have no
    words. Repeated rows count as often as they occur.
    """
    counts = stored(count_phrases(documents.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))), "phrases")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    found = counts.where(F.size("words") > 1)

    cuts = found.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = counts.select("lang", F.col("words").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("words").alias("right"), F.col("f").alias("r"))
    parts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.expr("slice(words, k + 1, size(words))")})
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", F.expr(
        "(1000BD * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))"))
    weakest = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    # Every phrase inside a found one, with the greatest count of those around it.
    inner = found.select("lang", "f", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words)), s -> transform(sequence(1, size(words) - s + 1), i -> slice(words, i, s))))"
    )).alias("words"), F.size("words").alias("length"))
    around = inner.where(F.size("words") < F.col("length")).groupBy("lang", "words").agg(F.max("f").alias("around"))
    free = weakest.join(around, ["lang", "words"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("cut.a")))

    rows = free.select("lang", F.array_join("words", " ").alias("phrase"), "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= TOP_PHRASES).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
