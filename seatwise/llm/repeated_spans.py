"""Remove passages that earlier documents already have.

A text is read as sentences; each run of several consecutive sentences is
hashed, and equal runs anywhere in the corpus are found by one exchange.
The first occurrence, by document id and place, stays. The words under any
other occurrence are removed, where they make up a passage of some length, so
short common phrases stay.

A sentence ends at a full stop, question or exclamation mark at the end of a
word, and at a line feed. Longer ones are cut every 16 words.

Copies may begin in the middle of a sentence, and some texts have no full
stops. So runs of 30 words are hashed too, at places that the words themselves
decide: of any 13 neighbouring runs, the one with the lowest hash. Any 42 words
that two texts share hold such a place, whatever stands before them, and at
most 12 words at each end of a shared passage stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from seatwise.llm.packets import cells, segment_of, segments_for, sum_of
from seatwise.llm.textscan import Words, combined, mixed, power_tables, scan_words, slices

#: Consecutive sentences hashed together, and the words of the longest one.
RUN, SENTENCE_WORDS = 3, 16
#: Words that neighbouring repeated runs need to be removed.
PASSAGE_WORDS = 30
#: Neighbouring runs of ``PASSAGE_WORDS`` words of which the lowest is looked up.
CHOICE = 13
#: Text bytes whose runs are sent together; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


@dataclass
class Runs:
    """Runs of sentences and of words, none of which crosses two texts."""

    hashes: np.ndarray
    starts: np.ndarray  #: first word of each run
    stops: np.ndarray  #: word after its last


def _sentence_starts(found: Words) -> np.ndarray:
    n, data = len(found.hashes), found.data
    solid = (data != 32) & ((data < 9) | (data > 13))
    last = found.starts - 1 + np.add.reduceat(solid, found.starts, dtype=np.int64)
    ends = (data[last] == ord(".")) | (data[last] == ord("?")) | (data[last] == ord("!"))
    ends |= np.add.reduceat(data == 10, found.starts, dtype=np.int64) > 0
    first = np.append(True, ends[:-1])
    first[found.bounds[:-1][found.bounds[:-1] < n]] = True
    heads = np.flatnonzero(first)
    place = np.arange(n) - np.repeat(heads, np.diff(np.append(heads, n)))
    return np.flatnonzero(place % SENTENCE_WORDS == 0)


def _extreme(values: np.ndarray, n: int, choose: np.ufunc) -> np.ndarray:
    """Lowest or highest of each ``n`` neighbouring values."""
    width = 1
    while 2 * width <= n:
        values, width = choose(values[:-width], values[width:]), 2 * width
    return choose(values[:len(values) - n + width], values[n - width:])


def _word_runs(found: Words, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the word runs that are looked up."""
    n = len(found.hashes)
    if n < PASSAGE_WORDS + CHOICE - 1:
        return found.hashes[:0], text[:0]
    up, down = power_tables(n)
    total = np.append(np.uint64(0), np.cumsum(found.hashes * up[:n]))
    hashes = mixed((total[PASSAGE_WORDS:] - total[:-PASSAGE_WORDS]) * down[:n - PASSAGE_WORDS + 1])
    lowest = _extreme(hashes, CHOICE, np.minimum)
    lowest[text[:len(lowest)] != text[-len(lowest):]] = 0
    # A run is the lowest of some neighbours if the highest of their lowest is its own hash.
    chosen = np.flatnonzero(_extreme(np.pad(lowest, CHOICE - 1), CHOICE, np.maximum) == hashes)
    return hashes[chosen], chosen


def find_runs(found: Words) -> Runs:
    n = len(found.hashes)
    if not n:
        return Runs(found.hashes, found.starts, found.starts)
    text, heads = found.text_of_word(), _sentence_starts(found)
    up, down = power_tables(n)
    sentences = combined(mixed(np.add.reduceat(found.hashes * up[:n], heads) * down[heads]), RUN)
    starts, stops = heads[:len(sentences)], np.append(heads, n)[RUN:]
    whole = text[starts] == text[stops - 1]
    hashes, at = _word_runs(found, text)
    return Runs(np.concatenate((sentences[whole], hashes)), np.concatenate((starts[whole], at)),
                np.concatenate((stops[whole], at + PASSAGE_WORDS)))


def _run_packets(n: int):
    """The runs of each slice of text, as cells for ``n`` segments of the hash
    range. A segment gets only the first place of a run in the slice. The other
    places can't be the first of the corpus, so they go to any task, which
    passes them on: segments ``n`` and following."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, part in enumerate(p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            found = scan_words(part.column("text"))
            runs = find_runs(found)
            text = np.searchsorted(found.bounds, runs.starts, side="right") - 1
            docs, places = part.column("doc").to_numpy()[text], runs.starts - found.bounds[text]
            order = np.lexsort((places, docs, runs.hashes))
            again = np.append(False, np.diff(runs.hashes[order]) == 0)[:len(order)]
            segment = np.where(again, n + (at + TaskContext.get().partitionId()) % n, segment_of(runs.hashes[order], n))
            order, sizes = order[np.argsort(segment, kind="stable")], np.bincount(segment, minlength=2 * n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(2 * n)), *(cells(x[order], sizes) for x in (runs.hashes, docs.astype("<i8"), places.astype("<i4")))],
                names=["segment", "runs", "docs", "places"]).filter(pa.array(sizes > 0))
    return send


def _later_places(n: int):
    """Every place of a segment's runs but the first in the corpus."""
    def choose(table: pa.Table) -> pa.Table:
        runs, docs, places = (np.concatenate([np.frombuffer(x.as_py(), t) for x in table.column(c)])
                              for c, t in (("runs", "<i8"), ("docs", "<i8"), ("places", "<i4")))
        if table.column("segment")[0].as_py() < n:
            order = np.lexsort((places, docs, runs))
            later = order[1:][np.diff(runs[order]) == 0]
            runs, docs, places = runs[later], docs[later], places[later]
        return pa.table({"doc": docs, "at": places, "run": runs})
    return choose


def _cut(found: Words, runs: Runs, i: int, at: np.ndarray, repeated: np.ndarray, shortest: int) -> tuple[bytes, int]:
    """Text ``i`` without the passages of at least ``shortest`` words that its
    repeated runs cover; ``runs`` are those of text ``i``."""
    a, b = found.bounds[i], found.bounds[i + 1]
    begin, end = found.offsets[i], found.offsets[i + 1]
    here = np.isin(runs.hashes ^ mixed((runs.starts - a).astype(np.uint64)), repeated ^ mixed(at.astype(np.uint64)))
    depth = np.zeros(b - a + 1, np.int64)
    np.add.at(depth, runs.starts[here] - a, 1)
    np.add.at(depth, runs.stops[here] - a, -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(depth) > 0)).astype(np.int8)))
    starts = np.append(found.starts[a:b], end)
    out, kept_to, removed = [], begin, 0
    for first, stop in zip(edges[::2], edges[1::2]):
        if stop - first >= shortest:
            out.append(found.data[kept_to:starts[first]])
            kept_to = starts[stop]
            removed += int(stop - first)
    out.append(found.data[kept_to:end])
    return np.concatenate(out).tobytes(), removed


@F.arrow_udf(StructType().add("text", StringType()).add("removed", LongType()))
def _without_runs(texts: pa.Array, at: pa.Array, runs: pa.Array, shortest: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts, at, runs], names=["text", "at", "run"])
    cut, removed = [], []
    for part in slices(batch, "text"):
        found = scan_words(part.column("text"))
        runs = find_runs(found)
        order = np.argsort(runs.starts, kind="stable")
        runs = Runs(runs.hashes[order], runs.starts[order], runs.stops[order])
        bounds = np.searchsorted(runs.starts, found.bounds)
        for i in range(part.num_rows):
            places, text, words = part.column("at")[i], b"", 0
            if places.is_valid:
                own = slice(bounds[i], bounds[i + 1])
                text, words = _cut(found, Runs(runs.hashes[own], runs.starts[own], runs.stops[own]), i,
                                   places.values.to_numpy(), part.column("run")[i].values.to_numpy().view(np.uint64), shortest[0].as_py())
            cut.append(text)
            removed.append(words)
    return pa.StructArray.from_arrays(
        [pa.array(cut, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())], names=["text", "removed"])


def drop_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shortest: int = PASSAGE_WORDS) -> DataFrame:
    """Every document, less the passages that an earlier one has.

    Repeated passages of fewer than ``shortest`` words stay, so that common
    phrases do; 0 removes every repeated run of ``RUN`` sentences, however short.

    Returns ``row`` (the input row as a struct, so its column names cannot
    clash), ``text`` (what is left) and ``removed_words``. A document may end
    up empty but is never dropped; a missing text stays missing. Rows that
    share an id count as one document. Rows without an id stay as they are.

    The runs are shuffled once, in a few large cells per slice of text.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("doc"),
                            F.col(text_column).alias("text"))
    texts = rows.where("doc is not null").select("doc", "text")
    n = segments_for(documents.sparkSession, sum_of(texts, "octet_length(text)"))
    packets = texts.mapInArrow(_run_packets(n), "segment bigint, runs binary, docs binary, places binary")
    later = packets.groupBy("segment").applyInArrow(_later_places(n), "doc bigint, at int, run bigint")
    spans = later.groupBy("doc").agg(F.collect_list("at").alias("at"), F.collect_list("run").alias("runs"))
    found = F.col("at").isNotNull()
    cut = F.when(found, _without_runs(F.when(found, F.col("text")), "at", "runs", F.lit(shortest)))  # other texts stay in the JVM
    return rows.join(spans, "doc", "left").withColumn("cut", cut).select(
        "row", F.when(F.col("text").isNotNull(), F.coalesce("cut.text", "text")).alias("text"),
        F.coalesce("cut.removed", F.lit(0)).alias("removed_words"))
