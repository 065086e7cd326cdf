"""Language-model scores from a log-frequency Bloom filter.

The model is learned from the training documents of the corpus itself. Counts
of word pairs go into a Bloom filter by their logarithm: a pair seen at least
``2**j`` times is entered for every level up to ``j``, once more if its count lies
in the upper half of its last level, and is read back by probing level after
level until one is missing. That gives the smallest count it can have, so the
pairs of a context never add up to more than it has.

The filter also reports a few pairs that never occurred. A pair counts less the
likelier it is such an error, given how often its two words occur, and room for
the errors is left in each context. What remains goes to the words' own
frequencies, so the probabilities after any word add up to at most 1, but for
chance in the errors.

Texts are read once. Each task turns its texts into blocks: a sorted list of
the block's distinct word hashes, and the texts as places in that list. Only
these lists are shuffled to add up counts, one row per block and segment of
the hash range, so a very frequent word costs one number per block. The
filter is built in segments too, as many as keep each below half of
``FILTER_BYTES``. They are sent to the workers in groups of at most that size; a
larger model takes more passes over the blocks, never a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored
from seatwise.llm.textscan import mixed, scan_words, slices

#: Text bytes in a block; one longer text makes a block of its own.
BLOCK_BYTES = 8 << 20
#: Size of one broadcast.
FILTER_BYTES = 64 << 20
BITS_PER_ENTRY, PROBES = 12, 8
#: Added to a level for the entry that marks its upper half.
UPPER = 64
#: Pairs looked up at once.
PROBED = 1 << 17
#: Added to every word count.
ADDED = 0.1
#: Occurrences of a context that the words' own frequencies weigh as much as.
PRIOR = 100
#: How much likelier two words follow each other than in any order.
AFFINITY = 10

_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word

BLOCKS = ("block bigint, doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, "
          "places binary, words binary, counts binary, trained bigint")


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut ``values`` into binary cells of ``lengths`` items."""
    ends = np.concatenate(([0], np.cumsum(lengths))) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _segments(keys: np.ndarray, n: int) -> np.ndarray:
    """Segment of each hash: equal parts of the hash range, in its order."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            found = scan_words(part.column("text"))
            lengths = found.counts + 1
            words, places = np.unique(np.insert(found.hashes, found.bounds[1:], _END), return_inverse=True)
            training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(places[np.repeat(training, lengths)], minlength=len(words)).astype("<i8")
            whole = pa.array([0, part.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays(whole, part.column("doc_id")),
                 pa.ListArray.from_arrays(whole, pa.array(training)), pa.ListArray.from_arrays(whole, pa.array(lengths)),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (places.astype("<i4"), words, counts)),
                 pa.array([int(counts.sum())])],
                names=["block", "doc_ids", "training", "lengths", "places", "words", "counts", "trained"])
            block += 1


def _column(row: pa.RecordBatch, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(row.column(name)[0].as_py(), dtype)


def _pairs(words: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before it, and the place of the latter."""
    before = np.roll(places, 1)
    before[np.cumsum(lengths) - lengths] = np.searchsorted(words, _END)
    return mixed(words[before] * np.uint64(0x2545F4914F6CDD1D) + words[places]), before


def _word_packets(n: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                words = _column(row, "words", "<u8")
                sizes = np.bincount(_segments(words, n), minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n)), pa.array(np.full(n, row.column("block")[0].as_py())),
                     _binary(words, sizes), _binary(_column(row, "counts", "<i8"), sizes)],
                    names=["segment", "block", "words", "counts"])
    return send


def _add_up(table: pa.Table) -> pa.Table:
    """Corpus-wide counts of a segment's words, for every block that has them."""
    words, counts = (np.concatenate([np.frombuffer(x.as_py(), t) for x in table.column(c)])
                     for c, t in (("words", "<u8"), ("counts", "<i8")))
    distinct, where = np.unique(words, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, where, counts)
    sizes = np.array([len(x.as_py()) // 8 for x in table.column("words")])
    return pa.table({
        "segment": table.column("segment"), "block": table.column("block"), "totals": _binary(totals[where], sizes),
        "types": pa.array(np.full(len(sizes), np.count_nonzero(totals)))})


def _pair_packets(n: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lengths = row.column("lengths").flatten().to_numpy()
                pairs, _ = _pairs(_column(row, "words", "<u8"), _column(row, "places", "<i4"), lengths)
                training = row.column("training").flatten().to_numpy(zero_copy_only=False)
                pairs, counts = np.unique(pairs[np.repeat(training, lengths)], return_counts=True)
                sizes = np.bincount(_segments(pairs, n), minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n)), _binary(pairs.astype("<u4"), sizes), _binary(counts.astype("<u4"), sizes)],
                    names=["segment", "pairs", "counts"])
    return send


def _level_hash(pairs: np.ndarray, level: int) -> np.ndarray:
    return mixed(pairs.astype(np.uint64) + np.uint64(level << 32))


def _bit(h: np.ndarray, probe: int, sizes: np.ndarray | np.uint64) -> np.ndarray:
    """Position of a probe's bit in a segment of ``sizes`` bits."""
    step = h >> np.uint64(32) | np.uint64(1)
    return (h + np.uint64(probe) * step & np.uint64(0xFFFFFFFF)) * sizes >> np.uint64(32)


def _build_segment(table: pa.Table) -> pa.Table:
    pairs, counts = (np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table.column(c)]) for c in ("pairs", "counts"))
    pairs, where = np.unique(pairs, return_inverse=True)
    totals = np.maximum(np.bincount(where, counts), 1)
    levels = np.log2(totals).astype(np.int64)
    upper = totals >= 1.5 * 2.0 ** levels
    size = max(64, int((levels + 1 + upper).sum()) * BITS_PER_ENTRY)
    bits = np.zeros(size, bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        for h in (_level_hash(pairs[levels >= level], level),
                  _level_hash(pairs[upper & (levels == level)], UPPER + level)):
            for probe in range(PROBES):
                bits[_bit(h, probe, np.uint64(size))] = True
    return pa.table({"segment": table.column("segment").slice(0, 1), "size": pa.array([size]),
                     "errors": pa.array([float(bits.mean()) ** PROBES]),
                     "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


class PairFilter:
    """Approximate counts of word pairs in segments ``first`` and following."""

    def __init__(self, segments: int, first: int, table: pa.Table):
        self.segments, self.first = segments, first
        bits = table.column("bits").cast(pa.large_binary()).combine_chunks()
        self.sizes = table.column("size").to_numpy().astype(np.uint64)
        self.starts = np.cumsum([0, *pc.binary_length(bits).to_pylist()])[:-1].astype(np.uint64) * np.uint64(8)
        # The cells of a binary column lie one after another already.
        self.bits = np.frombuffer(bits.buffers()[2] or b"", np.uint8)

    def covers(self, pairs: np.ndarray) -> np.ndarray:
        at = _segments(pairs, self.segments) - self.first
        return (at >= 0) & (at < len(self.sizes))

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """0 for a pair never seen, else the smallest count it can have."""
        segment = _segments(pairs, self.segments) - self.first
        sizes, starts, short = self.sizes[segment], self.starts[segment], pairs.astype(np.uint32)

        def entered(left: np.ndarray, level: int) -> np.ndarray:
            h = _level_hash(short[left], level)
            for probe in range(PROBES):
                at = _bit(h, probe, sizes[left]) + starts[left]
                found = self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
                left, h = left[found], h[found]
            return left

        counts, left, level = np.zeros(len(pairs)), entered(np.arange(len(pairs)), 0), 0
        while len(left):
            counts[left] = 2.0 ** level
            above = entered(left, level + 1)
            if level:  # a single occurrence has no upper half
                counts[entered(np.setdiff1d(left, above, assume_unique=True), UPPER + level)] *= 1.5
            left, level = above, level + 1
        return counts


@dataclass
class Mixture:
    """Probability of a word, alone and after another one."""

    trained: int  #: tokens learned from
    types: int  #: distinct ones
    errors: float  #: chance that the filter reports a pair that never occurred

    def alone(self, count: np.ndarray) -> np.ndarray:
        return (count + ADDED) / (self.trained + ADDED * (self.types + 1))

    def after(self, seen: np.ndarray, context: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Given the pair's count and those of its first and second word."""
        seen = np.minimum(seen, np.minimum(context, count))
        likely = AFFINITY * context * count / max(self.trained, 1)
        trust = likely / np.maximum(likely + self.errors, 1e-300)
        wrong = np.minimum(self.errors * self.types, AFFINITY * context)
        room = context * (1 + 2 * self.errors) + wrong + 4 * np.sqrt(wrong)
        return (seen * trust + PRIOR * self.alone(count)) / (room + PRIOR)


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    ``training`` marks the documents to learn from. A text's tokens are its
    words and one end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (from word frequencies alone) and ``score`` (with word pairs). A missing
    or empty text is its end alone; repeated rows get equal scores; where
    ``training`` is unknown the document is learned from.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"),
        F.coalesce(training, F.lit(True)).alias("training")).mapInArrow(_to_blocks, BLOCKS), "blocks")

    totals = stored(blocks.select("block", "words", "counts").mapInArrow(
        _word_packets(n), "segment bigint, block bigint, words binary, counts binary"
    ).groupBy("segment").applyInArrow(_add_up, "segment bigint, block bigint, totals binary, types bigint"), "totals")
    trained = blocks.agg(F.sum("trained")).first()[0] or 0
    # A pair seen k times makes at most k entries.
    parts_needed = max(n, -(-trained * BITS_PER_ENTRY // (4 * FILTER_BYTES)))
    segments = stored(blocks.select("lengths", "training", "places", "words").mapInArrow(
        _pair_packets(parts_needed), "segment bigint, pairs binary, counts binary"
    ).groupBy("segment").applyInArrow(_build_segment, "segment bigint, size bigint, errors double, bits binary"), "filter")
    types = totals.groupBy("segment").agg(F.any_value("types").alias("t")).agg(F.sum("t")).first()[0] or 0

    lists = totals.groupBy("block").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("segment", "totals"))), lambda x: x["totals"]).alias("totals"))
    ready = blocks.drop("counts", "trained").join(lists, "block")
    built = segments.orderBy("segment").select("size", "errors").collect()
    sizes = [r["size"] for r in built]
    mixture = Mixture(trained, types, max((r["errors"] for r in built), default=0.0))
    groups, held = [[]], 0
    for i, size in enumerate(sizes):
        if held + size // 8 > FILTER_BYTES and groups[-1]:
            groups.append([])
            held = 0
        groups[-1].append(i)
        held += size // 8
    if len(groups) > 1:
        ready = stored(ready, "ready-blocks")
    parts = []
    for group in groups:
        first, last = (group[0], group[-1]) if group else (0, -1)
        chosen = segments.where(F.col("segment").between(first, last)).orderBy("segment").select("size", "bits")
        sent = spark.sparkContext.broadcast(PairFilter(parts_needed, first, chosen.toArrow()))
        part = ready.mapInArrow(_scorer(sent, mixture), SCORES)
        parts.append(part if len(groups) == 1 else stored(part, "scores"))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    if len(parts) > 1:
        scores = scores.groupBy("block", "place").agg(
            *(F.any_value(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")),
            F.sum("score").alias("score"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("bigint").alias("train_tokens"),
                         "base_score", "score")


SCORES = ("block bigint, place bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
          "base_score double, score double")


def _scorer(sent, mixture: Mixture):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                totals = np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in row.column("totals").flatten()])
                places, lengths = _column(row, "places", "<i4"), row.column("lengths").flatten().to_numpy()
                pairs, before = _pairs(_column(row, "words", "<u8"), places, lengths)
                alone = mixture.alone(totals)[places]
                mine = np.flatnonzero(known.covers(pairs))
                # Probing takes many times a part's size, so parts are small.
                seen = np.concatenate([np.zeros(0), *(
                    known.counts(pairs[mine[at:at + PROBED]]) for at in range(0, len(mine), PROBED))])
                both = np.zeros(len(places))
                both[mine] = np.log10(mixture.after(seen, totals[before[mine]], totals[places[mine]]))
                starts = np.cumsum(lengths) - lengths
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row.column("block")[0].as_py())), pa.array(np.arange(n)),
                     row.column("doc_ids").flatten(),
                     pa.array(~row.column("training").flatten().to_numpy(zero_copy_only=False)), pa.array(lengths),
                     pa.array(np.add.reduceat((totals > 0)[places].astype(np.int64), starts)),
                     pa.array(np.add.reduceat(np.log10(alone), starts)), pa.array(np.add.reduceat(both, starts))],
                    names=["block", "place", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score
