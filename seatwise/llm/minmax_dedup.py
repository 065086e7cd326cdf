"""Near-duplicate documents by min-max hashing of word shingles.

Each text is the set of its runs of five words. One pass of a hash function
over the set keeps both its smallest and its largest value, which gives two
signature values for one evaluation. Signatures are cut into bands; documents
that agree in a band become candidates, and candidates are confirmed on their
full sets.

Work stays in proportion to the corpus in spite of large groups of copies:

* texts with equal sets form one class, which takes part once;
* in each band, members are compared with one member that a hash picks, a
  different one from band to band, instead of with each other;
* members that share a band but are still in different components after that
  are then all compared, so that no link between components is lost. Blocks of
  them are compared inside tasks, and one link per pair of components leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.storage import stored
from seatwise.llm.textscan import combined, mixed, scan_words, slices

WORDS = 5
#: Similarity from which documents are linked, as a fraction of whole numbers.
SHARED, OF = 75, 100

#: 60 hash functions give 120 values in 30 bands of 4. A pair at the threshold
#: shares a band with a chance of 99.999 %.
HASHES, BANDS = 60, 30
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents on each side of a task that compares all of them.
BLOCK = 4096
#: Hash values handled at once; they stay in the processor's cache.
_SCAN_BYTES = 1 << 19


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the bounds of each text's
    hashes. A text with fewer words than a shingle has its whole word sequence
    as its only one; a text without words has none."""
    words = scan_words(texts)
    counts, first = words.counts, words.bounds[:-1]
    runs = combined(words.hashes, WORDS)
    sets = []
    for i in range(len(counts)):
        if counts[i] >= WORDS:
            found = np.sort(runs[first[i]:first[i] + counts[i] - WORDS + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif counts[i]:
            sets.append(combined(words.hashes[first[i]:first[i] + counts[i]], int(counts[i])))
        else:
            sets.append(runs[:0])
    return np.concatenate(sets), np.concatenate(([0], np.cumsum(list(map(len, sets)))))


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band hashes (row per set) of non-empty sets that begin at ``starts``."""
    parts = np.empty((len(starts), 2 * HASHES), np.uint64)
    for i, factor in enumerate(_FACTORS):
        hashed = values * factor
        parts[:, i] = np.minimum.reduceat(hashed, starts)
        parts[:, HASHES + i] = np.maximum.reduceat(hashed, starts)
    rows = parts.reshape(len(starts), BANDS, -1)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(starts), 1))
    for i in range(rows.shape[2]):
        bands = mixed(bands * np.uint64(31) + rows[:, :, i])
    return bands


def _sketches(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, _SCAN_BYTES):
                values, bounds = shingles(part.column(text_column))
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                keys = np.zeros((2, part.num_rows), np.uint64)
                bands = np.zeros((0, BANDS), np.uint64)
                if len(some):
                    starts = bounds[:-1][some]
                    keys[0, some] = np.add.reduceat(values, starts)
                    keys[1, some] = np.add.reduceat(mixed(values), starts)
                    bands = signatures(values, starts)
                lists = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column).cast(pa.int64()), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys),
                     pa.ListArray.from_arrays(pa.array(lists), pa.array(bands.ravel().view(np.int64)))],
                    names=["doc", "n", "key1", "key2", "bands"])

    return documents.select(id_column, text_column).mapInArrow(
        sketch, "doc bigint, n bigint, key1 bigint, key2 bigint, bands array<bigint>")


def _full_sets(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, _SCAN_BYTES):
                values, bounds = shingles(part.column(text_column))
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))],
                    names=["doc", "set"])

    return documents.select(id_column, text_column).mapInArrow(read, "doc bigint, set array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("set").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(
        OF * both >= SHARED * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _links_between(table: pa.Table) -> pa.Table:
    """A link for each pair of components that has one between the two sides
    of a cell, or within its only side."""
    docs, component = table.column("doc").to_numpy(), table.column("c").to_numpy()
    sets = table.column("set").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(docs)), sizes)
    _, column, shared = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    often = shared > 1  # others are in one set only
    column, row = (np.cumsum(often) - 1)[column[often[column]]], row[often[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    second = table.column("second").to_numpy()
    left, right = np.flatnonzero(~second), np.flatnonzero(second if second.any() else ~second)
    both = np.zeros((len(left), len(right)), np.float32)
    columns = int(often.sum())
    width = min(columns, max(64, (16 << 20) // len(docs)))  # held at once as a dense matrix
    for at in range(0, columns, width or 1):
        part = slice(*np.searchsorted(column, (at, at + width)))
        has = np.zeros((len(docs), width), np.float32)
        has[row[part], column[part] - at] = 1
        both += has[left] @ has[right].T
    total = sizes[left].astype(np.float32)[:, None] + sizes[right].astype(np.float32)[None]
    near = np.flatnonzero((OF + SHARED) * both >= SHARED * total)
    names, group = np.unique(component, return_inverse=True)
    i, j = left[near // len(right)], right[near % len(right)]
    pair = np.minimum(group[i], group[j]) * len(names) + np.maximum(group[i], group[j])
    _, first = np.unique(np.where(group[i] == group[j], -1, pair), return_index=True)
    first = first[group[i[first]] != group[j[first]]]
    return pa.table({"a": docs[i[first]], "b": docs[j[first]]})


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of every document under links of at least 75 % similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that can
    be reached over links, its own included) and ``kept`` (whether that is its
    own). There is one row per input row. A text without words links with
    nothing. Rows that share an id count as one document that has each row's
    links; a row with a missing id is kept and named by no component. Other
    columns are not read.
    """
    docs = stored(_sketches(documents, id_column, text_column), "sketches")
    key = ["n", "key1", "key2"]
    classes = docs.where("n > 0 and doc is not null").groupBy(*key).agg(
        F.min("doc").alias("first"), F.any_value("bands").alias("bands"))
    members = stored(classes.select("first", F.explode("bands").alias("band")), "bands")

    picked = members.groupBy("band").agg(
        F.min_by("first", F.xxhash64("first", "band")).alias("b"), F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(picked, "band").select("band", F.col("first").alias("a"), "b"), "shared-bands")
    wanted = shared.select(F.col("a").alias(id_column)).distinct()
    sets = stored(_full_sets(documents.select(id_column, text_column).join(wanted, id_column, "left_semi"),
                             id_column, text_column), "sets")
    links = stored(_confirmed(shared.where("a <> b").select("a", "b").distinct(), sets), "links")
    found = connected_components(links)

    placed = shared.select("band", "a").join(found.withColumnRenamed("node", "a"), "a", "left").select(
        "band", "a", F.coalesce("component", "a").alias("c"))
    apart = placed.groupBy("band").agg(
        F.min("c").alias("low"), F.max("c").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    ).where("low < high").select("band", "blocks")
    cells = placed.join(apart, "band").withColumn("block", F.pmod(F.xxhash64("a"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("second"), F.col("a").alias("doc"), "c")
    rest = cells.join(sets, "doc").groupBy("band", "low", "high").applyInArrow(_links_between, "a bigint, b bigint")
    found = connected_components(links.unionByName(rest)).withColumnRenamed("node", "first")

    named = classes.select(*key, "first").join(found, "first", "left").select(
        *key, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc")
    return docs.select("doc", *key).join(named, key, "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))
