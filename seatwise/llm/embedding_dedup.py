"""Near-duplicate vectors by sorted projection passes.

A pass gives every vector a code of random-hyperplane signs and sorts the
vectors of each label by it, so that vectors at a small angle tend to become
neighbours. Each vector is compared with a bounded window of neighbours, and
similar pairs become links. Passes use different hyperplanes; their links are
united into components.

Where more vectors share the start of a code than a window holds, neighbours
can be missed. Vectors of such a crowd that are still in different components
are then all compared. A label whose crowds would take more comparisons than
the label itself is compared as a whole.

The number of links of a vector is then counted within its component: the
component is cut into blocks by a hash, and pairs of blocks are compared as
small matrix products in tasks of their own. Only counts leave a task. Crowds
are compared in the same way, and one link per pair of components leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.storage import stored

BITS, WINDOW = 32, 48
#: Chance that all passes together miss a pair at the threshold.
MISSED = 1e-6
#: Vectors per side of a task that compares all of them.
BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of unit length in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    scale = np.abs(rows).max(axis=1, keepdims=True)  # keeps squares from over- or underflowing
    rows = rows / scale
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def depth_for(vectors: int) -> int:
    """First bits of a code that cut an evenly spread label of so many vectors
    to at most half a window."""
    return 1 + math.ceil(math.log2(max(vectors, WINDOW) / WINDOW))


def passes_for(vectors: int, threshold: float) -> int:
    """Passes that a label of so many vectors needs.

    A hyperplane separates a pair with a chance of its angle over pi. The pair
    meets in a window or a crowd if it agrees in the first ``depth_for`` bits,
    so larger labels need more passes for the same recall.
    """
    met = (1 - math.acos(threshold) / math.pi) ** depth_for(vectors)
    return math.ceil(math.log(MISSED) / math.log(1 - met))


def _coded(passes: int, carried: tuple[str, ...]):
    """One row per vector and pass, with the pass's code and some columns."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                planes = np.random.default_rng(length).standard_normal((length, passes * BITS))
                signs = (_matrix(part.column("vector")) @ planes > 0).reshape(-1, passes, BITS)
                codes = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                for i in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(codes), i)), pa.array(codes[:, i]),
                         *(part.column(c) for c in carried)],
                        names=["pass", "code", *carried])
    return code


def _neighbours(threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if tail is not None:
                rows = pa.concat_tables([tail, rows])
            tail = rows.slice(max(0, len(rows) - WINDOW))
            ids = rows.column("id").to_numpy()
            groups = np.stack([rows.column(c).to_numpy() for c in ("pass", "label")], axis=1)
            for start, stop in _runs(groups):
                vectors = _matrix(rows.column("vector").slice(start, stop - start))
                for step in range(1, min(WINDOW, stop - start - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", vectors[:-step], vectors[step:]) >= threshold) + start
                    if len(near):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[near]), pa.array(ids[near + step])], names=["a", "b"])
    return link


def _runs(groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of equal rows."""
    cuts = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
    return zip(np.append(0, cuts).tolist(), np.append(cuts, len(groups)).tolist())


def _count_links(threshold: float):
    def count(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        ids = table.column("id").to_numpy()
        vectors = _matrix(table.column("vector"))
        near = vectors[side == 0] @ vectors[side == 1].T >= threshold if side.any() else vectors @ vectors.T >= threshold
        if side.any():
            ids, links = np.concatenate((ids[side == 0], ids[side == 1])), np.concatenate((near.sum(1), near.sum(0)))
        else:
            np.fill_diagonal(near, False)
            links = near.sum(1)
        return pa.table({"id": ids, "links": links.astype(np.int64)})
    return count


def _links_between(threshold: float):
    """A link for each pair of components that has one between the two sides
    of a cell, or within its only side."""
    def link(table: pa.Table) -> pa.Table:
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        names, group = np.unique(table.column("c").to_numpy(), return_inverse=True)
        vectors = _matrix(table.column("vector"))
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == side.max())
        near = (vectors[left] @ vectors[right].T >= threshold) & (group[left][:, None] != group[right])
        i, j = np.nonzero(near)
        i, j = left[i], right[j]
        _, first = np.unique(np.minimum(group[i], group[j]) * len(names) + np.maximum(group[i], group[j]), return_index=True)
        return pa.table({"a": ids[i[first]], "b": ids[j[first]]})
    return link


def _links_in_crowds(usable: DataFrame, found: DataFrame, passes: int, depth: int, threshold: float) -> DataFrame:
    """Links between the components that ``found`` has within each crowd."""
    key = ["label", "pass", "start"]
    codes = stored(usable.mapInArrow(_coded(passes, ("label", "id")), "pass bigint, code bigint, label bigint, id bigint").select(
        "label", "pass", F.shiftright("code", BITS - depth).alias("start"), "id"), "vector-codes")
    crowds = codes.groupBy(*key).agg(F.count("*").cast("double").alias("size")).where(F.col("size") > WINDOW + 1)
    labels = usable.groupBy("label").agg(F.count("*").cast("double").alias("all"))
    labels = crowds.groupBy("label").agg(F.sum(F.col("size") * F.col("size")).alias("pairs")).join(labels, "label").select(
        "label", (F.col("pairs") > F.col("all") * F.col("all")).alias("whole"))
    parts = codes.join(crowds.join(labels.where("not whole"), "label", "left_semi"), key, "left_semi")
    wholes = usable.join(labels.where("whole"), "label", "left_semi").select(
        "label", F.lit(-1).cast("bigint").alias("pass"), F.lit(0).cast("bigint").alias("start"), "id")
    placed = stored(parts.unionByName(wholes).join(found, "id", "left").select(
        *key, "id", F.coalesce("component", "id").alias("c")), "crowds")

    # The largest component of a crowd is compared with the others, not with itself.
    apart = placed.groupBy(*key, "c").agg(F.count("*").alias("n")).groupBy(*key).agg(
        F.max(F.struct("n", "c")).alias("main"), F.sum("n").alias("n")).where("main.n < n").select(
        *key, F.col("main.c").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("others"),
        F.ceil(F.col("main.n") / BLOCK).cast("int").alias("mains"))
    in_main, mixed = F.col("c") == F.col("main"), F.xxhash64("id")
    cells = placed.join(apart, key).withColumn(
        "block", F.when(in_main, F.col("others") + F.pmod(mixed, "mains")).otherwise(F.pmod(mixed, "others")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))))
    return cells.select(
        *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "c",
    ).join(usable.select("id", "vector"), "id").groupBy(*key, "low", "high").applyInArrow(
        _links_between(threshold), "a bigint, b bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links and component of every vector among the vectors of its label.

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold``. Returns ``vec_id``, ``n_links``, ``component_id`` (smallest
    id that can be reached over links, its own included) and ``kept`` (whether
    that is its own), one row per input row.

    A vector links with nothing if it, its label or its id is missing, if it
    is empty or zero, or if it holds a missing or non-finite number. Vectors
    of different lengths are never compared. Rows that share an id stand for
    one vector, the smallest of theirs, and get the same result.
    """
    all_rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"),
                              F.col(vector_column).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = all_rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine
                            & F.exists("vector", lambda x: x != 0))
    # Only vectors of one length share a group.
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", F.xxhash64("row.label", F.size("row.vector")).alias("label"), "row.vector")
    usable = stored(usable, "vectors")
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    order = ["pass", "label", "code", "id"]
    passes = passes_for(largest, threshold)
    coded = usable.mapInArrow(_coded(passes, ("label", "id", "vector")),
                              "pass bigint, code bigint, label bigint, id bigint, vector array<double>")
    links = stored(coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours(threshold), "a bigint, b bigint").distinct(), "vector-links")
    found = connected_components(links).withColumnRenamed("node", "id")
    rest = _links_in_crowds(usable, found, passes, depth_for(largest), threshold)
    joined = found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(rest)
    found = connected_components(joined).withColumnRenamed("node", "id")

    members = usable.join(found, "id")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = members.join(blocks, "component").withColumn("block", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    counts = cells.select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "vector",
    ).groupBy("component", "low", "high").applyInArrow(_count_links(threshold), "id bigint, links bigint")
    counts = counts.groupBy("id").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "id")
    return all_rows.select("id").join(found.join(counts, "id"), "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
