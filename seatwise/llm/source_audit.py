"""How the sources of a language differ in the terms they use.

A text is read as chunks between white space. Chunks are counted per document;
each chunk that occurs anywhere is then split into terms once, however many
documents have it, and its terms are joined back to the counts. Blocks of texts
and segments of the chunk range exchange them as described in
:mod:`seatwise.llm.packets`.

The shares of two groups in a term are compared by a triangular discrimination
in whole numbers: ``(p - q)**2 / (p + q)``, each share in billionths and
smoothed by two occurrences per term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.packets import from_planes, lists, planes, rows_of, segment_of, segments_for, sum_of
from seatwise.llm.storage import stored
from seatwise.llm.textscan import ranges, scan_words, slices, word_texts

#: Text bytes in a block; one longer text makes a block of its own.
BLOCK_BYTES = 8 << 20
#: A language keeps the terms that at least this many of its documents have.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: A term is a run of ASCII letters and anything beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")

#: A block's ``members`` are the groups of its texts. ``entries`` of each text
#: follow one another: differences between numbers of chunks, and counts.
BLOCKS = ("block bigint, langs array<string>, sources array<string>, members binary, entries binary, places binary, "
          "counts binary, chunks array<string>, bytes bigint")


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            found = scan_words(part.column("text"))
            _, first, chunk = np.unique(found.hashes, return_index=True, return_inverse=True)
            chunks = word_texts(found, first)
            order = pc.sort_indices(chunks).to_numpy()  # neighbours that look alike compress well
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            pairs, counts = np.unique(found.text_of_word() * max(len(order), 1) + rank[chunk], return_counts=True)
            texts, places = np.divmod(pairs, max(len(order), 1))

            numbers: dict[tuple, int] = {}
            members = [numbers.setdefault(g, len(numbers)) for g in zip(part.column("lang").to_pylist(), part.column("source").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.array([[g[i] for g in numbers]], pa.list_(pa.string())) for i in (0, 1)),
                 planes(np.array(members, np.int64)), planes(np.bincount(texts, minlength=part.num_rows)),
                 planes(np.diff(places, prepend=0)), planes(counts),
                 lists(chunks.take(pa.array(order)), np.array([len(order)])), pa.array([chunks.nbytes])],
                names=["block", "langs", "sources", "members", "entries", "places", "counts", "chunks", "bytes"])
            block += 1


def _by_segment(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of texts by segment, else as they are, and how many each segment has."""
    segment = segment_of(scan_words(texts).hashes, n)
    return np.argsort(segment, kind="stable"), np.bincount(segment, minlength=n)


def _chunk_packets(n: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chunks = row.column("chunks").flatten()
            order, sizes = _by_segment(chunks, n)
            places = [planes(np.diff(x, prepend=0))[0] for x in np.split(order, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n)), pa.array(np.full(n, row.column("block")[0].as_py())), pa.array(places, pa.binary()),
                 lists(chunks.take(pa.array(order)), sizes)], names=["segment", "block", "places", "chunks"])
    return send


def _tokenize(table: pa.Table) -> pa.Table:
    """Terms of every chunk of a segment; each distinct chunk is split once."""
    packets = table.column("chunks").combine_chunks()
    coded = packets.flatten().dictionary_encode()
    found = [TERM.findall(chunk) for chunk in coded.dictionary.to_pylist()]
    lengths = np.array([len(x) for x in found], np.int64)
    terms = pa.array([t for x in found for t in x], pa.string())
    chosen = coded.indices.to_numpy()
    sizes = lengths[chosen]
    bounds = np.append(0, np.cumsum(packets.value_lengths().to_numpy()))
    cells = [planes(sizes[a:b])[0] for a, b in zip(bounds, bounds[1:])]
    starts = (np.cumsum(lengths) - lengths)[chosen]
    return pa.table({
        "block": table.column("block"), "chunk_places": table.column("places"), "sizes": pa.array(cells, pa.binary()),
        "terms": lists(terms.take(pa.array(ranges(starts, sizes))), np.diff(np.append(0, np.cumsum(sizes))[bounds]))})


def _term_packets(n: int):
    """Per block and segment of terms: occurrences and documents of each term by group."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            order = np.concatenate([np.zeros(0, np.int64), *(_restored(x) for x in row.column("chunk_places").flatten().to_pylist())])
            sizes = np.concatenate([np.zeros(0, np.int64), *(from_planes(x) for x in row.column("sizes").flatten().to_pylist())])
            terms = row.column("terms").flatten().flatten().dictionary_encode()
            starts, lengths = np.empty_like(order), np.empty_like(order)
            starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes

            members, entries, counts = (from_planes(row.column(c)[0].as_py()) for c in ("members", "entries", "counts"))
            places = _restored(row.column("places")[0].as_py())
            order, sizes = _by_segment(terms.dictionary, n)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            term = rank[terms.indices.to_numpy()[ranges(starts[places], lengths[places])]]
            text = np.repeat(np.repeat(np.arange(len(entries)), entries), lengths[places])
            here, where = np.unique(term * len(entries) + text, return_inverse=True)  # one entry per term and document
            occurrences = np.bincount(where, np.repeat(counts, lengths[places]), len(here)).astype(np.int64)
            term, text = np.divmod(here, len(entries))
            n_groups = len(row.column("langs").flatten())
            keys, where = np.unique(term * n_groups + members[text], return_inverse=True)
            term, group = np.divmod(keys, n_groups)
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)  # numbers within the packet
            values = (term - first[term], group, np.bincount(where, occurrences, len(keys)), np.bincount(where, minlength=len(keys)))
            ends = np.searchsorted(term, np.cumsum(sizes))[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n)), *(row.column(c).take(pa.array(np.zeros(n, np.int64))) for c in ("langs", "sources")),
                 lists(terms.dictionary.take(pa.array(order)), sizes),
                 *(pa.array([planes(x)[0] for x in np.split(v, ends)], pa.binary()) for v in values)],
                names=["segment", "langs", "sources", "terms", "term", "member", "n", "documents"])
    return send


def _restored(differences: bytes) -> np.ndarray:
    """Numbers from their differences, which may be negative."""
    return np.cumsum(from_planes(differences)) & 0xFFFFFFFF


def _add_up(table: pa.Table) -> pa.Table:
    """Counts of a segment's terms over all blocks, for the terms that are kept."""
    parts = []
    for row in rows_of(table.to_batches()):
        term, member, n, documents = (from_planes(row.column(c)[0].as_py()) for c in ("term", "member", "n", "documents"))
        if len(term):
            parts.append(pa.table({
                "lang": row.column("langs").flatten().take(pa.array(member)), "source": row.column("sources").flatten().take(pa.array(member)),
                "term": row.column("terms").flatten().take(pa.array(term)), "n": n, "documents": documents}))
    if not parts:
        return pa.table({"lang": pa.array([], pa.string()), "source": pa.array([], pa.string()), "term": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    added = pa.concat_tables(parts).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
    kept = added.group_by(["lang", "term"], use_threads=False).aggregate([("documents_sum", "sum")]).filter(
        pc.field("documents_sum_sum") >= MIN_DOCUMENTS)
    found = added.join(kept.select(["lang", "term"]), ["lang", "term"], join_type="left semi", use_threads=False)
    return found.select(["lang", "source", "term", "n_sum"]).rename_columns(["lang", "source", "term", "n"])


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` per ``lang``, ``source`` and ``term``, of the terms that
    the language keeps; ``documents`` has the first two and ``text``, none of
    them missing."""
    blocks = stored(documents.select("lang", "source", "text").mapInArrow(_to_blocks, BLOCKS), "chunks")
    n = segments_for(documents.sparkSession, sum_of(blocks, "bytes"))
    packets = blocks.select("block", "chunks").mapInArrow(
        _chunk_packets(n), "segment bigint, block bigint, places binary, chunks array<string>")
    split = packets.groupBy("segment").applyInArrow(
        _tokenize, "block bigint, chunk_places binary, sizes binary, terms array<string>")
    answer = ["chunk_places", "sizes", "terms"]
    answers = split.groupBy("block").agg(F.collect_list(F.struct(*answer)).alias("a")).select("block", *(F.col(f"a.{c}").alias(c) for c in answer))
    found = blocks.drop("chunks", "bytes").join(answers, "block").mapInArrow(
        _term_packets(n), "segment bigint, langs array<string>, sources array<string>, terms array<string>, term binary, "
        "member binary, n binary, documents binary")
    return found.groupBy("segment").applyInArrow(_add_up, "lang string, source string, term string, n bigint")


def _share(count: str, total: str) -> Column:
    """Smoothed share in billionths; decimals, since the product may pass 64 bits."""
    return F.expr(f"1 + (1000000000BD * CAST({count} + 2 AS DECIMAL(20, 0))) div CAST({total} + 2 * n_terms AS DECIMAL(20, 0))")


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's terms for each pair of a language's sources."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.column("shares").filter(pa.array(langs.indices.to_numpy() == code))
            p = rows.flatten().to_numpy().reshape(len(rows), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for a in range(p.shape[1]):
                total[a] += ((p - p[:, a:a + 1]) ** 2 // (p + p[:, a:a + 1])).sum(0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total.ravel())],
                                         names=["lang", "a", "b", "value"])


def compare_sources(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    source_column: str = "source") -> DataFrame:
    """Distances between the sources of each language, and what marks each.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row
    for each other source of the language: the distance, summed over all kept
    terms. Part ``term`` has up to ``TOP_TERMS`` terms that the source uses more
    than its language does. Ranks go from the greatest value on; equal values
    are ordered by item.

    Missing texts, languages and sources count as ''. Repeated rows are
    documents of their own. A source without any term is still compared. A task
    needs memory for a number per pair of a language's sources, of which the
    result has a row each.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (text_column, "text"), (lang_column, "lang"), (source_column, "source"))))
    kept = stored(count_terms(texts).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source")), "terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("n_terms"))
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "sources")
    members = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("members"))

    counts = F.map_from_entries("by_source")
    shares = kept.select("lang", counts.alias("counts")).join(langs, "lang").join(members, "lang").select("lang", F.expr(
        "transform(members, m -> 1 + (1000000000BD * CAST(coalesce(try_element_at(counts, m.source), 0) + 2 AS DECIMAL(20, 0)))"
        " div CAST(m.total + 2 * n_terms AS DECIMAL(20, 0)))").alias("shares"))
    sums = shares.mapInArrow(_pair_sums, "lang string, a bigint, b bigint, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    numbered = members.select("lang", F.posexplode("members.source").alias("place", "source"))
    one, other = (numbered.select("lang", F.col("place").cast("bigint").alias(p), F.col("source").alias(name)) for p, name in (("a", "source"), ("b", "item")))
    pairs = one.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    marks = used.join(totals, ["lang", "source"]).join(langs, "lang").withColumns(
        {"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)
