"""Find benchmark passages in training documents with a positional index.

Every training word that some benchmark item uses becomes a posting: document,
place, word. The index is written once, in the order of the documents, and each
later step reads only the columns it needs.

A window is ``WINDOW`` neighbouring words of an item; a shorter item is one
window. Of each window, the postings of its two rarest words are shifted back
by their places in the item and intersected: what agrees is an alignment, a
place in a document where the item may begin. Only alignments are compared
word by word, with the text they lie in. So a window of which even one word is
rare costs few rows, however frequent its other words are.

What grows with the documents is joined by shuffles and never broadcast; the
anchors grow with the items only.

Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored

#: Words of a window, and how many of them make a near match.
WINDOW, NEAR = 10, 8

#: What stands between words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    """Lower-case words of a text, and '' before the first or after the last
    one if the text does not begin or end with a word."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), BETWEEN_WORDS)


def words_of(text: Column) -> Column:
    """Lower-case words of a text; none if it is missing."""
    return F.filter(_split(text), lambda w: w != "")


def _count_words(text: Column) -> Column:
    parts = F.transform(F.array(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)), lambda p: (
        F.size(p) - (p[0] == "").cast("int") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int")))
    return parts[0].cast("bigint")


def build_index(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``doc, at, term`` of the words in ``vocabulary`` (one column,
    ``term``), stored. ``documents`` has ``doc`` (any type) and ``text``."""
    placed = documents.select("doc", F.posexplode(_split(F.col("text"))).alias("at", "term"))
    return stored(placed.join(vocabulary, "term").select("doc", "at", "term"), "postings")


def _anchors(items: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest words of each window as rows ``item, pair, at, term``;
    windows that share both make one pair."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = items.select("item", F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
    rarity = placed.groupBy("item").agg(F.array_sort(F.collect_list(
        F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("words"))
    rarest = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))),
        lambda i: F.array_sort(F.slice(F.array_sort(F.transform(
            F.slice("words", i, WINDOW), lambda w: F.struct(w["n"].alias("n"), w["at"].alias("at"), w["term"].alias("term")))), 1, 2)))
    return rarity.select("item", F.posexplode(F.array_distinct(rarest)).alias("pair", "rarest")).select(
        "item", "pair", F.size("rarest").alias("needed"), F.inline("rarest")).drop("n")


def _alignments(anchors: DataFrame, index: DataFrame) -> DataFrame:
    """Places ``doc, item, shift`` where both words of a pair stand as in the item."""
    shifted = index.withColumnRenamed("at", "place").join(anchors, "term").select(
        "doc", "item", "pair", "needed", (F.col("place") - F.col("at")).alias("shift"), "at")
    both = shifted.groupBy("doc", "item", "pair", "needed", "shift").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return both.where("needed = 1 OR first < last").select("doc", "item", "shift").distinct()


def _compared(words: Column, places: Column) -> Column:
    """For each of ``places`` (``id, words, shift`` of an item): its ``id``, the
    places in ``words`` that lie inside windows of it, and whether it is near."""
    def same(place: Column) -> Column:
        marks = F.transform(place["words"], lambda w, i: F.when(F.get(words, place["shift"] + i) == w, "1").otherwise("0"))
        length = F.size(place["words"])
        return F.struct(place["id"].alias("id"), place["shift"].alias("shift"), length.alias("length"),
                        F.least(length, F.lit(WINDOW)).alias("window"), F.array_join(marks, "").alias("same"))

    def begins(item: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), item["length"] - item["window"]), lambda i: ~F.contains(
            F.substr(item["same"], i + 1, item["window"]), F.lit("0")))
        return F.struct(item.alias("item"), starts.alias("starts"))

    def judged(found: Column) -> Column:
        item, starts = found["item"], found["starts"]
        inside = F.flatten(F.transform(starts, lambda i: F.sequence(
            item["shift"] + i, item["shift"] + i + item["window"] - 1)))
        alike = F.exists(F.sequence(F.lit(0), item["length"] - 1), lambda i: F.length(
            F.replace(F.substr(item["same"], i + 1, F.lit(WINDOW)), F.lit("0"), F.lit(""))) >= NEAR)
        return F.struct(item["id"].alias("id"), inside.alias("hit"),
                        ((F.size(starts) > 0) | ((item["length"] >= WINDOW) & alike)).alias("near"))

    return F.transform(F.transform(F.transform(places, same), begins), judged)


def find_passages(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every document with the benchmark items it holds windows of.

    Returns ``row`` (the input row as a struct, so its column names cannot
    clash), ``n_words``, ``n_hit`` (words inside any occurring window), ``items``
    (ids of items with an occurring window, as sorted strings) and
    ``near_items`` (those of which some window occurs with its two rarest words
    and at least ``NEAR`` of ``WINDOW`` in place; exact ones included). Missing
    texts have no words. Repeated rows get equal results; rows that share an id
    but not the text are told apart. Items that share an id count as one;
    items without an id are not searched for.
    """
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    rows = documents.select(F.struct("*").alias("row"), doc.alias("doc"), F.col(text_column).alias("text"))
    sought = items.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("id"), words_of(F.col(item_text_column)).alias("words")).distinct()
    sought = sought.where(F.size("words") > 0).select(F.struct("id", F.xxhash64("words").alias("text")).alias("item"), "words")

    index = build_index(rows, sought.select(F.explode("words").alias("term")).distinct())
    # Stored, so that Spark knows how small they are before it joins them.
    anchors = stored(_anchors(sought, index), "anchors")
    places = _alignments(anchors, index).join(sought, "item").groupBy(F.col("doc").alias("found_in")).agg(
        F.collect_list(F.struct(F.col("item.id").alias("id"), "words", "shift")).alias("places"))
    beside = rows.withColumn("n_words", _count_words(F.col("text"))).join(
        places.hint("shuffle_hash"), F.col("doc") == F.col("found_in"), "left")
    # One lambda variable holds the split text, which is then split only once.
    found = F.when(F.col("places").isNotNull(), F.transform(
        F.array(_split(F.col("text"))), lambda words: _compared(words, F.col("places")))[0])

    def ids(which) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter("found", which), lambda x: x["id"])))

    none = F.array().cast("array<string>")
    n_hit = F.size(F.array_distinct(F.flatten(F.transform("found", lambda x: x["hit"]))))
    return beside.select("row", "n_words", found.alias("found")).select(
        "row", "n_words", F.when(F.col("found").isNull(), 0).otherwise(n_hit).cast("bigint").alias("n_hit"),
        F.coalesce(ids(lambda x: F.size(x["hit"]) > 0), none).alias("items"), F.coalesce(ids(lambda x: x["near"]), none).alias("near_items"))
