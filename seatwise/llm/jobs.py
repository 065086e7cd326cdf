"""The operators with production parameters, over a folder of tables.

Each job takes a Spark session and a folder that holds ``documents.parquet``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), and where it needs
them ``labels.parquet`` and ``embeddings.parquet``. Tokenizer files are found
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (
    bloom_lm, collocations, embedding_dedup, leak_index, merge_pieces, minmax_dedup, packing, quality_model, quality_rules,
    repeated_spans, source_audit, storage, token_files,
)


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids: where each
    piece lies, and a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read these back, and return each
    document's place and a checksum of its ids."""
    path = storage.new_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return minmax_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one in ten is held out."""
    training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return bloom_lm.score_texts(_table(spark, data_dir, "documents"), training)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


#: Documents below this chance of being good count as bad.
GOOD_FROM = 0.3


def quality_column(spark: SparkSession, documents: DataFrame, data_dir: str) -> Column:
    """Quality score for rows of ``documents``, learned from the labels of the
    four fifths of them that are not held out."""
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    labels = _table(spark, data_dir, "labels").where(training).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(documents, labels, ("n_chars",))
    return quality_model.quality(model, F.col("text"), F.col("n_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction for every document; one in five is held
    out from training."""
    documents = _table(spark, data_dir, "documents")
    scored = documents.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                              quality_column(spark, documents, data_dir).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return repeated_spans.drop_repeated_spans(_table(spark, data_dir, "documents")).select(
        "row.doc_id", "text", "removed_words")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a merge-type piece model and decode it
    again; checksums of the ids and of the decoded text."""
    model = tokenizer("piece_bpe_32k.model")
    decoded = _table(spark, data_dir, "documents").select(
        "doc_id", merge_pieces.round_trip(F.col("text"), model).alias("pieces")).select("doc_id", "pieces.*")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which
    terms mark each of them."""
    return source_audit.compare_sources(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ``benchmark.parquet``, with a checksum
    of the items found."""
    found = leak_index.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that occur together most above chance."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))
