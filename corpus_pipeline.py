"""Prepare a text corpus for training, from raw documents to packed sequences.

``STAGES`` names the steps in order. Each takes the documents that the step
before it kept and returns the documents it keeps, with the columns of the
``documents`` table; the last returns packed sequences. ``run`` applies them
to a folder of tables and writes the result of every step, so a later step
never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import jobs, minmax_dedup, packing, quality_rules, repeated_spans, storage


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model finds good."""
    return docs.where(jobs.quality_column(spark, docs, sf_dir) >= jobs.GOOD_FROM)


def well_formed_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def first_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of repeated rows, one."""
    kept = minmax_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    left = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    # Comparing whole texts would shuffle them all, so look for repeated ids first.
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have, unless
    nothing is left of it."""
    cut = repeated_spans.drop_repeated_spans(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_texts),
    ("quality rules", well_formed_texts),
    ("near duplicates", first_of_near_copies),
    ("repeated passages", new_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
