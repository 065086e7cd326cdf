"""Token files: the ids of a corpus in document order, in coded blocks.

A token file table is a folder of Parquet files. Each row is one block:

* ``file``, ``before``: the file's place in the order of files, and the ids
  before the block within that file;
* ``doc_ids``, ``lengths``: the documents of the block, in ascending order of
  their ids, and how many token ids each has;
* ``block``: the ids in the format of :mod:`seatwise.llm.mixing_coder`, which
  starts afresh in each block and carries a checksum.

Documents never span blocks, so any block can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.mixing_coder import decode_block, encode_block
from seatwise.llm.subwords import word_encoder
from seatwise.llm.textscan import slices

#: Text bytes in a block; one longer document makes a block of its own.
BLOCK_BYTES = 4 << 20

BLOCKS = "file bigint, before bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize whole texts, append ``end_id`` to each and write them to
    ``path`` in ascending order of their ids.

    A missing or empty text is its end id alone. Missing document ids come
    first; rows with equal ids stay neighbours in any order. Other columns are
    not read.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, text_column, BLOCK_BYTES):
                ids, bounds = encoder.encode(part.column(text_column))
                lengths = np.diff(bounds) + 1
                tokens = int(lengths.sum())
                one_list = pa.array([0, part.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([before]), pa.array([tokens]),
                     pa.ListArray.from_arrays(one_list, part.column(id_column).cast(pa.int64())),
                     pa.ListArray.from_arrays(one_list, pa.array(lengths)),
                     pa.array([encode_block(np.insert(ids, bounds[1:], end_id))], pa.binary())],
                    names=["file", "before", "tokens", "doc_ids", "lengths", "block"])
                before += tokens

    ordered = documents.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(code, BLOCKS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at ``path``: id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit). Fails where a block's checksum disagrees."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.groupBy("file").agg(F.sum("tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                doc_ids, lengths = (row.column(c).flatten() for c in ("doc_ids", "lengths"))
                ids = decode_block(row.column("block")[0].as_py())
                bounds = np.concatenate(([0], np.cumsum(lengths.to_numpy())))
                values = pa.Array.from_buffers(pa.binary(), len(doc_ids), [
                    None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(bounds[:-1] + row.column("start")[0].as_py()), lengths, values],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(firsts, "file").select(
        (F.col("first") + F.col("before")).alias("start"), "doc_ids", "lengths", "block"
    ).mapInArrow(decode, DOCUMENTS)
