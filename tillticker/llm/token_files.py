"""Token ids as ORC files in document order.

ORC stores integers in runs, keeps minimum and maximum ids for every stripe
and row group, and here also a Bloom filter on doc_id, so readers can take
stripes in parallel and skip those without the documents they look for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillticker.llm.storage import settled, text_of
from tillticker.llm.tokens import TextEncoder, text_blocks


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Writes doc_id and ids (the text's ids, then ``end_id``) to ``path``.

    Files cover rising ranges of doc_id, and rows rise within each.  A null
    text counts as empty.  Repeated doc_ids stay next to each other.
    """
    def encode(batches):
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            for at, n in text_blocks(batch.column("text")):
                ids, counts = encoder.encode(batch.column("text").slice(at, n))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
                bounds = np.concatenate([[0], np.cumsum(counts + 1)]).astype(np.int32)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, n),
                                       "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))})

    (docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids of every document, or of those a filter asks for."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_digests(files: DataFrame) -> DataFrame:
    """For each document of ``read_token_files``: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers)."""
    def digest(batches):
        for batch in batches:
            lists = batch.column("ids")
            data = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            counts = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = 4 * np.cumsum(counts)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "file": batch.column("file"), "n_tokens": pa.array(counts),
                "ids_crc32": pa.array([zlib.crc32(data[e - 4 * n:e]) for e, n in zip(ends.tolist(), counts.tolist())],
                                      pa.int64())})

    rows = settled(files.select("doc_id", "ids", F.input_file_name().alias("file"))
                   .mapInArrow(digest, "doc_id long, file string, n_tokens long, ids_crc32 long"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("sum"))
             .select("file", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(bases, "file")
            .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
