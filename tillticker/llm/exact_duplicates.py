"""Exact duplicates through an extendible-hash index on shared files.

A text's 64-bit hash names its slot.  The directory starts with one bucket
and doubles while buckets hold too many different hashes, so every bucket is
a range of hash prefixes of about equal load.  One task owns each bucket: it
reads the bucket's texts in hash order, chains different texts that share a
hash, comparing their bytes, and writes the bucket's index entries.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillticker.llm.storage import settled, shared_folder, text_of

BUCKET_HASHES = 20_000
MAX_DEPTH = 20  # the directory has 2^20 slots at most
_INDEX = "bucket int, hash long, text_sha256 string, keep_id long, group_size long"


def slot_of(column: str, depth: int) -> Column:
    return F.shiftrightunsigned(F.col(column), 64 - depth).cast("int") if depth else F.lit(0)


def split_buckets(loads: dict[int, int], max_depth: int, capacity: int) -> list[tuple[int, int]]:
    """The directory for ``loads`` (hashes in each slot at ``max_depth``): a
    pair (slot, bucket) for every used slot.

    A bucket of depth d holds the slots that share their first d bits; it is
    split in two while it holds more than ``capacity`` hashes.
    """
    buckets, pending = [], [(0, sorted(loads))]
    while pending:
        depth, slots = pending.pop()
        if depth == max_depth or sum(loads[s] for s in slots) <= capacity:
            buckets.append(slots)
            continue
        bit = 1 << (max_depth - depth - 1)
        halves = [s for s in slots if not s & bit], [s for s in slots if s & bit]
        pending += [(depth + 1, half) for half in halves if half]
    return [(slot, number) for number, slots in enumerate(buckets) for slot in slots]


def _merge_batch_copies(batches):
    """One row for each different text of a batch, so that a text with very
    many copies doesn't reach its owner row by row."""
    for batch in batches:
        codes = batch.column("text").dictionary_encode()
        groups = pa.table({"code": codes.indices, "doc_id": batch.column("doc_id"), "hash": batch.column("hash")}) \
            .group_by(["code", "hash"]).aggregate([("doc_id", "max"), ("doc_id", "count")]).combine_chunks()
        for part in pa.table({"hash": groups["hash"], "keep_id": groups["doc_id_max"],
                              "copies": groups["doc_id_count"],
                              "text": codes.dictionary.take(groups["code"].combine_chunks())}).to_batches():
            yield part


def _chain(batches):
    """Index entries from texts in hash order.  ``chain`` holds the different
    texts of the current hash: almost always one."""
    import hashlib

    chain: list[list] = []
    at = None

    def entries():
        return [(*at, hashlib.sha256(text).hexdigest(), keep, copies) for text, keep, copies in chain]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            ["bucket", "hash", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        done = []
        texts = batch.column("text").cast(pa.binary())
        keys = zip(batch.column("bucket").to_pylist(), batch.column("hash").to_pylist())
        for i, (key, keep, copies) in enumerate(zip(keys, batch.column("keep_id").to_pylist(),
                                                    batch.column("copies").to_pylist())):
            if key != at:
                done += entries()
                chain, at = [], key
            text = texts[i].as_py()
            for entry in chain:
                if entry[0] == text:
                    entry[1], entry[2] = max(entry[1], keep), entry[2] + copies
                    break
            else:
                chain.append([text, keep, copies])
        if done:
            yield batch_of(done)
    if chain:
        yield batch_of(entries())


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_HASHES, max_depth: int = MAX_DEPTH,
                text_hash: Column | None = None) -> DataFrame:
    """Writes the index of all texts of ``docs`` (doc_id, text) to ``path``, a
    folder for each bucket, and returns it: bucket, hash, text_sha256,
    keep_id (the largest doc_id with the text) and group_size."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text") if text_hash is None else text_hash.cast("long"))
    slots = (texts.select("hash").distinct().groupBy(slot_of("hash", max_depth).alias("slot")).count())
    directory = split_buckets({r[0]: r[1] for r in slots.collect()}, max_depth, capacity)  # 2^max_depth slots at most
    buckets = max((bucket for _, bucket in directory), default=0) + 1
    owned = (texts.mapInArrow(_merge_batch_copies, "hash long, keep_id long, copies long, text string")
             .withColumn("slot", slot_of("hash", max_depth))
             .join(F.broadcast(spark.createDataFrame(directory, "slot int, bucket int")), "slot")
             .select("bucket", "hash", "text", "keep_id", "copies")
             .repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "hash"))
    owned.mapInArrow(_chain, _INDEX).write.partitionBy("bucket").parquet(path)
    return spark.read.schema(_INDEX).parquet(path)


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_HASHES) -> DataFrame:
    """Each document with the one that stands for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    Texts are equal when their bytes are; null counts as the empty text, and
    the largest doc_id of equal texts is kept.  Repeated rows count in
    group_size.  An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_of().alias("text")) \
        .select("doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    index = build_index(docs, shared_folder(docs.sparkSession), capacity).drop("bucket")
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
