"""The corpus operators over a folder of tables, with production settings.

Each function takes the session and the folder and returns what the operator
found, reduced to ids, sizes and digests.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.llm import (exact_duplicates, lexical_search, license_scan, mixing, near_duplicates, packing, quality,
                            repeated_passages, token_files, toxicity, warc)
from tillticker.llm.storage import settled, shared_folder
from tillticker.llm.tokens import default_tokenizer

PACKED_END, FILE_END = 2, 0  # ids that end a document in packed sequences and in token files

TOXIC = 0.3                    # score from which a document counts as toxic


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document for a mix half as large again as the corpus."""
    docs = _table(spark, folder, "documents")
    weights = mixing.repeating_weights(docs, (3, 1, 2))
    return mixing.mix_sources(docs, weights, budget_share=1.5, max_repeats=2).select(
        "doc_id", "size", "source_size", "target", "taken")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), Path(default_tokenizer()).read_text(), PACKED_END)
    digests = settled(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(digests)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from all pages say about each page."""
    archives = shared_folder(spark)
    warc.write_archives(_table(spark, folder, "pages"), archives)
    page = lambda column: F.regexp_extract(column, r"urn:page:(-?\d+)", 1).cast("long")
    return warc.read_archives(spark, archives).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the files written from the corpus."""
    files = shared_folder(spark)
    token_files.write_token_files(_table(spark, folder, "documents"), Path(default_tokenizer()).read_text(),
                                  FILE_END, files)
    return token_files.token_digests(token_files.read_token_files(spark, files))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that is kept."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice."""
    left = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a classifier that a quarter of the labels is kept from."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~toxicity.held_out()))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    return quality.quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or whose wording it holds."""
    return license_scan.license_labels(license_scan.licenses(_table(spark, folder, "documents")))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
