"""From raw documents to packed training sequences.

Toxic documents go first, then copies and near copies; the rest is mixed to
the sources' target weights and packed.  Each stage takes and returns
documents, the last one returns the packed pieces.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.llm import exact_duplicates, mixing, near_duplicates, packing, queries, toxicity
from tillticker.llm.storage import shared_folder, written
from tillticker.llm.tokens import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.toxicity(docs, model).where(F.col("toxicity") < queries.TOXIC).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return docs.join(exact_duplicates.exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as before, in the proportions of the sources' weights: each
    document as often as the mix takes it, which is up to twice."""
    taken = mixing.mix_sources(docs, mixing.repeating_weights(docs, (3, 1, 2)), budget_share=1.0, max_repeats=2)
    times = taken.where("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return docs.join(times.where("_times > 0"), "doc_id") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, with the sequence and the offset that each goes to."""
    return packing.pack(written(packing.token_pieces(docs, Path(default_tokenizer()).read_text(), queries.PACKED_END)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        if name == STAGES[-1][0]:
            return result
        folder = shared_folder(spark)
        result.write.parquet(folder)
        docs = spark.read.parquet(folder)
