"""Message-topic connectors: read a Kafka topic into the log envelope and
write keyed records to a topic or to files in the same shape.

The Kafka connector package must be on the cluster's classpath
(``spark-sql-kafka``); the file forms need nothing extra and are what the
tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillticker.sources.json_codec import long_key_bytes


def read_topic(spark: SparkSession, bootstrap: str, topic: str, payload: StructType | None = None,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """A topic as the log envelope plus its decoded payload.

    ``starting_offsets`` is 'earliest', 'latest' or Kafka's per-partition
    JSON; a resumed stream continues from its checkpoint instead.  With a
    ``payload`` schema the JSON value is decoded into its columns (text
    that does not decode gives nulls; see ``tillticker.plans.ingest`` for
    decoding with a quarantine).
    """
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    env = raw.select(F.col("offset").alias("record_offset"), F.col("partition").alias("record_partition"),
                     F.col("timestamp").alias("record_ts"), F.col("key").cast("string").alias("record_key"),
                     F.col("value").cast("string").alias("value"))
    if payload is None:
        return env
    return env.select("*", F.from_json("value", payload).alias("_p")).select(
        "record_offset", "record_partition", "record_ts", "record_key", "_p.*")


def keyed(df: DataFrame, key, value) -> DataFrame:
    """Key and value columns as a topic takes them: a 64-bit key becomes
    its 8-byte big-endian form, a text key its UTF-8 bytes."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    key_bytes = long_key_bytes(k) if dict(df.select(k.alias("k")).dtypes)["k"] in ("bigint", "int") \
        else k.cast("binary")
    return df.select(key_bytes.alias("key"), v.cast("string").alias("value"))


def write_topic(df: DataFrame, bootstrap: str, topic: str, checkpoint: str | None = None):
    """Append key/value rows to a topic, in batch or as a stream."""
    if df.isStreaming:
        return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
    return None


def write_keyed_files(df: DataFrame, path: str) -> None:
    """Append key/value rows to Parquet files, the file form of a topic."""
    df.write.mode("append").parquet(path)
