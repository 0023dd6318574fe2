"""Read a landed log as a table or as a stream, with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillticker.schemas import LOG_SCHEMAS


def log_path(source_dir: str, name: str) -> str:
    """Path of log ``name`` below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read log ``name`` from ``source_dir`` as a batch DataFrame.

    The schema is declared, not inferred, so a drifted file fails loudly
    instead of changing types downstream; projections and filters written
    after this call reach the Parquet scan (column pruning and pushed
    filters).
    """
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(log_path(source_dir, name))


def stream_log(spark: SparkSession, path: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files of log ``name`` as a stream.

    New files dropped into ``path`` become new micro-batches; the read
    position is kept in the query's checkpoint, so a restarted query
    resumes where it stopped.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
