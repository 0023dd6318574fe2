"""Line files as records: one record per line, unkeyed or as
``key<sep>value`` split at the first separator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, keyed: bool = False, sep: str = ":",
               stream: bool = False) -> DataFrame:
    """Read text files line by line.

    Returns ``record_key`` (null when unkeyed, or for keyed lines with no
    separator) and ``value`` (the text after the first separator for keyed
    lines, kept exactly), plus ``source_file`` and, in batch, ``line_order``:
    an increasing id that follows the order of lines within each file split,
    so the arrival order of lines can be recovered per file.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.option("wholetext", False).text(path)
    lines = raw.select(F.input_file_name().alias("source_file"), "value")
    if not stream:
        lines = lines.withColumn("line_order", F.monotonically_increasing_id())
    if not keyed:
        return lines.select(F.lit(None).cast("string").alias("record_key"), "value",
                            *[c for c in lines.columns if c not in ("value",)])
    pos = F.instr(F.col("value"), sep)
    return lines.select(
        F.when(pos > 0, F.substring("value", F.lit(1), pos - 1)).alias("record_key"),
        F.when(pos > 0, F.substring("value", pos + len(sep), F.lit(2_147_483_647)))
         .otherwise(F.col("value")).alias("value"),
        *[c for c in lines.columns if c != "value"])
