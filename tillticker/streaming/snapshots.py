"""Versioned snapshot tables kept up to date by micro-batches.

Without a transactional table format, a table that is upserted every
micro-batch is kept as versions: ``<root>/version=<batch_id>``.  A batch
reads the newest version below its id, merges its changes and writes its
own version.  Replaying a batch after a failure recomputes the same
version from the same inputs, so the result does not change; readers take
the newest complete version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    """Folder of one version of a snapshot table."""
    return f"{root.rstrip('/')}/{_PREFIX}{int(version)}"


def read_latest(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """The newest version (below ``below`` when given), or an empty table."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, vs[-1]))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write (or rewrite) one version of a snapshot table."""
    df.write.mode("overwrite").parquet(version_path(root, version))


def upsert(batch: DataFrame, batch_id: int, root: str, keys: Sequence[str],
           merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace the rows of ``keys`` present in ``batch`` and write version
    ``batch_id``.  Keys compare null-safely.  ``merge`` may override how
    the previous version and the batch combine."""
    spark = batch.sparkSession
    previous = read_latest(spark, root, batch.schema, below=batch_id)
    if merge is None:
        cond = None
        for k in keys:
            c = previous[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = previous.join(batch, cond, "left_anti")
        merged = kept.unionByName(batch)
    else:
        merged = merge(previous, batch)
    write_version(merged, root, batch_id)
    return spark.read.schema(batch.schema).parquet(version_path(root, batch_id))
