"""Shared places for what operators write between their steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the shared folder in ``spark.checkpoint.dir``.

    Only a local session that has none gets a temporary one: on a cluster
    other machines could not read what is written there.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{uuid.uuid4()}"


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared folder, for narrow rows
    that several later steps read.  Spark removes the copy when it is no
    longer referenced, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def text_of(column: str = "text"):
    """The text column, with null as the empty text."""
    from pyspark.sql import functions as F
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(frame: DataFrame) -> DataFrame:
    """``frame`` as a compressed table in the shared folder, for steps with many
    rows.  It stays there until the folder is cleared."""
    path = shared_folder(frame.sparkSession)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
