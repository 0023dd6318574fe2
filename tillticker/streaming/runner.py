"""Starting and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(df: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update", trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``batch_fn(batch_df, batch_id)`` run per micro-batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "15 seconds"}`` for a commit interval, or
    ``{"availableNow": True}`` to process what has landed and stop).
    """
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_fn))
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def start_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                trigger: dict | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append ``df`` to files under ``path``; the file sink's own log makes
    the output exactly-once across restarts."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or {"availableNow": True})).start(path)


def drain(query: StreamingQuery, timeout_s: float = 600) -> dict:
    """Wait until an available-now query has finished (or time out and stop
    it); return its last progress."""
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception():
        raise query.exception()
    return query.lastProgress or {}


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows dropped as too late, summed over the query's recent progress
    (once per batch), as Spark's state operators count them: rows reaching
    the operator, which can be partial aggregates of the late records."""
    per_batch = {}
    for p in query.recentProgress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in p.get("stateOperators", []) or [])
        per_batch[p.get("batchId")] = dropped
    return sum(per_batch.values())
