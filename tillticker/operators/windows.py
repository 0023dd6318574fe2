"""Event-time windowed counts: fixed epoch-aligned windows and activity
sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Window size of the windowed trade counts, in seconds: 20,000 s (about
# 5 h 33 min), the production setting; 20 s is the other common one.
TRADE_WINDOW_SECONDS = 20_000


def tumbling_counts(df: DataFrame, keys: Sequence[str], time_col: str = "event_time",
                    seconds: int = TRADE_WINDOW_SECONDS, count_col: str = "summaryCount") -> DataFrame:
    """Records per key and [start, start + seconds) window aligned to the
    epoch.  Null key values form groups of their own; counts combine
    map-side, so hot keys are pre-aggregated before the shuffle."""
    w = F.window(time_col, f"{int(seconds)} seconds")
    return (df.groupBy(*keys, w.alias("window"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(*keys, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), count_col))


def session_counts(df: DataFrame, keys: Sequence[str], time_col: str = "event_time",
                   gap_seconds: int = TRADE_WINDOW_SECONDS, count_col: str = "summaryCount",
                   chunk_seconds: int = 86_400) -> DataFrame:
    """Records per key and activity session: a maximal run of records whose
    sorted times are at most ``gap_seconds`` apart (exactly the gap still
    joins).  Reports the first and last event time of each session.

    Sessions are first built inside each (key, time chunk), so a busy key
    is spread over its chunks.  Only the first and last session of a chunk
    can reach into a neighbouring chunk; those few boundary sessions are
    merged per key in a second, small step, and all other sessions are
    already final.
    """
    size = int(chunk_seconds) * 1_000_000
    us = F.unix_micros(F.col(time_col))
    w = F.session_window(time_col, f"{int(gap_seconds)} seconds")
    local = (df.withColumn("_chunk", ((us - F.pmod(us, F.lit(size))) / F.lit(size)).cast("long"))
             .groupBy(*keys, "_chunk", w.alias("session"))
             .agg(F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
                  F.count(F.lit(1)).alias(count_col)))
    in_chunk = Window.partitionBy(*keys, "_chunk")
    rn = F.row_number().over(in_chunk.orderBy("session_start"))
    marked = (local.withColumn("_rn", rn).withColumn("_n", F.count(F.lit(1)).over(in_chunk))
              .withColumn("_first", F.col("_rn") == 1).withColumn("_last", F.col("_rn") == F.col("_n")))
    interior = marked.where(~F.col("_first") & ~F.col("_last")).select(
        *keys, "session_start", "session_end", count_col)
    boundary = marked.where(F.col("_first") | F.col("_last"))
    per_key = Window.partitionBy(*keys).orderBy("session_start")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(per_key))
    starts = F.when(gap.isNull() | (gap > F.lit(int(gap_seconds) * 1_000_000)), 1).otherwise(0)
    merged = (boundary.withColumn("_new", starts)
              .withColumn("_sid", F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*keys, "_sid")
              .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                   F.sum(count_col).alias(count_col))
              .select(*keys, "session_start", "session_end", count_col))
    return interior.unionByName(merged)
