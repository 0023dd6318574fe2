"""As-of lookups: the value a keyed log held at a given time per probe row.

A news table changes over time; a count row wants the headline that was
current when it last changed.  Probes and updates are merged per key and
time chunk and each probe takes the latest update at or before its time;
the update in force when a chunk starts is carried in from earlier
chunks.  A key with many probes is thus spread over its chunks, and no
probe is compared with more than its own chunk's updates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillticker.functions.times import epoch_bucket
from tillticker.schemas import ARRIVAL_ORDER

DEFAULT_CHUNK_SECONDS = 3600


def asof_lookup(probes: DataFrame, probe_key: str, probe_time: str,
                updates: DataFrame, update_key: str, value_cols: Sequence[str],
                order: Sequence[str] = ARRIVAL_ORDER,
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                prefix: str = "asof_") -> DataFrame:
    """Add ``prefix + col`` for each value column: the value of the latest
    update of the probe's key with ``order[0] <= probe_time`` (ties in time
    resolved by the rest of ``order``).  An update whose values are all
    null is a delete and yields nulls; null update keys are skipped; a
    probe with no earlier update gets nulls.
    """
    t0 = order[0]
    state = F.struct(*[F.col(c) for c in value_cols])
    probe_row = F.struct(*[F.col(c) for c in probes.columns])
    upd = (updates.where(F.col(update_key).isNotNull())
           .select(F.col(update_key).alias("_ak"), F.col(t0).alias("_at"),
                   F.lit(0).alias("_kind"),
                   *[F.col(c).alias(f"_ao{i}") for i, c in enumerate(order[1:])],
                   state.alias("_astate")))
    prb = probes.select(F.col(probe_key).alias("_ak"), F.col(probe_time).alias("_at"),
                        F.lit(1).alias("_kind"),
                        *[F.lit(None).cast(updates.schema[c].dataType).alias(f"_ao{i}")
                          for i, c in enumerate(order[1:])],
                        F.lit(None).cast(upd.schema["_astate"].dataType).alias("_astate"),
                        probe_row.alias("_ap"))
    upd_rows = upd.withColumn("_ap", F.lit(None).cast(prb.schema["_ap"].dataType))
    both = upd_rows.unionByName(prb).withColumn("_ac", epoch_bucket("_at", chunk_seconds))
    # Latest update inside the chunk, at or before each probe.
    in_chunk = (Window.partitionBy("_ak", "_ac")
                .orderBy("_at", "_kind", *[f"_ao{i}" for i in range(len(order) - 1)])
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = both.withColumn("_alocal", F.last("_astate", ignorenulls=True).over(in_chunk))
    # Update in force at the start of each chunk, carried from earlier chunks.
    last_in_chunk = (upd.withColumn("_ac", epoch_bucket("_at", chunk_seconds))
                     .groupBy("_ak", "_ac")
                     .agg(F.max_by(F.struct(F.col("_astate").alias("s")),
                                   F.struct("_at", *[f"_ao{i}" for i in range(len(order) - 1)]))
                          .alias("_alast")))
    probe_rows = marked.where(F.col("_kind") == 1)
    probe_chunks = probe_rows.select("_ak", "_ac").distinct()
    chunks = probe_chunks.join(last_in_chunk, ["_ak", "_ac"], "full_outer")
    earlier = Window.partitionBy("_ak").orderBy("_ac").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("_ak", "_ac", F.last("_alast", ignorenulls=True).over(earlier).alias("_acarry"))
    value = F.coalesce(F.col("_alocal"), F.col("_acarry.s"))
    return (probe_rows.join(carry, ["_ak", "_ac"], "left")
            .select(*[F.col(f"_ap.{c}").alias(c) for c in probes.columns],
                    *[value[c].alias(prefix + c) for c in value_cols]))
