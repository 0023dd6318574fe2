"""Tables derived from keyed logs: the latest value per key, its change
stream per commit interval, and merging later updates into a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillticker.functions.times import epoch_bucket_start
from tillticker.schemas import ARRIVAL_ORDER


def arrival(order: Sequence[str] = ARRIVAL_ORDER):
    """Arrival order as one comparable struct."""
    return F.struct(*[F.col(c) for c in order])


def latest_by_key(df: DataFrame, key: str, value_cols: Sequence[str],
                  order: Sequence[str] = ARRIVAL_ORDER,
                  deleted=None, extra_group: Sequence = ()) -> DataFrame:
    """The table view of a keyed log.

    Per key the record latest in ``order`` wins.  ``deleted`` is a Boolean
    Column that marks a delete (by default: every value column null); a
    key whose winner is a delete is absent.  Null keys are skipped.

    ``max_by`` is an ordinary aggregate, so Spark combines it map-side: a
    hot key sends one partial row per map task, not all its records.  The
    delete test runs after the aggregate, so a delete can beat an earlier
    value.
    """
    if deleted is None:
        deleted = F.lit(True)
        for c in value_cols:
            deleted = deleted & F.col(c).isNull()
    payload = F.struct(deleted.alias("_deleted"), *[F.col(c) for c in value_cols])
    groups = [F.col(key)] + [g if not isinstance(g, str) else F.col(g) for g in extra_group]
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(*groups)
              .agg(F.max_by(payload, arrival(order)).alias("_latest")))
    return (latest.where(~F.col("_latest._deleted"))
            .select(*[c for c in latest.columns if c != "_latest"],
                    *[F.col(f"_latest.{c}").alias(c) for c in value_cols]))


def changes_per_interval(df: DataFrame, key: str, value_cols: Sequence[str],
                         interval_seconds: int, time_col: str = "record_ts",
                         order: Sequence[str] = ARRIVAL_ORDER,
                         deleted=None) -> DataFrame:
    """A table's change stream as a commit interval publishes it.

    One row per key and epoch-aligned interval in which the key changed,
    holding its latest record of that interval; deletes are kept, flagged
    in ``deleted`` with null values.
    """
    if deleted is None:
        deleted = F.lit(True)
        for c in value_cols:
            deleted = deleted & F.col(c).isNull()
    payload = F.struct(deleted.alias("deleted"), *[F.col(c) for c in value_cols])
    out = (df.where(F.col(key).isNotNull())
           .withColumn("interval_start", epoch_bucket_start(time_col, interval_seconds))
           .groupBy(key, "interval_start")
           .agg(F.max_by(payload, arrival(order)).alias("_latest")))
    return out.select(key, "interval_start",
                      *[F.when(~F.col("_latest.deleted"), F.col(f"_latest.{c}")).alias(c)
                        for c in value_cols],
                      F.col("_latest.deleted").alias("deleted"))


def merge_snapshot(snapshot: DataFrame, updates: DataFrame, key: str,
                   value_cols: Sequence[str], deleted_col: str = "deleted") -> DataFrame:
    """Merge the per-key latest updates into a snapshot table.

    ``updates`` holds at most one row per key (the latest change, with a
    ``deleted`` flag).  Changed keys are upserted, deleted keys removed,
    untouched keys kept.  Merging the same updates twice gives the same
    table.
    """
    u = updates.select(F.col(key).alias("_k"), F.col(deleted_col).alias("_del"),
                       *[F.col(c).alias(f"_u_{c}") for c in value_cols])
    merged = snapshot.join(u, snapshot[key] == u["_k"], "full_outer")
    keep = F.col("_k").isNull() | ~F.col("_del")
    return merged.where(keep).select(
        F.coalesce(F.col("_k"), F.col(key)).alias(key),
        *[F.when(F.col("_k").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
          for c in value_cols])
