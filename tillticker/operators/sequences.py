"""Order-dependent per-key computations that stay exact under skew.

A running total or a look-back over a key's last N records needs the
key's records in arrival order.  Partitioning a window by the key alone
puts a hot key (a house account, a heavily traded symbol) into a single
task.  These helpers split every key's sequence into time chunks: each
(key, chunk) is one window partition, the per-chunk totals give each chunk
its starting point, and for look-backs the last N records before a chunk
are carried into it.  Only per-chunk summaries and at most N carried rows
per chunk move between the two levels, and the results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillticker.schemas import ARRIVAL_ORDER

# Records per chunk a key aims at: chunks are sized per key from its
# record count and time span, so a hot key is cut into many chunks while a
# quiet key stays in one; look-back copies stay a small fraction of a chunk.
DEFAULT_CHUNK_ROWS = 4096

_KN, _KNULL, _CHUNK, _SPLIT = "_seq_key", "_seq_key_null", "_seq_chunk", "_seq_split"
PARTS = [_KN, _KNULL]


def _keyed(df: DataFrame, key: str, order: Sequence[str], chunk_rows: int) -> DataFrame:
    """Add the grouping columns, each row's time chunk within its key, and
    whether the key has more than one.

    Null keys form a group of their own; a (value, is-null) pair keeps the
    grouping columns non-null so equi-joins can use them directly.  Only keys
    of over ``chunk_rows`` records are split.  The chunk width of such a key is
    its time span divided by its record count over ``chunk_rows``.  There is at
    most one such key for every ``chunk_rows`` records, so their short list is
    broadcast and the records are shuffled only by key and chunk.
    """
    d = (df.withColumn(_KN, F.coalesce(F.col(key).cast("string"), F.lit("")))
           .withColumn(_KNULL, F.col(key).isNull())
           .withColumn("_seq_us", F.unix_micros(F.col(order[0]))))
    busy = (d.groupBy(*PARTS)
            .agg(F.count(F.lit(1)).alias("_seq_rows"), F.min("_seq_us").alias("_seq_lo"),
                 F.max("_seq_us").alias("_seq_hi"))
            .where(F.col("_seq_rows") > chunk_rows)
            .select(*PARTS, "_seq_lo", F.lit(True).alias(_SPLIT),
                    F.ceil((F.col("_seq_hi") - F.col("_seq_lo") + 1)
                           / F.ceil(F.col("_seq_rows") / F.lit(chunk_rows))).alias("_seq_width")))
    place = F.when(F.col(_SPLIT), F.floor((F.col("_seq_us") - F.col("_seq_lo")) / F.col("_seq_width")))
    return (d.join(F.broadcast(busy), PARTS, "left")
             .withColumn(_CHUNK, F.when(F.col("_seq_us").isNotNull(), F.coalesce(place, F.lit(0))).cast("long"))
             .drop("_seq_us", "_seq_lo", "_seq_width"))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(_KN, _KNULL, _CHUNK, _SPLIT)


def running_sum(df: DataFrame, key: str, value: str, out: str,
                order: Sequence[str] = ARRIVAL_ORDER,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, before: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's records up to and
    including this one, in ``order`` (whose first column is a time).
    ``before`` holds what some keys had reached earlier: one row for each,
    with the columns ``key`` and ``out``.  Records without a time count
    before all others and are not returned.

    Exact: each record's total is its chunk's starting total plus the
    running sum inside the chunk.  Records with equal times share a chunk,
    so ``order`` stays a total order inside each chunk.
    """
    if before is not None:
        # What a key had reached is its first record, one without a time.
        df = df.unionByName(before.select(key, F.col(out).alias(value)), allowMissingColumns=True)
    d = _keyed(df, key, order, chunk_rows).withColumn(_CHUNK, F.coalesce(_CHUNK, F.lit(0)))
    local = Window.partitionBy(*PARTS, _CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*PARTS).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # Only split keys have chunks with others before them, at most two for every ``chunk_rows`` records.
    starts = (d.where(_SPLIT).groupBy(*PARTS, _CHUNK).agg(F.sum(value).alias("_seq_chunk_sum"))
              .select(*PARTS, _CHUNK, F.sum("_seq_chunk_sum").over(earlier).alias("_seq_before")))
    joined = (d.withColumn("_seq_local", F.sum(value).over(local)).where(F.col(order[0]).isNotNull())
              .join(F.broadcast(starts), [*PARTS, _CHUNK], "left"))
    total = F.coalesce("_seq_before", F.lit(0)) + F.col("_seq_local")
    return _drop_helpers(joined.withColumn(out, total.cast("long")).drop("_seq_before", "_seq_local"))


def with_lookback(df: DataFrame, key: str, lookback: int,
                  order: Sequence[str] = ARRIVAL_ORDER,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, list[str]]:
    """Prepare a key's records for windows over its last ``lookback`` records.

    Returns ``(frame, partition_cols)``.  ``frame`` holds every input row
    with ``seq`` (the 1-based position of the record within its key, in
    ``order``) and ``carried = false``, plus, for each chunk, copies of the
    key's ``lookback`` records just before the chunk with ``carried =
    true``.  A window ``Window.partitionBy(*partition_cols).orderBy('seq')``
    with a frame reaching at most ``lookback`` rows back then sees exactly
    what a window over the whole key would; drop the carried rows after.
    """
    d = _keyed(df, key, order, chunk_rows)
    in_chunk = Window.partitionBy(*PARTS, _CHUNK)
    d = (d.withColumn("_seq_local", F.row_number().over(in_chunk.orderBy(*order)))
          .withColumn("_seq_n", F.count(F.lit(1)).over(in_chunk)))
    counts = d.groupBy(*PARTS, _CHUNK).agg(F.max("_seq_n").alias("_seq_n"))
    before = Window.partitionBy(*PARTS).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*PARTS, _CHUNK,
                           F.coalesce(F.sum("_seq_n").over(before), F.lit(0))
                           .cast("long").alias("_seq_before"))
    rows = (d.join(starts, on=[*PARTS, _CHUNK], how="inner")
             .withColumn("seq", F.col("_seq_before") + F.col("_seq_local"))
             .withColumn("carried", F.lit(False)))
    # Which positions each chunk needs from before it: the last `lookback`.
    needed = (starts.where(F.col("_seq_before") > 0)
              .select(*PARTS, F.col(_CHUNK).alias("_seq_target"),
                      F.explode(F.sequence(F.greatest(F.lit(1).cast("long"),
                                                      F.col("_seq_before") - (lookback - 1)),
                                           F.col("_seq_before"))).alias("seq")))
    # Only the last `lookback` rows of a chunk can ever be carried.
    tails = rows.where(F.col("_seq_local") > F.col("_seq_n") - lookback)
    carried = (tails.join(needed, on=[*PARTS, "seq"], how="inner")
               .withColumn(_CHUNK, F.col("_seq_target"))
               .withColumn("carried", F.lit(True))
               .drop("_seq_target"))
    frame = rows.unionByName(carried).drop("_seq_local", "_seq_n", "_seq_before")
    return frame, [*PARTS, _CHUNK]


def drop_lookback_helpers(df: DataFrame) -> DataFrame:
    """Drop carried rows and helper columns after the look-back windows."""
    return _drop_helpers(df.where(~F.col("carried")).drop("carried"))


def carry_forward(df: DataFrame, key: str, order: str, value: str, valid, out: str,
                  chunk_size: int = 1_000_000) -> DataFrame:
    """Add ``out``: ``value`` where ``valid`` holds, else the value of the
    nearest earlier valid row of the same key in ``order`` (an integer
    position such as an offset); null when there is none.

    Rows are split by key and ``chunk_size``-wide ranges of ``order``;
    the last valid value of earlier chunks is carried into each chunk, so
    one busy key is spread over many tasks.
    """
    valid_col = valid if not isinstance(valid, str) else F.col(valid)
    d = (df.withColumn(_KN, F.coalesce(F.col(key).cast("string"), F.lit("")))
           .withColumn(_KNULL, F.col(key).isNull())
           .withColumn(_CHUNK, F.floor(F.col(order) / F.lit(chunk_size)).cast("long"))
           .withColumn("_cf_valid", F.when(valid_col, F.col(value))))
    local = Window.partitionBy(*PARTS, _CHUNK).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_cf_local", F.last("_cf_valid", ignorenulls=True).over(local))
    lasts = (d.where(F.col("_cf_valid").isNotNull()).groupBy(*PARTS, _CHUNK)
             .agg(F.max_by("_cf_valid", F.col(order)).alias("_cf_last")))
    chunks = d.select(*PARTS, _CHUNK).distinct().join(lasts, [*PARTS, _CHUNK], "left")
    earlier = Window.partitionBy(*PARTS).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*PARTS, _CHUNK, F.last("_cf_last", ignorenulls=True).over(earlier).alias("_cf_carry"))
    joined = d.join(carry, [*PARTS, _CHUNK], "left")
    return _drop_helpers(joined.withColumn(out, F.coalesce("_cf_local", "_cf_carry"))
                         .drop("_cf_valid", "_cf_local", "_cf_carry"))
