"""Running totals over a shuffled order, split so that no group of rows has to
fit into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHUNK_ROWS = 25_000


def shuffled(key: str, seed: int) -> Column:
    """A repeatable random number from 0 to 2^63 - 1 for each value of ``key``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)


def totals_before(rows: DataFrame, group: str, order: str, tie: str, value: Column, name: str,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same group that precede
    each row, by ``order`` (numbers as ``shuffled`` gives them) and ``tie``.

    ``group`` must not be null, and ``rows`` should be settled, as it is read
    three times.  Rows are summed within equal slices of the order, and the
    slices' totals are added up apart.
    """
    bits = max(0, (rows.count() // chunk_rows).bit_length())
    rows = rows.withColumn("_chunk", F.shiftright(F.col(order), 63 - bits) if bits else F.lit(0).cast("long"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
              .select(group, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    within = (Window.partitionBy(group, "_chunk").orderBy(order, tie)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(chunks, [group, "_chunk"])
            .withColumn(name, F.col("_base") + F.col("_within"))
            .drop("_chunk", "_base", "_within"))
