"""Per-key trade statistics over the last twenty trades: moving averages,
percent differentials, the latest snapshot per key and threshold alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillticker.operators.sequences import (DEFAULT_CHUNK_ROWS,
                                            drop_lookback_helpers,
                                            with_lookback)
from tillticker.schemas import ARRIVAL_ORDER

# Look-back of the performance statistics, in trades.
LOOKBACK = 20
# Alert threshold on percent differentials: 0.02 means 0.02 %.
ALERT_THRESHOLD = 0.02


def percent_change(x, mean) -> Column:
    """(x / mean - 1) * 100; null when the mean is 0."""
    return (F.try_divide(F.col(x) if isinstance(x, str) else x, mean) - 1) * 100


def trade_statistics(trades: DataFrame, key: str = "record_key", price: str = "sharePrice",
                     volume: str = "shares", lookback: int = LOOKBACK,
                     order: Sequence[str] = ARRIVAL_ORDER,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per-trade statistics for every keyed trade (null keys dropped).

    Adds ``trade_number`` (j, from 1 in ``order``),
    ``currentAveragePrice`` / ``currentAverageVolume`` (means over trades
    j-19..j, null while j < 20) and ``priceDifferential`` /
    ``shareDifferential`` (percent change against the mean of trades
    j-20..j-1, 0.0 while j <= 20, null when that mean is 0).
    """
    keyed = trades.where(F.col(key).isNotNull())
    frame, parts = with_lookback(keyed, key, lookback, order, chunk_rows)
    w = Window.partitionBy(*parts).orderBy("seq")
    cur = w.rowsBetween(-(lookback - 1), 0)
    prev = w.rowsBetween(-lookback, -1)
    j = F.col("seq")
    out = frame.select(
        "*",
        F.when(j >= lookback, F.avg(price).over(cur)).alias("currentAveragePrice"),
        F.when(j >= lookback, F.avg(F.col(volume).cast("double")).over(cur)).alias("currentAverageVolume"),
        F.when(j > lookback, percent_change(price, F.avg(price).over(prev)))
         .otherwise(F.lit(0.0)).alias("priceDifferential"),
        F.when(j > lookback, percent_change(F.col(volume).cast("double"),
                                            F.avg(F.col(volume).cast("double")).over(prev)))
         .otherwise(F.lit(0.0)).alias("shareDifferential"),
    )
    return drop_lookback_helpers(out).withColumnRenamed("seq", "trade_number")


def performance_snapshot(trades: DataFrame, key: str = "record_key", price: str = "sharePrice",
                         volume: str = "shares", lookback: int = LOOKBACK,
                         order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per key, the statistics of its latest trade, plus its trade count.

    Only a key's last ``lookback + 1`` trades matter, so each map task
    keeps just those per key (a window group limit) before the shuffle;
    the count is combined map-side.  A hot key therefore never lands in
    one task whole.
    """
    keyed = trades.where(F.col(key).isNotNull())
    newest_first = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    tail = (keyed.withColumn("_rn", F.row_number().over(newest_first))
            .where(F.col("_rn") <= lookback + 1))
    vol = F.col(volume).cast("double")
    stats = tail.groupBy(key).agg(
        F.min_by(F.struct(F.col(price).alias("p"), F.col(volume).alias("v")), F.col("_rn")).alias("_last"),
        F.avg(F.when(F.col("_rn") <= lookback, F.col(price))).alias("_avg_p"),
        F.avg(F.when(F.col("_rn") <= lookback, vol)).alias("_avg_v"),
        F.avg(F.when(F.col("_rn") > 1, F.col(price))).alias("_prev_p"),
        F.avg(F.when(F.col("_rn") > 1, vol)).alias("_prev_v"))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("trades"))
    n = F.col("trades")
    return stats.join(counts, key).select(
        key, "trades",
        F.col("_last.p").alias("currentPrice"),
        F.col("_last.v").alias("currentShareVolume"),
        F.when(n >= lookback, F.col("_avg_p")).alias("currentAveragePrice"),
        F.when(n >= lookback, F.col("_avg_v")).alias("currentAverageVolume"),
        F.when(n > lookback, percent_change(F.col("_last.p"), F.col("_prev_p")))
         .otherwise(F.lit(0.0)).alias("priceDifferential"),
        F.when(n > lookback, percent_change(F.col("_last.v").cast("double"), F.col("_prev_v")))
         .otherwise(F.lit(0.0)).alias("shareDifferential"))


def alerting(snapshot: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Keys whose price or volume differential reaches ``threshold``
    (percent units; falls never alert, null never alerts)."""
    return snapshot.where((F.col("priceDifferential") >= threshold)
                          | (F.col("shareDifferential") >= threshold))
