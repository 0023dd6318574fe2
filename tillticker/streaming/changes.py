"""Streaming jobs that publish changes: totals that move between groups, a
table's changes per commit interval, counts with the news of their moment, and
records that came too late.

Their results do not depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tillticker.functions.text import labelled_line
from tillticker.functions.times import epoch_bucket_start, trade_time
from tillticker.operators import asof, tables
from tillticker.operators.lateness import late_records
from tillticker.operators.windows import TRADE_WINDOW_SECONDS
from tillticker.plans.market import SUMMARY_KEY, TABLE_COMMIT_SECONDS, news_report
from tillticker.schemas import ARRIVAL_ORDER
from tillticker.streaming import snapshots
from tillticker.streaming.runner import start_batches, start_files

log = logging.getLogger(__name__)

# ------------------------------------------------------------ industry totals

INDUSTRY_TOTALS = "industry string, symbols long, shares long"


def _moved_total(key, parts, state):
    """A symbol's old total taken out of its industry and the new one put in."""
    industry, total = state.get if state.exists else (None, 0)
    changes = [(industry, -1, -total)] if state.exists else []
    first = None
    for part in parts:
        total += int(part["shares"].sum())
        if not state.exists:
            earliest = part.sort_values(list(ARRIVAL_ORDER)).iloc[0]
            arrived = tuple(earliest[c] for c in ARRIVAL_ORDER)
            if first is None or arrived < first:
                first, industry = arrived, earliest["industry"]
    state.update((industry, total))
    changes.append((industry, 1, total))
    yield pd.DataFrame(changes if industry is not None else [], columns=["industry", "symbols", "shares"])


def volume_by_industry_stream(trades: DataFrame, out_root: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Share totals per industry, brought up to date with each batch.

    A symbol counts in the industry of its first trade.  State holds each
    symbol's industry and total; a batch reads only the symbols that it
    trades, and the table of industries.
    """
    changes = (trades.where(F.col("symbol").isNotNull()).select(*ARRIVAL_ORDER, "symbol", "industry", "shares")
               .groupBy("symbol").applyInPandasWithState(_moved_total, INDUSTRY_TOTALS, "industry string, total long",
                                                         "append", GroupStateTimeout.NoTimeout))

    def batch(df: DataFrame, batch_id: int) -> None:
        previous = snapshots.read_latest(df.sparkSession, out_root, INDUSTRY_TOTALS, below=batch_id)
        totals = previous.unionByName(df).groupBy("industry").agg(F.sum("symbols").alias("symbols"),
                                                                  F.sum("shares").alias("shares"))
        snapshots.write_version(totals, out_root, batch_id)

    return start_batches(changes, batch, checkpoint, "append", trigger)


# ------------------------------------------------------------- ticker changes

def _change(record_key, interval, latest) -> list:
    price, symbol = (F.when(~latest["deleted"], latest[c]) for c in ("price", "symbol"))
    value = F.when(~latest["deleted"], F.to_json(F.struct(price.alias("price"), symbol.alias("symbol"))))
    return [record_key.alias("record_key"), interval["start"].alias("interval_start"), price.alias("price"),
            symbol.alias("symbol"), latest["deleted"].alias("deleted"),
            labelled_line("StocksTable", record_key, value).alias("line")]


def ticker_changes_stream(ticks: DataFrame, out_path: str, checkpoint: str, interval_seconds: int = TABLE_COMMIT_SECONDS,
                          lateness: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """The ticker table's changes: one for each key and commit interval in which
    it has a record, from the latest one there, with its console line.

    An interval is written once, when a record beyond it has arrived, even if
    its records came in several batches.  ``ticker_changes`` also reads what has
    not been written yet.  ``lateness`` says how far broker times may lie out of order.
    """
    rows = ticks.where(F.col("record_key").isNotNull()).select(
        "record_key", *ARRIVAL_ORDER, F.col("tick").isNull().alias("deleted"), F.col("tick.price").alias("price"),
        F.col("tick.symbol").alias("symbol")).withWatermark("record_ts", lateness)
    latest = (rows.groupBy("record_key", F.window("record_ts", f"{int(interval_seconds)} seconds").alias("interval"))
              .agg(F.max(F.struct(*ARRIVAL_ORDER, "deleted", "price", "symbol")).alias("latest")))
    return start_files(latest.select(*_change(F.col("record_key"), F.col("interval"), F.col("latest"))), out_path,
                       checkpoint, trigger=trigger)


def ticker_changes(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """All changes so far: those written, and those of the intervals still open in a
    stopped query's state."""
    state = spark.read.format("statestore").load(checkpoint)
    latest = F.col("value")[state.schema["value"].dataType.names[0]]
    still_open = state.select(*_change(F.col("key")[state.schema["key"].dataType.names[0]],
                                       F.col("key")[state.schema["key"].dataType.names[1]], latest))
    return spark.read.schema(still_open.schema).parquet(out_path).unionByName(still_open)


# ---------------------------------------------------------------- late trades

LATE_MARKS = "latest timestamp, late_trades long"


def late_trades_stream(trades: DataFrame, out_root: str, checkpoint: str, lateness_seconds: int = 86_400,
                       window_seconds: int = TRADE_WINDOW_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Trades that arrive more than ``lateness_seconds`` after a later one, set
    aside in ``late``, with the window that they are missing from.

    ``marks`` keeps the latest trade time and the number of late trades so far,
    counted one by one; each batch logs it.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark, marks = df.sparkSession, f"{out_root}/marks"
        latest, count = (snapshots.read_latest(spark, marks, LATE_MARKS, below=batch_id).first() or (None, 0))
        rows = df.select(*ARRIVAL_ORDER, trade_time().alias("event_time"))
        late = late_records(rows, lateness_seconds, latest_before=latest).select(
            "record_offset", "event_time", "latest_before",
            epoch_bucket_start("event_time", window_seconds).alias("window_start"))
        folder = f"{out_root}/late/batch={batch_id}"
        late.write.mode("overwrite").parquet(folder)
        found = spark.read.schema(late.schema).parquet(folder).count()
        log.info("batch %d: %d late trades, %d so far", batch_id, found, count + found)
        snapshots.write_version(rows.agg(F.greatest(F.max("event_time"), F.lit(latest).cast("timestamp")).alias("latest"))
                                .withColumn("late_trades", F.lit(count + found).cast("long")), marks, batch_id)

    return start_batches(trades, batch, checkpoint, "append", trigger)


# ------------------------------------------------- counts and news of the moment

NEWS_HISTORY = "record_key string, record_ts timestamp, record_partition int, record_offset long, headline string"


def news_at_change_stream(trades: DataFrame, news: DataFrame, out_root: str, checkpoint: str, lateness: str = "24 hours",
                          window_seconds: int = TRADE_WINDOW_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Each windowed trade count that a batch changes, with the news that its
    industry had when the latest trade arrived, in ``updates``.

    Both logs run through one stateful query, so a trade meets the news that
    preceded it even if more followed in the same batch.  Each batch should hold
    what both logs received in the same time, as live topics give it.  Trades later
    than ``lateness`` are left out; ``late_trades_stream`` finds them.
    """
    item = F.struct(*ARRIVAL_ORDER, "headline")
    traded = trades.where(F.col("industry").isNotNull()).select(
        "customerId", F.col("symbol").alias("stockTicker"), "industry", trade_time().alias("event_time"), "record_ts",
        F.lit(None).cast("struct<record_ts timestamp, record_partition int, record_offset long, headline string>").alias("item"))
    told = news.where(F.col("record_key").isNotNull()).select(
        F.lit(None).cast("string").alias("customerId"), F.lit(None).cast("string").alias("stockTicker"),
        F.col("record_key").alias("industry"), F.col("record_ts").alias("event_time"), "record_ts", item.alias("item"))
    changed = (traded.unionByName(told).withWatermark("event_time", lateness)
               .groupBy(*SUMMARY_KEY, "item", F.window("event_time", f"{int(window_seconds)} seconds").alias("window"))
               .agg(F.count(F.lit(1)).alias("summaryCount"), F.max("record_ts").alias("last_change"))
               .select(*SUMMARY_KEY, "item", F.col("window.start").alias("window_start"), "summaryCount", "last_change"))

    def batch(df: DataFrame, batch_id: int) -> None:
        # Written first, as reading the batch twice would run the aggregation twice.
        spark, staged, known = df.sparkSession, f"{out_root}/changed/batch={batch_id}", f"{out_root}/news"
        df.write.mode("overwrite").parquet(staged)
        rows = spark.read.schema(df.schema).parquet(staged)
        history = (snapshots.read_latest(spark, known, NEWS_HISTORY, below=batch_id)
                   .unionByName(rows.where("item is not null").select(F.col("industry").alias("record_key"), "item.*")))
        looked = asof.asof_lookup(rows.where("item is null").drop("item"), "industry", "last_change", history,
                                  "record_key", ["headline"])
        (looked.select(*SUMMARY_KEY, "window_start", "summaryCount", F.col("asof_headline").alias("news"),
                       news_report(news_col="asof_headline").alias("report"), F.lit(batch_id).alias("update_batch"))
         .select("*", labelled_line("with-news", "industry", "report").alias("line")).write.mode("overwrite").parquet(f"{out_root}/updates/batch={batch_id}"))
        latest = history.groupBy("record_key").agg(F.max_by(F.struct(*ARRIVAL_ORDER, "headline"), tables.arrival()).alias("item"))
        snapshots.write_version(latest.select("record_key", "item.*"), known, batch_id)

    return start_batches(changed, batch, checkpoint, "update", trigger)


def news_at_change(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts as they stand: the latest update of each window."""
    key = [*SUMMARY_KEY, "window_start"]
    updates = spark.read.parquet(f"{out_root}/updates").select(*key, "summaryCount", "news", "report", "update_batch")
    # A window sorts the updates once; an aggregate of text would sort them before and after the shuffle.
    newest = F.max("update_batch").over(Window.partitionBy(*key))
    return updates.withColumn("_newest", newest).where("update_batch = _newest").drop("update_batch", "_newest")
