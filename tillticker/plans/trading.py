"""Prices and accounts: price bars, trades against the ticker of their moment,
what each account holds, and the gain on what it has sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillticker.functions.times import epoch_bucket_start, trade_time
from tillticker.operators import asof, sequences
from tillticker.plans.market import latest_ticker, ticks, trades
from tillticker.schemas import ARRIVAL_ORDER

ACCOUNT = ["customerId", "symbol"]


def trade_price_bars(spark: SparkSession, source_dir: str, seconds: int = 900) -> DataFrame:
    """Open, high, low and close price, volume and average price of each symbol
    in epoch-aligned intervals of ``seconds``.

    First and last go by trade time, then by arrival.  The average is weighted by
    shares, and null where none changed hands.
    """
    rows = trades(spark, source_dir).where(F.col("symbol").isNotNull()).withColumn("event_time", trade_time())
    order = F.struct("event_time", *ARRIVAL_ORDER)
    shares = F.col("shares").cast("long")
    return (rows.groupBy("symbol", epoch_bucket_start("event_time", seconds).alias("bar_start"))
            .agg(F.min_by("sharePrice", order).alias("open"), F.max("sharePrice").alias("high"),
                 F.min("sharePrice").alias("low"), F.max_by("sharePrice", order).alias("close"),
                 F.sum(shares).alias("volume"), F.count(F.lit(1)).alias("trades"),
                 F.try_divide(F.sum(F.col("sharePrice") * shares), F.sum(shares)).alias("averagePrice")))


def as_of_trade_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trade with the ticker price that its symbol had at the time, and how far
    off the trade was in percent.  A deleted or unknown ticker gives nulls."""
    rows = trades(spark, source_dir).select("record_offset", "symbol", trade_time().alias("event_time"), "sharePrice")
    priced = asof.asof_lookup(rows, "symbol", "event_time", ticks(spark, source_dir), "record_key", ["price"])
    return priced.withColumnRenamed("asof_price", "tickerPrice").withColumn(
        "deviation", (F.try_divide("sharePrice", "tickerPrice") - 1) * 100)


def account_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares that each account holds of each symbol, the money paid for them less
    the money received, and what they are worth at the latest ticker price."""
    shares = F.col("shares").cast("long")
    signed = F.when(F.col("purchase"), shares).otherwise(-shares)
    held = (trades(spark, source_dir).dropna(subset=ACCOUNT).groupBy(*ACCOUNT)
            .agg(F.sum(signed).alias("netShares"), F.sum(signed * F.col("sharePrice")).alias("netCost")))
    prices = latest_ticker(spark, source_dir).select(F.col("record_key").alias("symbol"), "price")
    value = F.col("netShares") * F.col("price")
    return held.join(prices, "symbol", "left").select(
        *ACCOUNT, "netShares", "netCost", "price", value.alias("marketValue"), (value - F.col("netCost")).alias("gain"))


def realized_gains(spark: SparkSession, source_dir: str, chunk_rows: int = sequences.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each account's sales matched with its purchases of the same stock, first in
    first out, with the gain on every matched lot.

    The shares bought are numbered from 0, and so are those sold; equal numbers
    match.  A trade thus covers a range of numbers.  The ranges are cut at multiples
    of a width that leaves about ``chunk_rows`` trades between two cuts, and each part
    is swept by itself, so a busy account is spread over many tasks.
    """
    rows = (trades(spark, source_dir).dropna(subset=ACCOUNT).where("shares > 0")
            .select(*ACCOUNT, *ARRIVAL_ORDER, trade_time().alias("event_time"), "purchase", "sharePrice",
                    F.col("shares").cast("long").alias("shares"))
            .withColumn("_side", F.to_json(F.struct(*ACCOUNT, "purchase"))))
    numbered = sequences.running_sum(rows, "_side", "shares", "_end", ("event_time", *ARRIVAL_ORDER), chunk_rows)
    widths = rows.groupBy(*ACCOUNT).agg(
        F.ceil(F.sum("shares") / F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows))).alias("_width"))
    part = F.explode(F.sequence(F.expr("(_end - shares) div _width"), F.expr("(_end - 1) div _width")))
    trade = F.struct(F.col("record_offset").alias("offset"), F.col("sharePrice").alias("price"))
    # One row for each number at which a purchase or a sale ends.
    ends = (numbered.join(widths, ACCOUNT).withColumn("_part", part)
            .groupBy(*ACCOUNT, "_part", "_width", F.least("_end", (F.col("_part") + 1) * F.col("_width")).alias("_end"))
            .agg(F.max(F.when(F.col("purchase"), trade)).alias("buy"), F.max(F.when(~F.col("purchase"), trade)).alias("sell")))
    # The next end of each side is that of the trade which covers the numbers before it.
    down = Window.partitionBy(*ACCOUNT, "_part").orderBy(F.desc("_end"))
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lots = ends.select(
        *ACCOUNT, F.last("buy", ignorenulls=True).over(so_far).alias("buy"),
        F.last("sell", ignorenulls=True).over(so_far).alias("sell"),
        (F.col("_end") - F.coalesce(F.lead("_end").over(down), F.col("_part") * F.col("_width"))).alias("shares"))
    return (lots.where("buy is not null and sell is not null")
            .groupBy(F.col("sell.offset").alias("sell_offset"), F.col("buy.offset").alias("buy_offset"), *ACCOUNT)
            .agg(F.sum("shares").alias("shares"), F.first(F.col("sell.price") - F.col("buy.price")).alias("_each"))
            .withColumn("gain", F.col("shares") * F.col("_each")).drop("_each"))
