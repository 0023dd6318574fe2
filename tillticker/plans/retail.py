"""Retail jobs over till purchases: card masking, purchase patterns,
reward points and running balances, department branches, and coffee /
electronics purchases correlated within twenty minutes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.functions.lines import printed
from tillticker.functions.text import mask_card
from tillticker.functions.times import epoch_millis, to_millis
from tillticker.operators import joins, routing, sequences
from tillticker.schemas import ARRIVAL_ORDER, PURCHASE_COLUMNS
from tillticker.sources.logs import read_log

# Unit price above which a purchase counts as expensive (strictly above).
EXPENSIVE_UNIT_PRICE = 5.0
# The outputs fed from one pass over masked purchases.
FAN_OUT_OUTPUTS = ("purchases", "patterns", "rewards", "expensive_purchases", "coffee", "electronics")


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The till purchase log."""
    return read_log(spark, source_dir, "purchase_log")


def masked(df: DataFrame) -> DataFrame:
    """Purchases with the card number masked; nothing else changes."""
    return df.withColumn("creditCardNumber", mask_card("creditCardNumber"))


def masked_purchase_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase with its card masked."""
    return masked(purchases(spark, source_dir)).select("record_offset", *PURCHASE_COLUMNS)


def amount() -> Column:
    """Amount spent on a purchase: unit price times quantity."""
    return F.col("price") * F.col("quantity")


def purchase_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase as its pattern: zip code, item, time, amount spent."""
    return purchases(spark, source_dir).select(
        "record_offset", "zipCode", F.col("itemPurchased").alias("item"),
        F.col("purchaseDate").alias("date"), amount().alias("amount"))


def reward_columns() -> list[Column]:
    """Total and whole reward points of one purchase (truncated toward
    zero, 64-bit)."""
    return [amount().alias("purchaseTotal"),
            amount().cast("long").alias("rewardsPoints")]


def reward_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase as a reward record before any running sum."""
    return (purchases(spark, source_dir)
            .select("record_offset", "customerId", *reward_columns())
            .withColumn("totalRewardPoints", F.col("rewardsPoints"))
            .withColumn("daysFromLastPurchase", F.lit(0)))


def running_rewards(df: DataFrame) -> DataFrame:
    """Running reward points per customer in arrival order.  Null customer
    ids form one customer.  Exact and split by customer and time chunk, so
    a house account does not end up in one task."""
    points = df.select(*ARRIVAL_ORDER, "customerId", *reward_columns())
    return (sequences.running_sum(points, "customerId", "rewardsPoints", "totalRewardPoints")
            .withColumn("daysFromLastPurchase", F.lit(0)))


def rewards_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase with the customer's running reward points."""
    return running_rewards(masked(purchases(spark, source_dir))).select(
        "record_offset", "customerId", "purchaseTotal", "rewardsPoints",
        "totalRewardPoints", "daysFromLastPurchase")


def reward_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's current balance: purchases and total points."""
    return (purchases(spark, source_dir).groupBy("customerId")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(amount().cast("long")).alias("totalRewardPoints")))


def expensive(df: DataFrame) -> DataFrame:
    """Purchases above the unit-price threshold, keyed by purchase time in
    epoch milliseconds."""
    return (df.where(F.col("price") > F.lit(EXPENSIVE_UNIT_PRICE))
            .withColumn("record_key", epoch_millis("purchaseDate")))


def expensive_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expensive purchases, card masked, keyed by purchase time."""
    return expensive(masked(purchases(spark, source_dir))).select(
        "record_offset", "record_key", "customerId", "creditCardNumber", "price",
        "quantity", "purchaseDate")


def key_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases masked and keyed by customer id."""
    return masked(purchases(spark, source_dir)).select(
        "record_offset", F.col("customerId").alias("record_key"), "creditCardNumber",
        "department", "purchaseDate")


def department_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases in the coffee or the electronics branch."""
    return (purchases(spark, source_dir)
            .select("record_offset", routing.department_branch().alias("branch"), "department")
            .where(F.col("branch").isNotNull()))


def purchase_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase event times at milliseconds, and how late each arrived."""
    return purchases(spark, source_dir).select(
        "record_offset", to_millis("purchaseDate").alias("event_time"),
        (epoch_millis("record_ts") - epoch_millis("purchaseDate")).alias("lateness_ms"))


def colocate_by_customer(spark: SparkSession, source_dir: str, n: int = 8) -> DataFrame:
    """The output partition of each purchase when written co-located by
    customer into ``n`` partitions (see ``write_colocated``)."""
    return (purchases(spark, source_dir)
            .select("record_offset", "customerId", customer_bucket(n).alias("bucket")))


def customer_bucket(n: int) -> Column:
    """Spark's own hash partitioning of customerId into ``n`` partitions, so
    the value equals the partition ``repartition(n, 'customerId')`` uses."""
    if n < 1:
        raise ValueError("partition count must be at least 1")
    return F.pmod(F.hash(F.col("customerId")), F.lit(n)).cast("int")


def write_colocated(df: DataFrame, path: str, n: int) -> None:
    """Write rows so that each customer's rows land in one file partition."""
    (df.repartition(n, "customerId")
       .write.mode("overwrite").parquet(path))


def _branch_side(df: DataFrame, branch: str, prefix: str, time) -> DataFrame:
    side = (df.where(routing.department_branch() == F.lit(branch))
            .select("record_offset", "customerId", "itemPurchased", "price", "quantity",
                    time.alias("event_time")))
    return side.select([F.col(c).alias(prefix + c) for c in side.columns])


def coffee_electronics(df: DataFrame, window_seconds: int = joins.CORRELATION_WINDOW_SECONDS,
                       time=None) -> DataFrame:
    """Pairs of a customer's coffee and electronics purchases at most
    ``window_seconds`` apart (inclusive, at millisecond precision).

    ``time`` is a column of times that already are whole milliseconds; a
    stream passes the one that carries its watermark."""
    time = to_millis("purchaseDate") if time is None else time
    c = _branch_side(df, "coffee", "c_", time)
    e = _branch_side(df, "electronics", "e_", time).withColumnRenamed("e_customerId", "c_customerId")
    out = joins.interval_join(c, e, "c_customerId", "c_event_time", "e_event_time",
                              int(window_seconds) * 1000)
    return out.withColumn("e_customerId", F.col("c_customerId"))


def coffee_electronics_pairs(spark: SparkSession, source_dir: str,
                             window_seconds: int = joins.CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """Coffee / electronics pairs with their signed gap in milliseconds."""
    p = coffee_electronics(purchases(spark, source_dir), window_seconds)
    return p.select(F.col("c_record_offset").alias("coffee_offset"),
                    F.col("e_record_offset").alias("electronics_offset"),
                    F.col("c_customerId").alias("customerId"),
                    (F.unix_millis("e_event_time") - F.unix_millis("c_event_time")).alias("gap_ms"))


def purchase_correlation_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each coffee / electronics pair merged into one correlated purchase."""
    p = coffee_electronics(masked(purchases(spark, source_dir)))
    return p.select(F.col("c_record_offset").alias("coffee_offset"),
                    F.col("e_record_offset").alias("electronics_offset"),
                    *joins.correlated_purchase())


def fan_out_rows(df: DataFrame) -> DataFrame:
    """One row per (output, record) of the retail fan-out, built from a
    single scan: each masked purchase is expanded into the outputs it
    feeds.  Beside the purchase columns each row carries the payload
    columns of its output: ``item``, ``date``, ``amount`` for patterns and
    the reward columns for rewards (null elsewhere), and the 64-bit time
    key on expensive purchases.  Patterns and rewards carry no card."""
    m = masked(df)
    branch = routing.department_branch()
    outs = F.array_compact(F.array(
        F.lit("purchases"), F.lit("patterns"), F.lit("rewards"),
        F.when(F.col("price") > F.lit(EXPENSIVE_UNIT_PRICE), F.lit("expensive_purchases")),
        branch))
    exploded = m.select("*", F.explode(outs).alias("output"))
    is_ = lambda name: F.col("output") == F.lit(name)
    no_card = F.when(~F.col("output").isin("patterns", "rewards"), F.col("creditCardNumber"))
    return exploded.withColumn("creditCardNumber", no_card).select(
        "*",
        F.when(is_("expensive_purchases"), epoch_millis("purchaseDate")).alias("record_key"),
        F.when(is_("patterns"), F.col("itemPurchased")).alias("item"),
        F.when(is_("patterns"), F.col("purchaseDate")).alias("date"),
        F.when(is_("patterns"), amount()).alias("amount"),
        F.when(is_("rewards"), amount()).alias("purchaseTotal"),
        F.when(is_("rewards"), amount().cast("long")).alias("rewardsPoints"),
        F.when(is_("rewards"), amount().cast("long")).alias("totalRewardPoints"),
        F.when(is_("rewards"), F.lit(0)).alias("daysFromLastPurchase"))


def fan_out_line() -> Column:
    """The line printed for a row of ``fan_out_rows``: its output's label and record."""
    payload = dict.fromkeys(FAN_OUT_OUTPUTS, PURCHASE_COLUMNS) | {
        "patterns": ["zipCode", "item", "date", "amount"],
        "rewards": ["customerId", "purchaseTotal", "rewardsPoints", "totalRewardPoints", "daysFromLastPurchase"]}
    return F.coalesce(*[F.when(F.col("output") == name, printed(name, "record_key", columns))
                        for name, columns in payload.items()]).alias("line")


def retail_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which outputs each masked purchase feeds, with its output key."""
    return fan_out_rows(purchases(spark, source_dir)).select("output", "record_offset", "record_key")


def _reward_totals(rows, states):
    """Caller function of the stateful map: running reward points per
    customer, over many customers at once (rows sorted by customer and
    arrival)."""
    null = "\u0000null"
    keys = rows["customerId"].fillna(null)
    start = keys.map(dict(zip(states["customerId"].fillna(null), states["total"]))).fillna(0).astype("int64")
    running = rows["rewardsPoints"].astype("int64").groupby(keys, sort=False).cumsum() + start
    out = rows[["record_offset", "customerId", "rewardsPoints"]].assign(totalRewardPoints=running)
    last = out.groupby(keys, sort=False).tail(1)
    return out, pd.DataFrame({"customerId": last["customerId"], "total": last["totalRewardPoints"]})


def custom_stateful_map(spark: SparkSession, source_dir: str, slice_rows: int = 10_000_000,
                        slice_seconds: int | None = None) -> DataFrame:
    """A caller's stateful function run per customer in arrival order: here
    the running reward points, kept as one long of state per customer."""
    from tillticker.operators.stateful import stateful_map
    pts = purchases(spark, source_dir).select("record_ts", "record_partition", "record_offset",
                                              "customerId", amount().cast("long").alias("rewardsPoints"))
    return stateful_map(pts, "customerId", _reward_totals,
                        "record_offset long, customerId string, rewardsPoints long, totalRewardPoints long",
                        "customerId string, total long", slice_rows=slice_rows, slice_seconds=slice_seconds)


def write_branches(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write the coffee and electronics branches, each to its own output
    (``branch=coffee`` and ``branch=electronics``), masked."""
    m = masked(purchases(spark, source_dir))
    (m.withColumn("branch", routing.department_branch()).where(F.col("branch").isNotNull())
      .write.mode("overwrite").partitionBy("branch").parquet(path))
