"""Beer distributor sales: currency routing with repaired record times,
and event-time stamping of logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.functions.times import is_valid_time
from tillticker.operators import routing, sequences
from tillticker.plans.topics import fail_on_invalid_time
from tillticker.sources.logs import read_log

# Console/log labels of the two routes.
ROUTE_LABELS = {"domestic": "beer-domestic", "international": "beer-intern"}


def with_repaired_time(df: DataFrame) -> DataFrame:
    """``event_time``: the broker time when valid, else the nearest earlier
    valid broker time of the same source partition in offset order; null
    when there is none."""
    return sequences.carry_forward(df, "record_partition", "record_offset", "record_ts",
                                   is_valid_time("record_ts"), "event_time")


def routed_sales(df: DataFrame) -> DataFrame:
    """Beer sales with repaired event time and their route."""
    return with_repaired_time(df).select(
        "record_offset", "record_partition", "event_time", *routing.currency_route(),
        "numberCases", "beerType")


def currency_routing_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every beer sale with its route, repaired event time and payload."""
    return routed_sales(read_log(spark, source_dir, "beer_orders")).select(
        "record_offset", "route", "event_time", "currency", "totalSale", "numberCases", "beerType")


def checked_record_time(spark: SparkSession, source_dir: str, table: str = "text_records") -> DataFrame:
    """Event time from the broker time; the job fails on an invalid one."""
    r = fail_on_invalid_time(read_log(spark, source_dir, table))
    return r.select("record_offset", F.col("record_ts").alias("event_time"))


def wall_clock_stamp(spark: SparkSession, source_dir: str, table: str = "purchase_log",
                     now=None) -> DataFrame:
    """Event time set to processing time ``now`` (the current time if not
    given, fixed once per query)."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return read_log(spark, source_dir, table).select("record_offset", stamp.alias("event_time"))
