"""Reports over till purchases, and records that were delivered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.functions.times import epoch_bucket
from tillticker.operators.tables import arrival
from tillticker.plans.market import trades
from tillticker.plans.retail import amount, purchases
from tillticker.schemas import ARRIVAL_ORDER


def daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases, distinct customers and revenue per UTC day, store and department,
    with subtotals per store and per day.

    Purchases are summed per customer first, so the levels are built from far
    fewer rows than the log has.
    """
    day = F.date_from_unix_date(epoch_bucket("purchaseDate", 86_400).cast("int"))
    by_customer = (purchases(spark, source_dir)
                   .groupBy(day.alias("day"), "storeId", F.lower("department").alias("department"), "customerId")
                   .agg(F.count(F.lit(1)).alias("purchases"), F.sum(amount()).alias("revenue")))
    columns = [F.col(c) for c in ("day", "storeId", "department")]
    level = F.when(F.grouping("storeId") == 1, "day").when(F.grouping("department") == 1, "store").otherwise("department")
    return (by_customer.groupingSets([columns, columns[:2], columns[:1]], *columns)
            .agg(level.alias("level"), F.sum("purchases").alias("purchases"),
                 F.count_distinct("customerId").alias("customers"), F.sum("revenue").alias("revenue"))
            .select("level", "day", "storeId", "department", "purchases", "customers", "revenue"))


def redeliveries(log: DataFrame) -> DataFrame:
    """Records whose payload had already arrived, with the offset of its first arrival.

    Payloads are compared column by column, null equal to null.  Each set of copies
    is one row on one side of the join, however many there are.
    """
    payload = [c for c in log.columns if c not in ARRIVAL_ORDER]
    first = (log.groupBy(*payload).agg(F.min_by("record_offset", arrival()).alias("original_offset"),
                                       F.count(F.lit(1)).alias("_copies"))
             .where("_copies > 1"))
    same = reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in payload])
    return (log.alias("l").join(first.alias("f"), same).where("record_offset <> original_offset")
            .select("record_offset", "original_offset"))


def redelivered_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and trades that arrived again under another offset and are counted twice."""
    logs = {"purchase_log": purchases(spark, source_dir), "trade_log": trades(spark, source_dir)}
    return reduce(DataFrame.unionByName, [redeliveries(log).select(F.lit(name).alias("log"), "*")
                                          for name, log in logs.items()])
