"""Time-bounded joins and the merge of a correlated purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest distance between the two purchases of a correlated pair.
CORRELATION_WINDOW_SECONDS = 20 * 60


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  window_ms: int) -> DataFrame:
    """Inner join of rows with equal non-null ``key`` whose times lie at most
    ``window_ms`` apart in either direction, bounds inclusive.

    Besides the key, the join is also keyed on a time bucket of width
    ``window_ms``: each left row is offered to its own bucket and both
    neighbours, each right row sits in one bucket, so every matching pair
    meets exactly once and a busy key is split over its buckets instead of
    comparing all of its rows with each other.  Rows with a null time
    match nothing.  Column names of the two sides must not clash.
    """
    width = max(1, window_ms)
    lb = F.floor(F.unix_millis(F.col(left_time)) / F.lit(width)).cast("long")
    rb = F.floor(F.unix_millis(F.col(right_time)) / F.lit(width)).cast("long")
    l = (left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
         .withColumn("_bucket", F.explode(F.array(lb - 1, lb, lb + 1))))
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .withColumn("_bucket", rb)
         .withColumnRenamed(key, "_r_key"))
    # Compared directly, the times let a stream drop rows that the watermark has passed.
    window = F.make_dt_interval(secs=F.lit(window_ms / 1000))
    cond = ((l[key] == r["_r_key"]) & (l["_bucket"] == r["_bucket"])
            & (r[right_time] >= l[left_time] - window) & (r[right_time] <= l[left_time] + window))
    return l.join(r, cond, "inner").drop("_bucket", "_r_key")


def correlated_purchase(coffee_prefix: str = "c_", electronics_prefix: str = "e_"):
    """Columns merging a coffee and an electronics purchase into one
    correlated purchase: customer (left, else right), both items left
    first with nulls left out, the summed amounts (a missing side counts
    0) and both purchase times."""
    c, e = coffee_prefix, electronics_prefix
    amount = lambda p: F.coalesce(F.col(f"{p}price") * F.col(f"{p}quantity"), F.lit(0.0))
    return [
        F.coalesce(F.col(f"{c}customerId"), F.col(f"{e}customerId")).alias("customerId"),
        F.array_compact(F.array(F.col(f"{c}itemPurchased"), F.col(f"{e}itemPurchased"))).alias("itemsPurchased"),
        (amount(c) + amount(e)).alias("totalAmount"),
        F.col(f"{c}event_time").alias("firstPurchaseTime"),
        F.col(f"{e}event_time").alias("secondPurchaseTime"),
    ]
