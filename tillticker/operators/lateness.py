"""Records that arrive later than an allowed lateness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillticker.functions.times import epoch_bucket
from tillticker.schemas import ARRIVAL_ORDER

CHUNK_SECONDS = 60


def late_records(rows: DataFrame, lateness_seconds: int, time_col: str = "event_time",
                 latest_before: dt.datetime | None = None, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The rows whose event time lies more than ``lateness_seconds`` before the
    latest event time that had arrived until then, added as ``latest_before``.

    ``order`` begins with the broker's time.  ``latest_before`` is the latest
    event time of what came before ``rows``, if anything did.  The running maximum
    is taken within each minute of arrival, so a large log needs no single
    sort; only one row per minute is ordered as a whole.
    """
    until = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_chunk", epoch_bucket(order[0], CHUNK_SECONDS))
    chunks = (rows.groupBy("_chunk").agg(F.max(time_col).alias("_latest"))
              .select("_chunk", F.max("_latest").over(until.orderBy("_chunk")).alias("_earlier")))
    carried = F.lit(latest_before).cast("timestamp")
    seen = F.greatest("_earlier", carried, F.max(time_col).over(until.partitionBy("_chunk").orderBy(*order)))
    return (rows.join(chunks, "_chunk").withColumn("latest_before", seen)
            .where(F.unix_micros("latest_before") - F.unix_micros(time_col) > lateness_seconds * 1_000_000)
            .drop("_chunk", "_earlier"))
