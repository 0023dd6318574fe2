"""Event-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Milliseconds since 1970-01-01 UTC, truncated toward the past."""
    return F.unix_millis(_col(ts))


def to_millis(ts) -> Column:
    """A time truncated to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))


def is_valid_time(ts) -> Column:
    """False for broker times before 1970-01-01 00:00 UTC."""
    return F.unix_micros(_col(ts)) >= 0


def epoch_bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned interval [k*seconds, (k+1)*seconds)."""
    size = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def epoch_bucket(ts, seconds: int) -> Column:
    """Index k of the epoch-aligned interval holding ``ts``."""
    size = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(size))) / F.lit(size)).cast("long")


def trade_time(transaction_ts="transactionTimestamp", record_ts="record_ts") -> Column:
    """A trade's event time: its own trade time, else the broker time."""
    return F.coalesce(_col(transaction_ts), _col(record_ts))
