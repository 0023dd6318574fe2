"""Stock-market jobs: ticker tables, share-volume leaderboards, windowed
trade counts with industry news, and moving-average performance alerts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.functions.times import epoch_bucket_start, trade_time
from tillticker.functions.times import epoch_bucket
from tillticker.operators import aggregates, analytics, asof, history, lateness, tables, windows
from tillticker.schemas import ARRIVAL_ORDER
from tillticker.sources.logs import read_log

# Commit interval at which the ticker table and the leaderboards publish.
TABLE_COMMIT_SECONDS = 15
# Number of symbols in each industry leaderboard.
LEADERBOARD_SIZE = 5
SUMMARY_KEY = ["customerId", "stockTicker", "industry"]
# Saved positions (one per source partition) that are written as a filter.
MOST_FILTERED_MARKS = 500


# ---------------------------------------------------------------- tickers

def ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticker updates flattened: a null tick is a delete of its key."""
    return read_log(spark, source_dir, "ticker_updates").select(
        *ARRIVAL_ORDER, "record_key",
        F.col("tick.price").alias("price"), F.col("tick.symbol").alias("symbol"),
        F.col("tick").isNull().alias("is_delete"))


def _latest_ticks(t: DataFrame) -> DataFrame:
    return tables.latest_by_key(t, "record_key", ["price", "symbol", "record_offset"],
                                deleted=F.col("is_delete"))


def ticker_table_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest price per symbol key after the whole ticker log, deletes
    applied (a zero price is a price)."""
    return _latest_ticks(ticks(spark, source_dir))


def latest_ticker(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The ticker table as of time ``as_of`` (all records when None)."""
    t = ticks(spark, source_dir)
    if as_of is not None:
        t = t.where(F.col("record_ts") <= F.lit(as_of).cast("timestamp"))
    return _latest_ticks(t)


def ticker_changelog(spark: SparkSession, source_dir: str,
                     interval_seconds: int = TABLE_COMMIT_SECONDS) -> DataFrame:
    """The ticker table's change stream: per key and commit interval in
    which it changed, its last state, deletes flagged."""
    return tables.changes_per_interval(ticks(spark, source_dir), "record_key",
                                       ["price", "symbol"], interval_seconds,
                                       deleted=F.col("is_delete"))


def _time_range(df: DataFrame, col: str = "record_ts") -> tuple[_dt.datetime, _dt.datetime]:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def ticker_snapshot_merge(spark: SparkSession, source_dir: str, t1=None, t2=None,
                          snapshot: DataFrame | None = None) -> DataFrame:
    """Bring the ticker snapshot taken at ``t1`` up to ``t2`` by merging the
    updates in (t1, t2]: upserts and deletes per key.  The result equals
    the table as of ``t2``.  Without times, the snapshot is taken half way
    through the log and brought up to its last record."""
    t = ticks(spark, source_dir)
    if t1 is None or t2 is None:
        lo, hi = _time_range(t)
        t1 = t1 or lo + (hi - lo) / 2
        t2 = t2 or hi
    t1c, t2c = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
    if snapshot is None:
        snapshot = _latest_ticks(t.where(F.col("record_ts") <= t1c))
    later = t.where((F.col("record_ts") > t1c) & (F.col("record_ts") <= t2c) & F.col("record_key").isNotNull())
    payload = F.struct(F.col("is_delete").alias("deleted"), "price", "symbol", "record_offset")
    updates = (later.groupBy("record_key")
               .agg(F.max_by(payload, tables.arrival()).alias("u"))
               .select("record_key", "u.*"))
    return tables.merge_snapshot(snapshot, updates, "record_key", ["price", "symbol", "record_offset"])


def news(spark: SparkSession, source_dir: str) -> DataFrame:
    """The industry news log."""
    return read_log(spark, source_dir, "news_items")


def latest_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current headline per industry key; a null headline deletes."""
    return tables.latest_by_key(news(spark, source_dir), "record_key", ["headline", "record_offset"],
                                deleted=F.col("headline").isNull())


# ---------------------------------------------------------------- volumes

def trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock trade log."""
    return read_log(spark, source_dir, "trade_log")


def share_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trade as its share volume record."""
    return aggregates.share_volumes(trades(spark, source_dir))


def trade_summary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trade's summary key (customer, ticker, industry).  The summary
    record also has customer and company name fields, which no feed fills;
    they stay null."""
    return trades(spark, source_dir).select(
        "record_offset", "customerId", F.col("symbol").alias("stockTicker"), "industry",
        F.lit(None).cast("string").alias("customerName"),
        F.lit(None).cast("string").alias("companyName"))


def keyed_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades that carry a record key (per-key tracking ignores the rest)."""
    return (trades(spark, source_dir).where(F.col("record_key").isNotNull())
            .select("record_offset", "record_key", "symbol"))


def volume_by_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time share totals per symbol with the symbol's first industry."""
    return aggregates.volume_by_symbol(trades(spark, source_dir))


def volume_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbol totals regrouped by each symbol's first industry."""
    return aggregates.volume_by_industry(aggregates.volume_by_symbol(trades(spark, source_dir)))


def merged_trades_by_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """All trades of a symbol reduced to its first trade with summed shares."""
    return aggregates.reduce_by_first(
        trades(spark, source_dir),
        column_order=["sector", "industry", "customerId", "shares", "sharePrice",
                      "transactionTimestamp", "purchase"])


def top_symbols_per_industry(spark: SparkSession, source_dir: str, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Ranks 1..k of symbols by total shares within each industry."""
    return aggregates.top_symbols(aggregates.volume_by_symbol(trades(spark, source_dir)), k)


def industry_leaderboard_feed(spark: SparkSession, source_dir: str, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Per industry, its five most traded symbols as one line of text."""
    return aggregates.leaderboard_text(top_symbols_per_industry(spark, source_dir, k))


def leaderboard_history(spark: SparkSession, source_dir: str,
                        interval_seconds: int = TABLE_COMMIT_SECONDS,
                        k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Every published leaderboard: per industry and commit interval in
    which one of its symbols traded, the text of the top ``k`` over all
    trades up to the interval's end.  A symbol's industry is its first."""
    t = trades(spark, source_dir).where(F.col("symbol").isNotNull())
    industry = (aggregates.volume_by_symbol(t).where(F.col("industry").isNotNull())
                .select("symbol", "industry"))
    deltas = (t.withColumn("_k", epoch_bucket("record_ts", interval_seconds))
              .groupBy("symbol", "_k").agg(F.sum(F.col("shares").cast("long")).alias("shares"))
              .join(industry, "symbol", "inner"))
    ranked = history.ranking_history(deltas, "industry", "symbol", "shares", "_k", k)
    text = aggregates.leaderboard_text(ranked, extra_group=["_k"])
    return text.select("industry",
                       F.timestamp_micros(F.col("_k") * F.lit(int(interval_seconds) * 1_000_000))
                       .alias("interval_start"), "leaderboard")


# ------------------------------------------------------------ trade counts

def trade_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """A trade's event time: its trade time, else its record time."""
    t = trades(spark, source_dir)
    return t.select("record_offset", trade_time().alias("event_time"),
                    F.col("transactionTimestamp").isNull().alias("from_record"))


def summary_rows(t: DataFrame) -> DataFrame:
    """Trades as summary-key rows with their event time, in arrival order columns."""
    return t.select(*ARRIVAL_ORDER, "customerId", F.col("symbol").alias("stockTicker"), "industry",
                    trade_time().alias("event_time"))


def tumbling_trade_counts(spark: SparkSession, source_dir: str,
                          seconds: int = windows.TRADE_WINDOW_SECONDS) -> DataFrame:
    """Trades per (customer, ticker, industry) and epoch-aligned window."""
    return windows.tumbling_counts(summary_rows(trades(spark, source_dir)), SUMMARY_KEY, seconds=seconds)


def session_trade_counts(spark: SparkSession, source_dir: str,
                         gap_seconds: int = windows.TRADE_WINDOW_SECONDS) -> DataFrame:
    """Trades per (customer, ticker, industry) and activity session."""
    return windows.session_counts(summary_rows(trades(spark, source_dir)), SUMMARY_KEY,
                                  gap_seconds=gap_seconds)


def industry_keyed_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed counts re-keyed by industry, ready for the news lookup."""
    return tumbling_trade_counts(spark, source_dir).select(
        F.col("industry").alias("record_key"), "customerId", "stockTicker",
        "window_start", "window_end", "summaryCount")


def news_report(count="summaryCount", ticker="stockTicker", news_col="news"):
    """'<count> shares purchased <ticker> related news [<news>]'; missing
    values print as 'null'."""
    txt = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("null"))
    return F.concat(txt(count), F.lit(" shares purchased "), txt(ticker),
                    F.lit(" related news ["), txt(news_col), F.lit("]"))


def trade_news_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed trade counts with their industry's latest headline.

    The news table has one row per industry; the join is a plain equi-join
    and adaptive execution turns it into a broadcast once it has measured
    the news side, so the counts are not shuffled for it.
    """
    counts = (tumbling_trade_counts(spark, source_dir)
              .where(F.col("industry").isNotNull()))
    latest = latest_news(spark, source_dir).select(
        F.col("record_key").alias("industry"), F.col("headline").alias("news"))
    return (counts.join(latest, "industry", "left")
            .select(*SUMMARY_KEY, "window_start", "window_end", "summaryCount", "news",
                    news_report().alias("report")))


def as_of_news_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed trade counts with the headline current when each count
    last changed (the record time of its latest trade)."""
    rows = summary_rows(trades(spark, source_dir)).where(F.col("industry").isNotNull())
    w = F.window("event_time", f"{windows.TRADE_WINDOW_SECONDS} seconds")
    counts = (rows.groupBy(*SUMMARY_KEY, w.alias("window"))
              .agg(F.count(F.lit(1)).alias("summaryCount"),
                   F.max("record_ts").alias("last_change"))
              .select(*SUMMARY_KEY, F.col("window.start").alias("window_start"),
                      "summaryCount", "last_change"))
    looked = asof.asof_lookup(counts, "industry", "last_change", news(spark, source_dir),
                              "record_key", ["headline"])
    return looked.select(*SUMMARY_KEY, "window_start", "summaryCount",
                         F.col("asof_headline").alias("news"),
                         news_report(news_col="asof_headline").alias("report"))


def late_trades(spark: SparkSession, source_dir: str, lateness_seconds: int = 86_400) -> DataFrame:
    """Trades that arrive more than ``lateness_seconds`` after a later one, with the
    window that a count without them misses them in."""
    rows = trades(spark, source_dir).select(*ARRIVAL_ORDER, trade_time().alias("event_time"))
    return lateness.late_records(rows, lateness_seconds).select(
        "record_offset", "event_time", "latest_before",
        epoch_bucket_start("event_time", windows.TRADE_WINDOW_SECONDS).alias("window_start"))


# ------------------------------------------------------------ performance

def moving_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per keyed trade: its number within the key and the means of price
    and volume over the key's last twenty trades."""
    s = analytics.trade_statistics(trades(spark, source_dir))
    return s.select("record_offset", "record_key", "trade_number",
                    "currentAveragePrice", "currentAverageVolume")


def percent_differentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per keyed trade: percent change of price and volume against the
    mean of the key's previous twenty trades."""
    s = analytics.trade_statistics(trades(spark, source_dir))
    return s.select("record_offset", "record_key", "priceDifferential", "shareDifferential")


def performance_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per key, the statistics of its latest trade (as of ``as_of``)."""
    t = trades(spark, source_dir)
    if as_of is not None:
        t = t.where(F.col("record_ts") <= F.lit(as_of).cast("timestamp"))
    return analytics.performance_snapshot(t)


def performance_alerts(spark: SparkSession, source_dir: str, tick=None,
                       threshold: float = analytics.ALERT_THRESHOLD) -> DataFrame:
    """Keys alerting at alert tick ``tick``: their latest differential
    reaches the threshold.  Without a tick, after the whole log."""
    return analytics.alerting(performance_snapshot(spark, source_dir, tick), threshold)


def stock_alert_feed(spark: SparkSession, source_dir: str,
                     threshold: float = analytics.ALERT_THRESHOLD) -> DataFrame:
    """Alerting keys after the whole trade log, as flat rows."""
    return performance_alerts(spark, source_dir, None, threshold).select(
        "record_key", "currentPrice", "currentShareVolume", "priceDifferential",
        "shareDifferential", "currentAveragePrice", "currentAverageVolume")


# ------------------------------------------------------------ positions

def from_saved_position(df: DataFrame, marks: Mapping[int, int] | DataFrame | None = None,
                        policy: str = "earliest") -> DataFrame:
    """Records after each partition's saved mark (last processed offset).

    Partitions without a mark start at the earliest record, or read
    nothing under policy 'latest'; a saved mark always beats the policy.
    ``marks`` is a mapping or a DataFrame of (record_partition, mark) rows.
    Up to ``MOST_FILTERED_MARKS`` of them become a plain filter, which
    reaches the scan; more are joined.
    """
    if policy not in ("earliest", "latest"):
        raise ValueError(f"unknown start policy {policy!r}")
    if isinstance(marks, DataFrame):
        saved = marks.where(F.col("mark").isNotNull()).select("record_partition", "mark")
        rows = saved.take(MOST_FILTERED_MARKS + 1)
        if len(rows) > MOST_FILTERED_MARKS:
            unmarked = F.col("mark").isNull() & F.lit(policy == "earliest")
            return (df.join(saved, "record_partition", "left")
                    .where(unmarked | (F.col("record_offset") > F.col("mark"))).drop("mark"))
        marks = {r["record_partition"]: r["mark"] for r in rows}
    partition = F.col("record_partition")
    keep = F.lit(policy == "earliest")
    if marks:
        keep = keep & (partition.isNull() | ~partition.isin([int(p) for p in marks]))
    for p, mark in (marks or {}).items():
        keep = keep | ((partition == int(p)) & (F.col("record_offset") > int(mark)))
    return df.where(keep)


def resume_from_saved_position(spark: SparkSession, source_dir: str,
                               marks: Mapping[int, int] | None = None,
                               policy: str = "earliest") -> DataFrame:
    """Trades after the saved per-partition marks."""
    return (from_saved_position(trades(spark, source_dir), marks, policy)
            .select("record_offset", "record_partition"))


def next_marks(read: DataFrame) -> DataFrame:
    """Marks to save after a read: the largest offset read per partition."""
    return read.groupBy("record_partition").agg(F.max("record_offset").alias("mark"))


def merge_saved_ticker_snapshot(spark: SparkSession, source_dir: str, snapshot_root: str, t1, t2) -> DataFrame:
    """Merge the ticker updates in (t1, t2] into the snapshot saved under
    ``snapshot_root`` (its newest version, which must be the table as of
    ``t1``) and save the result as the version named by ``t2``.  Running
    the same merge again rewrites the same version with the same rows."""
    from tillticker.streaming import snapshots
    schema = "record_key string, price double, symbol string, record_offset long"
    t2_version = int(_dt.datetime.timestamp(_as_utc(t2)) * 1_000_000)
    saved = snapshots.read_latest(spark, snapshot_root, schema, below=t2_version)
    merged = ticker_snapshot_merge(spark, source_dir, t1, t2, snapshot=saved)
    snapshots.write_version(merged, snapshot_root, t2_version)
    return spark.read.schema(schema).parquet(snapshots.version_path(snapshot_root, t2_version))


def _as_utc(t):
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    return t if t.tzinfo else t.replace(tzinfo=_dt.timezone.utc)


def read_and_commit(spark: SparkSession, source_dir: str, marks_root: str, out_path: str,
                    policy: str = "earliest") -> DataFrame:
    """One resumable pass over the trade log: read the records after the
    saved marks, write them to ``out_path``, and only then save the new
    marks (the largest offset read per partition, old marks kept for
    partitions with nothing new).  A pass that fails before saving marks is
    simply repeated; the output of a pass is written under its mark
    version, so a repeat rewrites the same folder."""
    from tillticker.streaming import snapshots
    marks = snapshots.read_latest(spark, marks_root, "record_partition int, mark long")
    versions = snapshots.versions(spark, marks_root)
    version = (versions[-1] + 1) if versions else 0
    read = from_saved_position(trades(spark, source_dir), marks, policy)
    read.write.mode("overwrite").parquet(f"{out_path}/pass={version}")
    written = spark.read.parquet(f"{out_path}/pass={version}")
    new = next_marks(written)
    merged = marks.join(new, "record_partition", "left_anti").unionByName(new)
    snapshots.write_version(merged, marks_root, version)
    return written
