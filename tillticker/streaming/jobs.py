"""Streaming jobs: continuously maintained tables and feeds.

Built-in stateful operators (aggregations, joins, deduplication) keep
their state in the checkpoint's state store.  Order-dependent per-key
state (running totals, look-back buffers, the last valid time of a
partition) uses ``applyInPandasWithState``: each call sees one key's rows
of one micro-batch, as Arrow batches, and works on them with vectorized
pandas code; only the small per-key state is carried between batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tillticker.functions.lines import printed
from tillticker.functions.times import is_valid_time, to_millis, trade_time
from tillticker.operators import aggregates, joins, routing, sequences, tables
from tillticker.operators.analytics import LOOKBACK, alerting
from tillticker.plans import ingest, topics
from tillticker.plans.beer import ROUTE_LABELS
from tillticker.plans.market import SUMMARY_KEY
from tillticker.plans.retail import (FAN_OUT_OUTPUTS, coffee_electronics, fan_out_line, fan_out_rows, masked,
                                     reward_columns, write_colocated)
from tillticker.schemas import ARRIVAL_ORDER, PURCHASE_COLUMNS
from tillticker.sources.json_codec import to_json_object
from tillticker.streaming import snapshots
from tillticker.streaming.runner import start_batches, start_files

_ORDER = list(ARRIVAL_ORDER)


def _sorted(pdfs: Iterator[pd.DataFrame], order: Sequence[str] = _ORDER) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(list(order), kind="stable", ignore_index=True)


# ------------------------------------------------------------- symbol totals

def volume_by_symbol_stream(trades: DataFrame, out_root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Per-symbol share totals, upserted into a versioned table per batch.

    The aggregate's state (sum and first industry per symbol) lives in the
    state store; each batch emits only the symbols whose totals changed.
    """
    totals = aggregates.volume_by_symbol(trades)

    def batch(df: DataFrame, batch_id: int) -> None:
        snapshots.upsert(df, batch_id, out_root, ["symbol"])

    return start_batches(totals, batch, checkpoint, "update", trigger, name=None)


def top_symbols_stream(trades: DataFrame, totals_root: str, ranking_root: str, checkpoint: str,
                       k: int = 5, trigger: dict | None = None,
                       leaderboard_root: str | None = None, updates_root: str | None = None) -> StreamingQuery:
    """The top ``k`` symbols per industry, re-ranked only for industries a
    batch touched.  Every symbol's total is kept (not only the top k), so
    a symbol that fell out returns when it grows again.  With
    ``leaderboard_root`` each batch also publishes the rankings as text, one
    line per industry; with ``updates_root`` those that it touched, as logged."""
    totals = aggregates.volume_by_symbol(trades)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        previous = snapshots.read_latest(spark, totals_root, df.schema, below=batch_id)
        snapshots.upsert(df, batch_id, totals_root, ["symbol"])
        current = spark.read.parquet(snapshots.version_path(totals_root, batch_id))
        # Industries whose members changed: compare the two versions, so the
        # micro-batch itself is read only once.
        p, c = previous.alias("p"), current.alias("c")
        diff = (c.join(p, F.col("c.symbol") == F.col("p.symbol"), "full_outer")
                .where(~F.col("c.shares").eqNullSafe(F.col("p.shares"))
                       | ~F.col("c.industry").eqNullSafe(F.col("p.industry"))))
        touched = (diff.select(F.col("c.industry").alias("industry"))
                   .unionByName(diff.select(F.col("p.industry").alias("industry")))
                   .where(F.col("industry").isNotNull()).distinct())
        ranked = aggregates.top_symbols(current.join(touched, "industry", "left_semi"), k)

        def merge(prev: DataFrame, new: DataFrame) -> DataFrame:
            return prev.join(touched, "industry", "left_anti").unionByName(new)

        ranking = snapshots.upsert(ranked, batch_id, ranking_root, ["industry"], merge=merge)
        if leaderboard_root:
            snapshots.write_version(aggregates.leaderboard_text(ranking), leaderboard_root, batch_id)
        if updates_root:
            updated = aggregates.leaderboard_text(ranking.join(touched, "industry", "left_semi"))
            (updated.select("*", printed("sales-update", "industry", ["leaderboard"]))
             .write.mode("overwrite").parquet(f"{updates_root}/batch={batch_id}"))

    return start_batches(totals, batch, checkpoint, "update", trigger)


# ------------------------------------------------------------- ticker table

def latest_ticker_stream(ticks: DataFrame, out_root: str, checkpoint: str,
                         trigger: dict | None = None, changes_root: str | None = None) -> StreamingQuery:
    """The latest-price table, merged per batch: changed keys upserted,
    deleted keys removed, untouched keys kept.

    With ``changes_root`` each batch also writes the table's changes (one
    row per changed key, deletes flagged) under ``batch=<id>``; with a
    processing-time trigger of the commit interval that is the table's
    change stream, at most one change per key per interval.
    """
    value_cols = ["price", "symbol", "record_offset"]

    def batch(df: DataFrame, batch_id: int) -> None:
        payload = F.struct(F.col("is_delete").alias("deleted"), *value_cols)
        updates = (df.where(F.col("record_key").isNotNull()).groupBy("record_key")
                   .agg(F.max_by(payload, tables.arrival()).alias("u"))
                   .select("record_key", "u.*"))
        schema = "record_key string, price double, symbol string, record_offset long"
        previous = snapshots.read_latest(df.sparkSession, out_root, schema, below=batch_id)
        merged = tables.merge_snapshot(previous, updates, "record_key", value_cols)
        snapshots.write_version(merged, out_root, batch_id)
        if changes_root:
            (snapshots.read_latest(df.sparkSession, out_root, schema)
             .join(updates.select("record_key", "deleted"), "record_key", "right")
             .select("record_key", "price", "symbol", "deleted")
             .write.mode("overwrite").parquet(f"{changes_root}/batch={batch_id}"))

    flat = ticks.select(*ARRIVAL_ORDER, "record_key", F.col("tick.price").alias("price"),
                        F.col("tick.symbol").alias("symbol"), F.col("tick").isNull().alias("is_delete"))
    return start_batches(flat, batch, checkpoint, "append", trigger)


# ------------------------------------------------------------ running rewards

REWARD_TOTALS = "customerId string, totalRewardPoints long"


def running_rewards_stream(purchases: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Each purchase with the customer's running reward points.

    The total per customer is kept as a versioned table beside the query's
    position in ``checkpoint``, and each batch is written under its batch id, so
    restarts neither repeat nor lose points.  ``line`` is each record's console line.
    """
    columns = ["customerId", "purchaseTotal", "rewardsPoints", "totalRewardPoints"]

    def batch(points: DataFrame, batch_id: int) -> None:
        totals = f"{checkpoint}/totals"
        before = snapshots.read_latest(points.sparkSession, totals, REWARD_TOTALS, below=batch_id)
        (sequences.running_sum(points, "customerId", "rewardsPoints", "totalRewardPoints", before=before)
         .select("record_offset", *columns, printed("rewards", "customerId", columns))
         .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))
        added = points.select("customerId", F.col("rewardsPoints").alias("totalRewardPoints"))
        snapshots.write_version(before.unionByName(added).groupBy("customerId")
                                .agg(F.sum("totalRewardPoints").alias("totalRewardPoints")), totals, batch_id)

    # Chosen before the batches, so that each reads only these columns.
    points = masked(purchases).select(*ARRIVAL_ORDER, "customerId", *reward_columns())
    return start_batches(points, batch, checkpoint, "append", trigger)


def masked_purchases_stream(purchases: DataFrame, out_root: str, checkpoint: str, partitions: int = 8,
                            trigger: dict | None = None) -> StreamingQuery:
    """Masked purchases as JSON with their console lines (``purchases``) and as rows with
    each customer's purchases in one partition (``customer_trx``).  The JSON has its
    customer and masked card beside it, so that readers need not parse it.  Both are
    written under their batch id, so a replayed batch doubles nothing."""
    def batch(df: DataFrame, batch_id: int) -> None:
        m = masked(df)
        (m.select("record_offset", "customerId", "creditCardNumber", to_json_object(PURCHASE_COLUMNS).alias("value"))
         .select("*", printed("purchases", None, ["value"]))
         .write.mode("overwrite").parquet(f"{out_root}/purchases/batch={batch_id}"))
        write_colocated(m, f"{out_root}/customer_trx/batch={batch_id}", partitions)

    return start_batches(purchases, batch, checkpoint, "append", trigger)


# ----------------------------------------------------------- currency routing

ROUTED_OUT = ("record_offset long, record_partition int, record_ts timestamp, currency string, "
              "totalSale double, numberCases int, beerType string, event_time timestamp")


def _carry_valid_time(key, pdfs, state):
    pdf = _sorted(pdfs, ["record_offset"])
    last = state.get[0] if state.exists else None
    ts = pd.to_datetime(pdf["record_ts"])
    valid = ts.where(pdf["_valid"].astype(bool))
    if last is not None:
        seed = pd.Series([pd.Timestamp(last)], dtype=ts.dtype)
        filled = pd.concat([seed, valid], ignore_index=True).ffill().iloc[1:].reset_index(drop=True)
    else:
        filled = valid.ffill()
    lv = valid.dropna()
    if len(lv):
        state.update((lv.iloc[-1].to_pydatetime(),))
    out = pdf.drop(columns=["_valid"])
    out["event_time"] = filled.values
    yield out


def currency_routing_stream(sales: DataFrame, out_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Beer sales routed by currency; an invalid record time takes the last
    valid one of its source partition, carried as state across batches
    and restarts.  The route is a column, so one file sink writes both
    outputs as ``route=domestic`` and ``route=international``; ``line`` is each
    sale's log line."""
    cols = ["record_offset", "record_partition", "record_ts", "currency", "totalSale", "numberCases",
            "beerType"]
    # Validity is decided in the JVM on the instant itself, so it does not
    # depend on the zone pandas sees the times in.
    timed = sales.select(*cols, is_valid_time("record_ts").alias("_valid")).groupBy(
        "record_partition").applyInPandasWithState(
        _carry_valid_time, ROUTED_OUT, "last_valid timestamp", "append", GroupStateTimeout.NoTimeout)
    routed = timed.select("record_offset", "event_time", *routing.currency_route(),
                          "numberCases", "beerType")
    line = F.coalesce(*[F.when(F.col("route") == route, printed(
        label, None, ["currency", "totalSale", "numberCases", "beerType"], tap=True))
        for route, label in ROUTE_LABELS.items()])
    return start_files(routed.withColumn("line", line), out_path, checkpoint, trigger=trigger, partition_by=["route"])


# ------------------------------------------------------- performance snapshot

SNAPSHOT_OUT = ("record_key string, trades long, currentPrice double, currentShareVolume int, "
                "currentAveragePrice double, currentAverageVolume double, "
                "priceDifferential double, shareDifferential double")
SNAPSHOT_STATE = "trades long, prices array<double>, volumes array<double>"


def _stats(values: np.ndarray, n: int, lookback: int = LOOKBACK):
    """Average of the last ``lookback`` values and percent change of the
    last value against the mean of the ``lookback`` before it."""
    avg = float(values[-lookback:].mean()) if n >= lookback else None
    if n > lookback:
        prev = float(values[-lookback - 1:-1].mean())
        diff = None if prev == 0 else (float(values[-1]) / prev - 1) * 100
    else:
        diff = 0.0
    return avg, diff


def _performance(key, pdfs, state):
    pdf = _sorted(pdfs)
    trades, prices, volumes = (state.get if state.exists else (0, [], []))
    p = np.concatenate([np.asarray(prices or [], dtype=float), pdf["sharePrice"].to_numpy(dtype=float)])
    v = np.concatenate([np.asarray(volumes or [], dtype=float), pdf["shares"].to_numpy(dtype=float)])
    n = int(trades) + len(pdf)
    keep = LOOKBACK + 1
    state.update((n, p[-keep:].tolist(), v[-keep:].tolist()))
    ap, pd_ = _stats(p, n)
    av, vd = _stats(v, n)
    yield pd.DataFrame([{"record_key": key[0], "trades": n, "currentPrice": float(p[-1]),
                         "currentShareVolume": int(v[-1]), "currentAveragePrice": ap,
                         "currentAverageVolume": av, "priceDifferential": pd_,
                         "shareDifferential": vd}])


def performance_state(trades: DataFrame) -> DataFrame:
    """Per-key look-back state over a trade stream, emitting each changed
    key's latest statistics (update mode)."""
    keyed = trades.where(F.col("record_key").isNotNull()).select(*ARRIVAL_ORDER, "record_key",
                                                                  "sharePrice", "shares")
    return keyed.groupBy("record_key").applyInPandasWithState(
        _performance, SNAPSHOT_OUT, SNAPSHOT_STATE, "update", GroupStateTimeout.NoTimeout)


def performance_snapshot_stream(trades: DataFrame, out_root: str, checkpoint: str,
                                trigger: dict | None = None, alerts_root: str | None = None) -> StreamingQuery:
    """Per-key trade statistics, upserted into a versioned snapshot.  With
    ``alerts_root`` each batch also writes the keys that alert after it."""
    def batch(df: DataFrame, batch_id: int) -> None:
        current = snapshots.upsert(df, batch_id, out_root, ["record_key"])
        if alerts_root:
            alerts = alerting(current)
            snapshots.write_version(alerts.select("*", _alert_line(alerts.columns)), alerts_root, batch_id)

    return start_batches(performance_state(trades), batch, checkpoint, "update", trigger)


# ---------------------------------------------------------- windowed counts

def late_trade_counts_stream(trades: DataFrame, out_root: str, checkpoint: str,
                             lateness: str = "24 hours", seconds: int = 20_000,
                             trigger: dict | None = None) -> StreamingQuery:
    """Windowed trade counts under a lateness bound: open windows are
    updated per batch and upserted; records later than the bound are
    dropped and counted in the query progress."""
    rows = trades.select("customerId", F.col("symbol").alias("stockTicker"), "industry",
                         trade_time().alias("event_time")).withWatermark("event_time", lateness)
    w = F.window("event_time", f"{int(seconds)} seconds")
    counts = (rows.groupBy(*SUMMARY_KEY, w.alias("window")).agg(F.count(F.lit(1)).alias("summaryCount"))
              .select(*SUMMARY_KEY, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "summaryCount"))

    def batch(df: DataFrame, batch_id: int) -> None:
        snapshots.upsert(df, batch_id, out_root, [*SUMMARY_KEY, "window_start"])

    return start_batches(counts, batch, checkpoint, "update", trigger)


def session_counts_stream(trades: DataFrame, out_path: str, checkpoint: str,
                          lateness: str = "5 days", gap_seconds: int = 20_000,
                          trigger: dict | None = None) -> StreamingQuery:
    """Session trade counts, each session written once when the watermark
    closes it (append mode)."""
    rows = trades.select("customerId", F.col("symbol").alias("stockTicker"), "industry",
                         trade_time().alias("event_time")).withWatermark("event_time", lateness)
    sessions = (rows.groupBy(*SUMMARY_KEY, F.session_window("event_time", f"{int(gap_seconds)} seconds")
                             .alias("session"))
                .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                     F.count(F.lit(1)).alias("summaryCount"))
                .select(*SUMMARY_KEY, "session_start", "session_end", "summaryCount"))
    return start_files(sessions, out_path, checkpoint, trigger=trigger)


def session_counts_so_far(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """All sessions of a stopped query: those it closed and wrote, and those still
    open in its state, which more trades may extend once it goes on."""
    state = spark.read.format("statestore").load(checkpoint)
    start, end, count = state.schema["value"].dataType.names[-3:]  # in the order of the aggregates
    still_open = state.select(*[F.col("value")[c].alias(c) for c in SUMMARY_KEY],
                              F.col("value")[start].alias("session_start"), F.col("value")[end].alias("session_end"),
                              F.col("value")[count].alias("summaryCount"))
    return spark.read.schema(still_open.schema).parquet(out_path).unionByName(still_open)


# ----------------------------------------------------------- purchase pairs

def purchase_pairs_stream(purchases: DataFrame, out_path: str, checkpoint: str,
                          lateness: str = "24 hours", trigger: dict | None = None) -> StreamingQuery:
    """Coffee / electronics pairs within twenty minutes on the live stream.
    Both sides carry a watermark of ``lateness`` on purchase time, which
    bounds the join state; pairs are appended as they are found, with their
    console lines."""
    m = masked(purchases).withColumn("purchaseDate", to_millis("purchaseDate")).withWatermark("purchaseDate", lateness)
    pairs = coffee_electronics(m, time=F.col("purchaseDate"))
    out = pairs.select(F.col("c_record_offset").alias("coffee_offset"),
                       F.col("e_record_offset").alias("electronics_offset"),
                       *joins.correlated_purchase())
    line = printed("joined", "customerId", out.columns[2:])
    return start_files(out.select("*", line), out_path, checkpoint, trigger=trigger)


# ------------------------------------------------------------ raw messages

def message_ingest_stream(raw: DataFrame, out_root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Decode raw messages into purchases, trades and rejects.

    Duplicated landings are removed by a stateful de-duplication on the
    offset, so a copy landing in a later batch is still dropped.  Each
    batch writes its three outputs under its batch id before the query
    commits its position; a replayed batch overwrites the same folders.
    """
    unique = raw.dropDuplicates(["record_offset"])

    def batch(df: DataFrame, batch_id: int) -> None:
        dec = ingest.decode_messages(df).persist()
        try:
            for name, part in (("purchases", ingest.accepted_purchases(dec)),
                               ("trades", ingest.accepted_trades(dec)),
                               ("rejects", ingest.rejects(dec))):
                part.write.mode("overwrite").parquet(f"{out_root}/{name}/batch={batch_id}")
        finally:
            dec.unpersist()

    return start_batches(unique, batch, checkpoint, "append", trigger)


# ------------------------------------------------------------- alert ticks

ALERT_OUT = ("record_key string, tick timestamp, trades long, currentPrice double, currentShareVolume int, "
             "currentAveragePrice double, currentAverageVolume double, priceDifferential double, "
             "shareDifferential double")
ALERT_STATE = SNAPSHOT_STATE + ", next_tick_ms long"


def _alert_line(columns: Sequence[str]) -> Column:
    return printed("StockPerformance", "record_key", [c for c in columns if c not in ("record_key", "tick")], tap=True)


def _alert_rows(key, n, p, v, ticks_ms, threshold) -> pd.DataFrame:
    """One row for each tick if the key alerts."""
    ap, pdiff = _stats(p, n)
    av, vdiff = _stats(v, n)
    alert = (pdiff is not None and pdiff >= threshold) or (vdiff is not None and vdiff >= threshold)
    return pd.DataFrame([{"record_key": key, "tick": pd.Timestamp(tick, unit="ms"), "trades": n,
                          "currentPrice": float(p[-1]), "currentShareVolume": int(v[-1]), "currentAveragePrice": ap,
                          "currentAverageVolume": av, "priceDifferential": pdiff, "shareDifferential": vdiff}
                         for tick in ticks_ms if alert], columns=[c.split()[0] for c in ALERT_OUT.split(", ")])


def alerts_due(key, pdfs, state, now_ms: int, started_ms: int, interval_ms: int, threshold: float):
    """The alerts of a key for every tick up to now, then its new trades.

    Ticks sit on a fixed epoch-aligned schedule, so all keys report the same tick
    times.  A batch that takes longer than an interval makes a key late, not
    silent: each tick that has passed is reported, on the state as it was.  Ticks
    from before the query was started are not.
    """
    n, prices, volumes, due = state.get if state.exists else (0, [], [], (now_ms // interval_ms + 1) * interval_ms)
    due = max(due, -(-started_ms // interval_ms) * interval_ms)
    p, v = np.asarray(prices, dtype=float), np.asarray(volumes, dtype=float)
    ticks = range(due, now_ms + 1, interval_ms)
    if ticks:
        yield _alert_rows(key[0], int(n), p, v, ticks, threshold)
    due += len(ticks) * interval_ms
    if not state.hasTimedOut:
        pdf = _sorted(pdfs)
        n += len(pdf)
        p = np.concatenate([p, pdf["sharePrice"].to_numpy(dtype=float)])[-LOOKBACK - 1:]
        v = np.concatenate([v, pdf["shares"].to_numpy(dtype=float)])[-LOOKBACK - 1:]
    state.update((int(n), p.tolist(), v.tolist(), int(due)))
    # A timeout lasts only until the key's next call, so every call sets it again.
    state.setTimeoutDuration(max(1, due - now_ms))


def alert_ticks(trades: DataFrame, interval_seconds: int = 10, threshold: float = 0.02) -> DataFrame:
    """Every ``interval_seconds`` of wall-clock time, one row per key whose
    current differential reaches ``threshold``, changed or not.

    Each key keeps its twenty-one latest prices and volumes as state and a
    processing-time timeout that is re-armed whenever it fires, so idle
    keys keep alerting; input only updates the state.
    """
    started_ms, interval_ms = int(time.time() * 1000), int(interval_seconds) * 1000

    def call(key, pdfs, state):
        yield from alerts_due(key, pdfs, state, int(time.time() * 1000), started_ms, interval_ms, threshold)

    keyed = trades.where(F.col("record_key").isNotNull()).select(*ARRIVAL_ORDER, "record_key",
                                                                  "sharePrice", "shares")
    return keyed.groupBy("record_key").applyInPandasWithState(
        call, ALERT_OUT, ALERT_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


def alert_ticks_stream(trades: DataFrame, out_path: str, checkpoint: str, interval_seconds: int = 10,
                       threshold: float = 0.02) -> StreamingQuery:
    """Alert rows with their log lines, appended to files under ``out_path``; the trigger
    runs a micro-batch every ``interval_seconds`` so the timeouts fire on time."""
    alerts = alert_ticks(trades, interval_seconds, threshold)
    return start_files(alerts.select("*", _alert_line(alerts.columns)), out_path, checkpoint,
                       trigger={"processingTime": f"{int(interval_seconds)} seconds"})


# ------------------------------------------------------------- lines and text

def text_feeds_stream(records: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """The shouting and the family-name feed, each in its own folder (``feed=uppercase``
    and ``feed=names``), every record with its printed line."""
    return start_files(topics.text_feeds(records), out_path, checkpoint, trigger=trigger, partition_by=["feed"])


def lines_stream(records: DataFrame, line: Column, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """The printed line of every record of a stream, as text."""
    return start_files(records.select(line.alias("value")), out_path, checkpoint, fmt="text", trigger=trigger)


# ------------------------------------------------------------- retail fan-out

def retail_fan_out_stream(purchases: DataFrame, out_root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Six retail outputs from one read of the purchase stream: each batch
    is masked once and written, partitioned by output, under its batch id
    (a replayed batch rewrites the same folder, so nothing doubles).  ``line`` is
    each record's console line."""
    def batch(df: DataFrame, batch_id: int) -> None:
        # A writer open for each output, so that no task sorts its rows by output first.
        df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(FAN_OUT_OUTPUTS))
        (fan_out_rows(df).select("*", fan_out_line()).write.mode("overwrite").partitionBy("output")
         .parquet(f"{out_root}/batch={batch_id}"))

    return start_batches(purchases, batch, checkpoint, "append", trigger)
