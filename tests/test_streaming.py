"""Streaming jobs over small landed files, stopped and resumed, against
their batch forms."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tillticker.operators import aggregates
from tillticker.schemas import LOG_SCHEMAS
from tillticker.sources.logs import stream_log
from tillticker.streaming import jobs, snapshots
from tillticker.streaming.runner import drain, dropped_by_watermark

BASE = dt.datetime(2026, 3, 2)


def trade_rows(start, n, symbols=("AA", "BB", "CC", "DD", "EE", "FF", "GG")):
    rows = []
    for i in range(start, start + n):
        sym = symbols[(i * 5) % len(symbols)] if i % 4 else "AA"
        ind = "tech" if sym in ("AA", "BB", "CC", "DD", "EE", "FF") else None
        if i == start + 1:
            ind = "other"  # a later trade naming another industry
        rows.append((i, 0, BASE + dt.timedelta(seconds=i), sym, sym, "sec", ind, f"acct-{i % 3}",
                     (i * 37) % 500, 10.0 + i % 7, BASE + dt.timedelta(seconds=i), i % 2 == 0))
    return rows


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, LOG_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def run(spark, folder, table, start):
    return drain(start(stream_log(spark, folder, table, max_files_per_trigger=1)), timeout_s=300)


def test_volume_and_top_symbols_survive_restart(spark, scratch):
    landing = f"{scratch}/landing"
    batches = [trade_rows(0, 40), trade_rows(40, 30), trade_rows(70, 50)]
    start = lambda s: jobs.top_symbols_stream(s, f"{scratch}/totals", f"{scratch}/ranking", f"{scratch}/ckpt", k=3)
    land(spark, landing, "trade_log", batches[0])
    run(spark, landing, "trade_log", start)
    land(spark, landing, "trade_log", batches[1])
    land(spark, landing, "trade_log", batches[2])
    run(spark, landing, "trade_log", start)
    everything = spark.createDataFrame([r for b in batches for r in b], LOG_SCHEMAS["trade_log"])
    want_totals = aggregates.volume_by_symbol(everything)
    got_totals = snapshots.read_latest(spark, f"{scratch}/totals", want_totals.schema)
    assert sorted(got_totals.collect()) == sorted(want_totals.collect())
    want_rank = aggregates.top_symbols(want_totals, 3)
    got_rank = snapshots.read_latest(spark, f"{scratch}/ranking", want_rank.schema)
    assert sorted(got_rank.collect()) == sorted(want_rank.collect())


def test_latest_ticker_delete_then_set(spark, scratch):
    landing = f"{scratch}/landing"
    rows1 = [(1, 0, BASE, "A", (1.0, "A")), (2, 0, BASE, "B", (2.0, "B")), (3, 0, BASE, None, (9.0, "X"))]
    rows2 = [(4, 0, BASE + dt.timedelta(seconds=1), "A", None), (5, 0, BASE + dt.timedelta(seconds=2), "B", None)]
    rows3 = [(6, 0, BASE + dt.timedelta(seconds=3), "A", (0.0, "A"))]
    start = lambda s: jobs.latest_ticker_stream(s, f"{scratch}/out", f"{scratch}/ckpt",
                                                changes_root=f"{scratch}/changes")
    for rows in (rows1, rows2, rows3):
        land(spark, landing, "ticker_updates", rows)
        run(spark, landing, "ticker_updates", start)
    got = snapshots.read_latest(spark, f"{scratch}/out", "record_key string, price double, symbol string, "
                                                          "record_offset long").collect()
    assert [tuple(r) for r in got] == [("A", 0.0, "A", 6)]
    changes = sorted((r["batch"], r["record_key"], r["deleted"]) for r in spark.read.parquet(f"{scratch}/changes").collect())
    assert changes == [(0, "A", False), (0, "B", False), (1, "A", True), (1, "B", True), (2, "A", False)]


def test_running_rewards_keep_totals(spark, scratch):
    landing = f"{scratch}/landing"
    def purchase(i, cust, price, qty):
        return (i, 0, BASE + dt.timedelta(seconds=i), "f", "l", cust, "1111-2222-3333-4444", "item", "coffee",
                "e", qty, price, BASE, "00-000", "store-1")
    land(spark, landing, "purchase_log", [purchase(1, "c1", 12.9, 1), purchase(2, "c1", -12.9, 1),
                                          purchase(3, None, 3.0, 2)])
    start = lambda s: jobs.running_rewards_stream(s, f"{scratch}/out", f"{scratch}/ckpt")
    run(spark, landing, "purchase_log", start)
    land(spark, landing, "purchase_log", [purchase(4, "c1", 5.5, 2), purchase(5, None, 1.0, 1)])
    run(spark, landing, "purchase_log", start)
    got = {r["record_offset"]: r["totalRewardPoints"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {1: 12, 2: 0, 3: 6, 4: 11, 5: 7}
    # One total for each customer, as a table that the next batch joins.
    totals = snapshots.read_latest(spark, f"{scratch}/ckpt/totals", jobs.REWARD_TOTALS)
    assert {tuple(r) for r in totals.collect()} == {("c1", 11), (None, 7)}


def test_late_counts_drop_only_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    def trade(i, seconds):
        t = BASE + dt.timedelta(seconds=seconds)
        return (i, 0, BASE + dt.timedelta(seconds=i), "AA", "AA", "s", "tech", "acct", 1, 1.0, t, True)
    start = lambda s: jobs.late_trade_counts_stream(s, f"{scratch}/out", f"{scratch}/ckpt", lateness="10 seconds",
                                                    seconds=20)
    for i, secs in enumerate([0, 1000, 1001, 2]):
        land(spark, landing, "trade_log", [trade(i, secs)])
    query = jobs.late_trade_counts_stream(stream_log(spark, landing, "trade_log", max_files_per_trigger=1),
                                          f"{scratch}/out", f"{scratch}/ckpt", lateness="10 seconds", seconds=20)
    drain(query, 300)
    got = snapshots.read_latest(spark, f"{scratch}/out", "customerId string, stockTicker string, industry string, "
                                                          "window_start timestamp, window_end timestamp, "
                                                          "summaryCount long")
    assert sorted((r["window_start"], r["summaryCount"]) for r in got.collect()) == [
        (BASE, 1), (BASE + dt.timedelta(seconds=1000), 2)]
    assert dropped_by_watermark(query) >= 1


def test_retail_fan_out_stream_writes_each_record_once(spark, scratch, small_dir):
    from tillticker.plans import retail
    from tillticker.sources.logs import read_log
    landing = f"{scratch}/landing"
    log = read_log(spark, small_dir, "purchase_log")
    log.where("record_offset % 2 = 0").coalesce(1).write.mode("append").parquet(landing)
    start = lambda s: jobs.retail_fan_out_stream(s, f"{scratch}/out", f"{scratch}/ckpt")
    run(spark, landing, "purchase_log", start)
    log.where("record_offset % 2 = 1").coalesce(1).write.mode("append").parquet(landing)
    run(spark, landing, "purchase_log", start)
    got = spark.read.parquet(f"{scratch}/out").select("output", "record_offset", "record_key")
    want = retail.retail_fan_out(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retail_fan_out_stream_keeps_a_writer_open_for_each_output(spark, scratch, small_dir, monkeypatch):
    from tillticker.plans import retail
    from tillticker.sources.logs import read_log
    writers = []

    def rows(df):
        writers.append(int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return retail.fan_out_rows(df)

    monkeypatch.setattr(jobs, "fan_out_rows", rows)
    read_log(spark, small_dir, "purchase_log").write.parquet(f"{scratch}/landing")
    run(spark, f"{scratch}/landing", "purchase_log",
        lambda s: jobs.retail_fan_out_stream(s, f"{scratch}/out", f"{scratch}/ckpt"))
    assert writers and min(writers) >= len(retail.FAN_OUT_OUTPUTS)  # fewer would have each task sort its rows
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_read_lines_splits_at_first_colon(spark, scratch):
    from tillticker.sources.lines import read_lines
    path = f"{scratch}/news.dat"
    with open(path, "w", encoding="utf-8") as f:
        # Lines made up for the test.
        f.write('energy:"Oil: up" today\nnokey\n:empty key\n')
    got = [(r["record_key"], r["value"]) for r in read_lines(spark, path, keyed=True).orderBy("line_order").collect()]
    assert got == [("energy", '"Oil: up" today'), (None, "nokey"), ("", "empty key")]


class TickState:
    """What the state store gives a key's function, kept in memory."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut, self.timeout = None, False, False, None

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutDuration(self, duration):
        self.timeout = duration


def test_a_slow_batch_loses_no_alert_tick():
    state = TickState()

    def call(now, prices=(), started=0):
        state.hasTimedOut = not prices
        rows = pd.DataFrame({"record_ts": [BASE] * len(prices), "record_partition": 0,
                             "record_offset": range(len(prices)), "sharePrice": prices, "shares": 1})
        out = pd.concat([pd.DataFrame(columns=["tick", "currentPrice"]),
                         *jobs.alerts_due(("A",), [rows], state, now, started, 10, 0.02)])
        return [(int(t.value // 1_000_000), p) for t, p in zip(out["tick"], out["currentPrice"])]

    assert call(3, [1.0] * 20 + [2.0]) == [] and state.timeout == 7
    assert call(34, [1.0]) == [(10, 2.0), (20, 2.0), (30, 2.0)]  # before the new trade counts
    assert call(41) == []  # the price fell back
    assert call(45, [3.0]) == [] and state.timeout == 5
    assert call(50) == [(50, 3.0)] and state.timeout == 10
    assert call(95, started=73) == [(80, 3.0), (90, 3.0)]  # nothing ran until 73
