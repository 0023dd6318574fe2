"""Streams of changes give the same result however their input is cut into
batches, stopped and resumed.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from tillticker.operators.lateness import late_records
from tillticker.plans import market
from tillticker.schemas import LOG_SCHEMAS
from tillticker.sources.logs import stream_log
from tillticker.streaming import changes, jobs, snapshots
from tillticker.streaming.runner import drain

START = dt.datetime(2026, 3, 2)
CUTS = [[3600], [600, 610, 3000, 3001]]  # seconds at which batches end; the last batch follows a restart


def logs():
    """An hour of trades, ticks and news with null keys, deletes, ties and late trades."""
    rng = random.Random(7)
    made = {"trade_log": [], "ticker_updates": [], "news_items": []}
    for i in range(400):
        at = START + dt.timedelta(seconds=i * 10 + 5 * (i % 2), microseconds=i % 3)
        symbol = rng.choice(["AA", "BB", "CC", "DD", None])
        industry = {"AA": "food", "BB": "food", "CC": "steel", "DD": None}.get(symbol)
        traded = rng.choice([at, at, None, at - dt.timedelta(hours=rng.choice([1, 30]))])
        made["trade_log"].append((i, i % 2, at, symbol, symbol, "s", rng.choice([industry] * 9 + ["other"]), rng.choice(["x", "y", None]),
                                  rng.randrange(9), 1.0, traded, True))
        made["ticker_updates"].append((i, i % 2, at, symbol, rng.choice([None, (float(i), symbol)])))
        if i % 7 == 0:
            made["news_items"].append((i, 0, at, rng.choice(["food", "steel", None]), rng.choice([f"news {i}", None])))
    return made


@pytest.fixture(params=CUTS, ids=["one batch before", "four batches before"])
def landed(request, spark, scratch):
    """Lands the logs batch by batch; calls ``start`` before and after the last one."""
    made, bounds = logs(), [START + dt.timedelta(seconds=s) for s in request.param]

    def run(names, start):
        for batch in range(len(bounds) + 1):
            for name in names:
                rows = [r for r in made[name] if sum(r[2] >= b for b in bounds) == batch]
                spark.createDataFrame(rows, LOG_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            if batch >= len(bounds) - 1:
                drain(start(*[stream_log(spark, f"{scratch}/{name}", name, max_files_per_trigger=1) for name in names]))
        return [spark.createDataFrame(made[name], LOG_SCHEMAS[name]) for name in names]
    return run


def same(found, wanted):
    key = lambda row: [(v is not None, v) for v in row]
    found, wanted = (sorted(map(tuple, rows.collect()), key=key) for rows in (found.select(*wanted.columns), wanted))
    assert found == wanted and wanted


def as_saved(spark, folder, **logs):
    for name, rows in logs.items():
        rows.write.parquet(f"{folder}/saved/{name}.parquet")
    return spark, f"{folder}/saved"


def test_industry_totals_follow_their_symbols(spark, scratch, landed):
    trades, = landed(["trade_log"], lambda s: changes.volume_by_industry_stream(s, f"{scratch}/out", f"{scratch}/ckpt"))
    same(snapshots.read_latest(spark, f"{scratch}/out", changes.INDUSTRY_TOTALS),
         market.volume_by_industry(*as_saved(spark, scratch, trade_log=trades)))
    first = snapshots.versions(spark, f"{scratch}/out")[0]
    assert spark.read.parquet(snapshots.version_path(f"{scratch}/out", first)).count()


def test_each_interval_changes_a_key_once(spark, scratch, landed):
    ticks, = landed(["ticker_updates"], lambda s: changes.ticker_changes_stream(s, f"{scratch}/out", f"{scratch}/ckpt"))
    found = changes.ticker_changes(spark, f"{scratch}/out", f"{scratch}/ckpt")
    same(found.drop("line"), market.ticker_changelog(*as_saved(spark, scratch, ticker_updates=ticks)))
    assert {r.line for r in found.where("deleted").collect()} <= {f"[StocksTable]: {s}, null" for s in ("AA", "BB", "CC", "DD")}


def test_counts_meet_the_news_of_their_moment(spark, scratch, landed):
    trades, news = landed(["trade_log", "news_items"], lambda t, n: changes.news_at_change_stream(
        t, n, f"{scratch}/out", f"{scratch}/ckpt", lateness="5 days"))
    same(changes.news_at_change(spark, f"{scratch}/out"),
         market.as_of_news_counts(*as_saved(spark, scratch, trade_log=trades, news_items=news)))
    # The updates are sorted once, after the shuffle.
    plan = changes.news_at_change(spark, f"{scratch}/out")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Sort [") == 1


def test_every_late_trade_is_set_aside(spark, scratch, landed):
    trades, = landed(["trade_log"], lambda s: changes.late_trades_stream(s, f"{scratch}/out", f"{scratch}/ckpt"))
    latest, late = None, []
    for row in sorted(trades.collect(), key=lambda r: r[2:3] + (r[1], r[0])):
        at = row.transactionTimestamp or row.record_ts
        if latest and latest - at > dt.timedelta(days=1):
            late.append((row.record_offset, at, latest))
        latest = max(latest or at, at)
    found = spark.read.parquet(f"{scratch}/out/late").select("record_offset", "event_time", "latest_before").collect()
    assert sorted(map(tuple, found)) == sorted(late) and late
    marks = snapshots.read_latest(spark, f"{scratch}/out/marks", changes.LATE_MARKS).first()
    assert (marks.latest, marks.late_trades) == (latest, len(late))


def test_open_sessions_are_read_from_the_state(spark, scratch, landed):
    trades, = landed(["trade_log"], lambda s: jobs.session_counts_stream(s, f"{scratch}/out", f"{scratch}/ckpt"))
    same(jobs.session_counts_so_far(spark, f"{scratch}/out", f"{scratch}/ckpt"),
         market.session_trade_counts(*as_saved(spark, scratch, trade_log=trades)))


def test_nothing_is_late_in_an_empty_log(spark):
    rows = spark.createDataFrame([], "record_ts timestamp, record_partition int, record_offset long, event_time timestamp")
    assert late_records(rows, 0).count() == 0
