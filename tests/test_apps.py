"""Each feed application runs over the smallest tables and writes its outputs."""

import os
import pathlib

import pytest

from pyspark.sql import functions as F

from tillticker import apps
from tillticker.plans import market, retail, topics
from tillticker.sources.logs import read_log
from tillticker.streaming import changes, snapshots

FEEDS = ["ticker_table_feed", "industry_leaderboard_feed", "trade_news_feed", "stock_alert_feed",
         "currency_routing_feed", "family_names_feed", "uppercase_feed", "masked_purchase_feed",
         "retail_fan_out", "rewards_feed", "purchase_correlation_feed", "purchase_ingest"]


@pytest.mark.parametrize("feed", FEEDS)
def test_feed_writes_outputs(spark, small_dir, scratch, feed):
    apps.run_batch(spark, feed, small_dir, f"{scratch}/out", show=0)
    written = [d for d, _, files in os.walk(f"{scratch}/out") if "_SUCCESS" in files]
    assert written


def test_masked_purchases_never_show_a_card(spark, small_dir, scratch):
    apps.run_batch(spark, "masked_purchase_feed", small_dir, f"{scratch}/out")
    lines = spark.read.text(f"{scratch}/out/purchases")
    cards = lines.select(F.get_json_object("value", "$.creditCardNumber").alias("c")).where(F.col("c").isNotNull())
    assert cards.where(F.regexp_replace("c", r"-[^-]*$", "").rlike("[0-9]")).count() == 0


@pytest.mark.parametrize("feed", [f for f in FEEDS if f != "purchase_ingest"])
def test_every_record_has_its_line(spark, small_dir, scratch, feed):
    apps.run_batch(spark, feed, small_dir, scratch)
    lines = {p.name: spark.read.parquet(str(p)) for p in pathlib.Path(scratch, "lines").iterdir()}
    assert sum(df.where("line is not null").count() for df in lines.values()) > 0
    assert all(df.where("line is null").isEmpty() for df in lines.values())
    log = {"masked_purchase_feed": "purchase_log", "rewards_feed": "purchase_log", "ticker_table_feed": "ticker_updates",
           "currency_routing_feed": "beer_orders"}.get(feed)
    if log:
        count = read_log(spark, small_dir, log).count()
        whole = {k: df.count() for k, df in lines.items() if k != "StocksTable"}
        assert sum(whole.values()) == count * (2 if feed == "rewards_feed" else 1)


def stream_in_two_runs(spark, feed, source, scratch, *tables):
    """Streams the first half of the logs, stops, and resumes with the rest."""
    middle = read_log(spark, source, tables[0]).select(F.median(F.unix_micros("record_ts"))).first()[0]
    for second in (False, True):
        for table in tables:
            rows = read_log(spark, source, table)
            folder = f"{scratch}/landing/{table}"
            rows.where((F.unix_micros("record_ts") > middle) == F.lit(second)).coalesce(1).write.mode("append").parquet(folder)
        landing = f"{scratch}/landing" if len(tables) > 1 else folder
        for query in apps.start_stream(spark, feed, landing, f"{scratch}/out", f"{scratch}/checkpoint",
                                       {"availableNow": True}):
            query.awaitTermination()
    return f"{scratch}/out"


def same(left, right):
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(left) == rows(right.select(left.columns))
    assert not left.isEmpty()


def test_streamed_leaderboard_text(spark, small_dir, scratch):
    out = stream_in_two_runs(spark, "industry_leaderboard_feed", small_dir, scratch, "trade_log")
    expected = market.industry_leaderboard_feed(spark, small_dir)
    same(snapshots.read_latest(spark, f"{out}/leaderboard", expected.schema), expected)


def test_streamed_ticker_table_and_changes(spark, small_dir, scratch):
    out = stream_in_two_runs(spark, "ticker_table_feed", small_dir, scratch, "ticker_updates")
    same(changes.ticker_changes(spark, f"{out}/changes", f"{scratch}/checkpoint/changes").drop("line"),
         market.ticker_changelog(spark, small_dir))
    same(snapshots.read_latest(spark, f"{out}/table", market.ticker_table_feed(spark, small_dir).schema),
         market.ticker_table_feed(spark, small_dir))
    assert spark.read.text(f"{out}/lines").count() == market.ticks(spark, small_dir).count()


def test_streamed_rewards_write_three_outputs(spark, small_dir, scratch):
    out = stream_in_two_runs(spark, "rewards_feed", small_dir, scratch, "purchase_log")
    same(spark.read.parquet(f"{out}/rewards").select("record_offset", "totalRewardPoints"),
         retail.rewards_feed(spark, small_dir))
    purchases = retail.masked(retail.purchases(spark, small_dir))
    trx = spark.read.parquet(f"{out}/customer_trx")
    same(trx.select("record_offset", "customerId", "creditCardNumber"), purchases)
    files = trx.select("batch", "customerId", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("batch", "customerId").distinct().count()
    assert spark.read.parquet(f"{out}/purchases").where("line is not null").count() == purchases.count()
    same(spark.read.parquet(f"{out}/purchases").select("record_offset", "customerId", "creditCardNumber"), purchases)


def test_streamed_retail_fan_out(spark, small_dir, scratch):
    out = stream_in_two_runs(spark, "retail_fan_out", small_dir, scratch, "purchase_log")
    same(spark.read.parquet(out).select("output", "record_offset", "record_key"), retail.retail_fan_out(spark, small_dir))


def test_streamed_trade_news(spark, small_dir, scratch):
    out = stream_in_two_runs(spark, "trade_news_feed", small_dir, scratch, "trade_log", "news_items")
    now, expected = (set(map(tuple, df.collect())) for df in (
        changes.news_at_change(spark, out), market.as_of_news_counts(spark, small_dir)))
    # Trades over a day late are left out, so a few counts are lower.
    assert len(now & expected) > 0.95 * len(expected)
    assert spark.read.parquet(f"{out}/updates").where("line is null").isEmpty()


@pytest.mark.parametrize("feed, name", [("uppercase_feed", "uppercase"), ("family_names_feed", "names")])
def test_streamed_text_feeds(spark, small_dir, scratch, feed, name):
    out = stream_in_two_runs(spark, feed, small_dir, scratch, "text_records")
    records = topics.text_feeds(read_log(spark, small_dir, "text_records")).where(F.col("feed") == name)
    same(spark.read.parquet(out), records)
    batch = {"uppercase": topics.uppercase_feed, "names": topics.family_names_feed}[name](spark, small_dir)
    same(records.select(batch.columns), batch)


def test_streamed_alerts_of_what_has_landed(spark, small_dir, scratch):
    out = stream_in_two_runs(spark, "stock_alert_feed", small_dir, scratch, "trade_log")
    expected = market.stock_alert_feed(spark, small_dir).select("record_key", "currentPrice")
    same(snapshots.read_latest(spark, f"{out}/alerts", expected.schema), expected)


def test_saved_positions_reach_the_scan(spark, small_dir):
    trades = market.trades(spark, small_dir)
    marks = {r[0]: r[1] for r in trades.groupBy("record_partition").agg(F.median("record_offset").cast("long")).collect()}
    first = min(marks)
    del marks[first]
    for policy in ("earliest", "latest"):
        read = market.resume_from_saved_position(spark, small_dir, marks, policy)
        expected = sum(1 for r in trades.select("record_partition", "record_offset").collect()
                       if (r[1] > marks[r[0]] if r[0] in marks else policy == "earliest"))
        assert read.count() == expected
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert not marks or "GreaterThan(record_offset" in plan.split("PushedFilters")[1]
