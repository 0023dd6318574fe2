"""Message decoding on made-up messages, and laws of the table jobs."""

import datetime as dt

from pyspark.sql import functions as F

from tillticker.operators import asof
from tillticker.plans import ingest, market

# Messages below are made up for the test.
GOOD_PURCHASE = ('{"customerId": "c1", "quantity": "2", "price": 3.5, "unknown": 1, '
                 '"purchaseDate": "2026-03-01T19:29:40.092299-05:00"}')
ENGLISH_DATE = '{"customerId": "c2", "purchaseDate": "Mar 5, 2026 9:22:55 PM"}'
PRETTY = '  {"customerId": "c3",\n "price": 1,\n "purchaseDate": "2026-03-02T00:00:00Z"}\n'
BAD_NUMBER = '{"customerId": "c4", "quantity": "two", "purchaseDate": "2026-03-02T00:00:00Z"}'
NO_DATE = '{"customerId": "c5"}'
BAD_DATE = '{"customerId": "c6", "purchaseDate": "yesterday"}'
TRUNCATED = '{"customerId": "c7", "purch'
NOT_JSON = '<html>gateway timeout</html>'
TRADE = '{"symbol": "AB", "shares": "7", "purchase": "TRUE"}'
TRADE_WORD = '{"symbol": "AC", "purchase": "yes", "transactionTimestamp": null}'
TRADE_BAD_TIME = '{"symbol": "AD", "transactionTimestamp": "soon"}'


def raw(spark, rows):
    return spark.createDataFrame(
        [(i, 0, dt.datetime(2026, 3, 2), topic, None, value) for i, (topic, value) in enumerate(rows)],
        "record_offset long, record_partition int, record_ts timestamp, topic string, record_key string, "
        "value string")


def test_decode_and_quarantine(spark):
    p, t = ingest.PURCHASE_TOPIC, ingest.TRADE_TOPIC
    rows = [(p, GOOD_PURCHASE), (p, ENGLISH_DATE), (p, PRETTY), (p, BAD_NUMBER), (p, NO_DATE), (p, BAD_DATE),
            (p, TRUNCATED), (p, NOT_JSON), (p, None), (t, TRADE), (t, TRADE_WORD), (t, TRADE_BAD_TIME)]
    df = raw(spark, rows)
    dupes = df.unionByName(df.where(F.col("record_offset") < 2))
    dec = ingest.decode_messages(ingest.distinct_records(dupes)).cache()
    purchases = {r["customerId"]: r for r in ingest.accepted_purchases(dec).collect()}
    assert set(purchases) == {"c1", "c2", "c3"}
    assert purchases["c1"]["quantity"] == 2 and purchases["c1"]["price"] == 3.5
    assert purchases["c1"]["purchaseDate"] == dt.datetime(2026, 3, 2, 0, 29, 40, 92000)
    assert purchases["c2"]["purchaseDate"] == dt.datetime(2026, 3, 5, 21, 22, 55)
    assert purchases["c2"]["quantity"] == 0 and purchases["c2"]["price"] == 0.0
    trades = {r["symbol"]: r for r in ingest.accepted_trades(dec).collect()}
    assert set(trades) == {"AB", "AC"}
    assert trades["AB"]["shares"] == 7 and trades["AB"]["purchase"] is True
    assert trades["AC"]["purchase"] is False and trades["AC"]["transactionTimestamp"] is None
    rejected = {r["record_offset"]: r["reason"] for r in ingest.rejects(dec).collect()}
    assert set(rejected) == {3, 4, 5, 6, 7, 8, 11}
    # Every record lands in exactly one output.
    total = ingest.accepted_purchases(dec).count() + ingest.accepted_trades(dec).count() + len(rejected)
    assert total == len(rows)


def test_snapshot_merge_equals_latest_at_t2(spark, small_dir):
    t = market.ticks(spark, small_dir)
    lo, hi = market._time_range(t)
    for frac in (0.1, 0.5, 0.9):
        t1 = lo + (hi - lo) * frac
        t2 = lo + (hi - lo) * 0.95
        merged = market.ticker_snapshot_merge(spark, small_dir, t1, t2)
        latest = market.latest_ticker(spark, small_dir, t2)
        assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0


def test_resume_marks(spark, small_dir):
    first = market.from_saved_position(market.trades(spark, small_dir), {0: 100})
    assert first.where((F.col("record_partition") == 0) & (F.col("record_offset") <= 100)).count() == 0
    marks = {r["record_partition"]: r["mark"] for r in market.next_marks(
        market.trades(spark, small_dir)).collect()}
    assert market.from_saved_position(market.trades(spark, small_dir), marks).count() == 0
    assert market.from_saved_position(market.trades(spark, small_dir), {}, "latest").count() == 0


def test_asof_lookup_matches_brute_force(spark):
    base = dt.datetime(2026, 3, 2)
    at = lambda s: base + dt.timedelta(seconds=s)
    updates = spark.createDataFrame(
        [("I", "h1", at(10), 0, 1), ("I", None, at(5000), 0, 2), ("I", "h3", at(5000), 0, 3),
         ("I", "h4", at(9000), 0, 4), ("J", "j1", at(100), 0, 5), (None, "x", at(0), 0, 6),
         ("J", None, at(7300), 0, 7)],
        "record_key string, headline string, record_ts timestamp, record_partition int, record_offset long")
    probes = spark.createDataFrame(
        [(1, "I", at(0)), (2, "I", at(10)), (3, "I", at(4999)), (4, "I", at(5000)), (5, "I", at(20000)),
         (6, "J", at(7299)), (7, "J", at(7300)), (8, "K", at(50)), (9, None, at(50))],
        "id int, industry string, u timestamp")
    got = {r["id"]: r["asof_headline"] for r in
           asof.asof_lookup(probes, "industry", "u", updates, "record_key", ["headline"],
                            chunk_seconds=60).collect()}
    assert got == {1: None, 2: "h1", 3: "h1", 4: "h3", 5: "h4", 6: "j1", 7: None, 8: None, 9: None}


def test_keyed_records_round_trip(spark, small_dir, scratch):
    from tillticker.plans import ingest as ing
    from tillticker.sources.topics import write_keyed_files
    rows = ing.write_keyed_records(spark, small_dir)
    write_keyed_files(rows.select("key", "value"), f"{scratch}/topic")
    back = spark.read.parquet(f"{scratch}/topic")
    decoded = back.select(F.conv(F.hex("key"), 16, 10).alias("k"))
    assert back.count() == rows.count()
    want = ing.expensive(ing.masked(ing.purchases(spark, small_dir))).where(F.col("record_key").isNotNull())
    got = {int(r[0]) for r in decoded.where(F.col("k").isNotNull()).collect()}
    assert got == {r[0] for r in want.select("record_key").collect()}
    parsed = back.select(F.from_json("value", "customerId string, creditCardNumber string, purchaseDate string")
                         .alias("j"))
    assert parsed.where(F.col("j.creditCardNumber").rlike(r"^[0-9]")).count() == 0
    assert parsed.where(~F.col("j.purchaseDate").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")).count() == 0


def test_saved_snapshot_merge_is_repeatable(spark, small_dir, scratch):
    from tillticker.streaming import snapshots
    t = market.ticks(spark, small_dir)
    lo, hi = market._time_range(t)
    t1, t2 = lo + (hi - lo) / 3, lo + (hi - lo) * 2 / 3
    root = f"{scratch}/snap"
    snapshots.write_version(market.latest_ticker(spark, small_dir, t1), root, 0)
    first = market.merge_saved_ticker_snapshot(spark, small_dir, root, t1, t2).collect()
    again = market.merge_saved_ticker_snapshot(spark, small_dir, root, t1, t2).collect()
    want = market.latest_ticker(spark, small_dir, t2).collect()
    assert sorted(first) == sorted(again) == sorted(want)


def test_read_and_commit_reads_nothing_twice(spark, small_dir, scratch):
    first = market.read_and_commit(spark, small_dir, f"{scratch}/marks", f"{scratch}/out")
    assert first.count() == market.trades(spark, small_dir).count()
    second = market.read_and_commit(spark, small_dir, f"{scratch}/marks", f"{scratch}/out")
    assert second.count() == 0


def test_invalid_record_time_stops_the_job(spark, small_dir):
    import pytest as _pytest
    from tillticker.plans import beer
    assert beer.checked_record_time(spark, small_dir, "text_records").count() > 0
    with _pytest.raises(Exception, match="invalid record time at record_offset"):
        beer.checked_record_time(spark, small_dir, "beer_orders").collect()


def test_strict_decoding_fails_on_first_reject(spark):
    import pytest as _pytest
    df = raw(spark, [(ingest.PURCHASE_TOPIC, GOOD_PURCHASE), (ingest.PURCHASE_TOPIC, TRUNCATED)])
    with _pytest.raises(Exception, match="rejected record_offset 1"):
        ingest.strict(ingest.decode_messages(df)).collect()


def test_reward_balance_is_the_last_running_total(spark, small_dir):
    from pyspark.sql import Window
    from tillticker.plans import retail
    feed = retail.rewards_feed(spark, small_dir).join(
        retail.purchases(spark, small_dir).select("record_offset", "record_ts", "record_partition"), "record_offset")
    last = Window.partitionBy("customerId").orderBy(F.col("record_ts").desc(), F.col("record_partition").desc(),
                                                    F.col("record_offset").desc())
    final = (feed.withColumn("_r", F.row_number().over(last)).where("_r = 1")
             .select("customerId", "totalRewardPoints"))
    balances = retail.reward_balances(spark, small_dir).select("customerId", "totalRewardPoints")
    assert final.exceptAll(balances).count() == 0 and balances.exceptAll(final).count() == 0


def test_every_news_line_is_ingested_or_set_aside(spark, small_dir):
    from tillticker.plans import topics
    total = topics.topic_records(spark, small_dir, "news_lines").count()
    kept = topics.news_line_ingest(spark, small_dir)
    rejected = topics.news_line_rejects(spark, small_dir)
    assert kept.count() + rejected.count() == total
    back = kept.select(F.concat("news_key", F.lit(":"), "news_text").alias("v"), "record_offset")
    original = topics.topic_records(spark, small_dir, "news_lines").select(F.col("value").alias("v"), "record_offset")
    assert back.exceptAll(original).count() == 0
