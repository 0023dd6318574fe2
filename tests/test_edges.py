"""Odd rows and limits of the batch and streaming jobs, on small built rows."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tillticker.operators import joins
from tillticker.plans import beer, ingest, market, topics
from tillticker.schemas import LOG_SCHEMAS
from tillticker.sources.logs import stream_log
from tillticker.streaming import jobs
from tillticker.streaming.runner import drain

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


@pytest.mark.parametrize("value, accepted", [
    ('{"price":"2.5","quantity":"2.0"}', True), ('{"price":2}', True), ('{"price":2}  ', True),
    ('{"price":2}{"x":1}', False), ('{"price":2}}', False), ('{"price":"12d"}', False), ('{"quantity":"2.5"}', False),
    ('{"price":"NaN"}', False), ('{"quantity":"99999999999"}', False)])
def test_only_whole_objects_with_real_numbers_decode(spark, value, accepted):
    value = value.replace("{", '{"purchaseDate":"2026-03-02T09:00:00Z",', 1)
    raw = spark.createDataFrame([(1, 0, T0, "retail_purchases", None, value)], LOG_SCHEMAS["inbound_messages"])
    decoded = ingest.decode_messages(raw)
    assert (ingest.accepted_purchases(decoded).count(), ingest.rejects(decoded).count()) == (int(accepted), int(not accepted))


def test_padded_true_is_no_flag(spark):
    raw = spark.createDataFrame([(i, 0, T0, "market_trades", None, '{"transactionTimestamp":"2026-03-02T09:00:00Z","purchase":"%s"}' % text)
                                 for i, text in enumerate(["TRUE", " true ", "yes"])], LOG_SCHEMAS["inbound_messages"])
    rows = ingest.accepted_trades(ingest.decode_messages(raw)).orderBy("record_offset").collect()
    assert [r.purchase for r in rows] == [True, False, False]


def test_an_invalid_record_time_fails_whatever_is_read(spark, small_dir):
    with pytest.raises(Exception, match="invalid record time"):
        beer.checked_record_time(spark, small_dir, "beer_orders").count()


def test_a_window_of_zero_joins_equal_times(spark):
    left = spark.createDataFrame([("a", T0), ("a", T0 + dt.timedelta(seconds=1))], "k string, lt timestamp")
    right = spark.createDataFrame([("a", T0)], "k string, rt timestamp")
    assert joins.interval_join(left, right, "k", "lt", "rt", 0).count() == 1


def test_snapshot_merge_reaches_the_last_record(spark, small_dir):
    merged = market.ticker_snapshot_merge(spark, small_dir)
    latest = market.latest_ticker(spark, small_dir).select(*merged.columns)
    assert merged.exceptAll(latest).count() == latest.exceptAll(merged).count() == 0


def test_callers_errors_in_a_value_map_surface(spark):
    rows = spark.createDataFrame([("a",), (None,)], "value string")
    with pytest.raises(ZeroDivisionError):
        topics.map_values(rows, lambda value: 1 / 0)
    mapped = topics.map_values(rows, lambda values: values.str.upper(), vectorized=True)
    assert {r.value for r in mapped.collect()} == {"A", None}


def _purchase(offset, department, minutes):
    values = {"record_offset": offset, "record_partition": 0, "record_ts": T0, "customerId": "c", "price": 1.0,
              "quantity": 1, "department": department, "purchaseDate": T0 + dt.timedelta(minutes=minutes)}
    return tuple(values.get(f.name) for f in LOG_SCHEMAS["purchase_log"])


def test_pairs_drop_state_that_the_watermark_has_passed(spark, scratch):
    batches = [[_purchase(1, "coffee", 0), _purchase(2, "electronics", 5)], [_purchase(3, "coffee", 600)],
               [_purchase(4, "electronics", 610), _purchase(5, "electronics", 1)]]
    for rows in batches:
        spark.createDataFrame(rows, LOG_SCHEMAS["purchase_log"]).coalesce(1).write.mode("append").parquet(scratch + "/in")
        time.sleep(0.05)
        query = jobs.purchase_pairs_stream(stream_log(spark, scratch + "/in", "purchase_log"), scratch + "/out",
                                           scratch + "/state", lateness="1 minute")
        drain(query)
    state = [operator for p in query.recentProgress for operator in p["stateOperators"]]
    assert state[-1]["numRowsTotal"] < 5 * 3
    pairs = spark.read.parquet(scratch + "/out")
    assert {(r.coffee_offset, r.electronics_offset) for r in pairs.collect()} == {(1, 2), (3, 4)}


def test_busy_symbols_alert_at_every_tick(spark, scratch):
    def trade(offset, price):
        values = {"record_offset": offset, "record_partition": 0, "record_ts": T0 + dt.timedelta(seconds=offset),
                  "record_key": "BUSY", "symbol": "BUSY", "shares": 10, "sharePrice": price, "purchase": True}
        return tuple(values.get(f.name) for f in LOG_SCHEMAS["trade_log"])

    def land(offset, price=None):
        spark.createDataFrame([trade(offset, price or 10.0 * 1.1 ** offset)], LOG_SCHEMAS["trade_log"]) \
            .coalesce(1).write.mode("append").parquet(scratch + "/in")

    for offset in range(25):
        land(offset)
    query = jobs.alert_ticks_stream(stream_log(spark, scratch + "/in", "trade_log"), scratch + "/out",
                                    scratch + "/state", interval_seconds=2)
    try:
        began = time.time()
        offset = 25
        while time.time() - began < 24:
            land(offset)
            offset += 1
            time.sleep(0.3)
    finally:
        query.stop()
    ticks = spark.read.schema(jobs.ALERT_OUT).parquet(scratch + "/out").select("tick").distinct().count()
    assert ticks >= 3
