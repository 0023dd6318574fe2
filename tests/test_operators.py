"""Operators on small rows built here, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillticker.functions.text import labelled_line, mask_card, shout, tap_line, with_length
from tillticker.operators import aggregates, analytics, joins, routing, sequences, tables, windows
from tillticker.plans.topics import split_key_value

T0 = dt.datetime(2020, 5, 13, 9, 22, 55)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_mask_card_cases(spark):
    cards = ["1111-2222-3333-3333", "1-2-3", "", "1-2-3-4-5", "1-2-3-", None, "1111 2222 3333 4444",
             "xxxx-xxxx-xxxx-3333"]
    df = spark.createDataFrame([(c,) for c in cards], "card string")
    got = [r[0] for r in df.select(mask_card("card")).collect()]
    assert got == ["xxxx-xxxx-xxxx-3333", "xxxx", "xxxx", "xxxx-xxxx-xxxx-4", "xxxx-xxxx-xxxx-",
                   None, "xxxx", "xxxx-xxxx-xxxx-3333"]


def test_text_expressions(spark):
    df = spark.createDataFrame([("ada", None), ("", "k"), (None, None), ("straße ﬁ", "x")], "v string, k string")
    rows = df.select(with_length("v"), shout("v"), labelled_line("L", "k", "v"), tap_line("p", "k", "v")).collect()
    assert [r[0] for r in rows] == ["ada (3)", " (0)", None, "straße ﬁ (8)"]
    assert rows[3][1] == "STRASSE FI"
    assert rows[0][2] == "[L]: null, ada"
    assert rows[2][3] == "--[p] Key: [null], Value: [null]"


def test_key_value_split(spark):
    df = spark.createDataFrame([("it:a:b",), (":x",), ("nokey",), (None,), ('e: "q" \n',)], "value string")
    rows = df.select(*split_key_value()).collect()
    assert [tuple(r) for r in rows] == [("it", "a:b"), ("", "x"), (None, None), (None, None), ("e", ' "q" \n')]


def test_department_branch(spark):
    depts = ["coffee", "COFFEE", " coffee", "Electronics ", "ELECTRONICS", "dep-1", None, "Électronique"]
    df = spark.createDataFrame([(d,) for d in depts], "department string")
    got = [r[0] for r in df.select(routing.department_branch()).collect()]
    assert got == ["coffee", "coffee", None, None, "electronics", None, None, None]


def test_currency_route(spark):
    df = spark.createDataFrame([("EURO", 2.2), ("DOLLAR", 4.2), ("POUND", 1.0), (None, 3.0)],
                               "currency string, totalSale double")
    got = [tuple(r) for r in df.select(*routing.currency_route()).collect()]
    assert got == [("domestic", "EURO", 2.2), ("international", "EURO", 10.0),
                   ("domestic", "POUND", 1.0), ("domestic", None, 3.0)]


def test_latest_by_key_honours_deletes(spark):
    rows = [("A", 1.0, ts(0), 0, 1), ("A", None, ts(5), 0, 2), ("B", 2.0, ts(0), 0, 3),
            ("B", 3.0, ts(9), 0, 4), (None, 9.0, ts(9), 0, 5), ("C", None, ts(1), 0, 6),
            ("C", 4.0, ts(2), 0, 7)]
    df = spark.createDataFrame(rows, "k string, v double, record_ts timestamp, record_partition int, "
                                     "record_offset long")
    got = sorted(tuple(r) for r in tables.latest_by_key(df, "k", ["v"]).collect())
    assert got == [("B", 3.0), ("C", 4.0)]


def trades_df(spark, rows):
    return spark.createDataFrame(rows, "symbol string, industry string, shares int, record_ts timestamp, "
                                       "record_partition int, record_offset long")


def test_volume_first_industry_and_ranking(spark):
    rows = [("AA", "electr", 10, ts(10), 0, 1), ("AA", "other", 3, ts(20), 0, 2),
            ("BB", "sport", 10, ts(0), 0, 3), ("CC", "IT", 10, ts(0), 0, 4), ("CC", "IT", 11, ts(30), 0, 5),
            ("D", "IT", 5, ts(40), 0, 6)]
    totals = aggregates.volume_by_symbol(trades_df(spark, rows))
    assert sorted(tuple(r) for r in totals.collect()) == [("AA", 13, "electr"), ("BB", 10, "sport"),
                                                         ("CC", 21, "IT"), ("D", 5, "IT")]
    text = aggregates.leaderboard_text(aggregates.top_symbols(totals))
    assert dict(tuple(r) for r in text.collect()) == {"electr": "0) AA: 13", "sport": "0) BB: 10",
                                                      "IT": "0) CC: 21 1) D: 5"}


def test_top_k_tie_goes_to_smaller_symbol(spark):
    rows = [(s, "I", n, ts(i), 0, i) for i, (s, n) in enumerate(
        [("G", 70), ("F", 60), ("E", 50), ("D", 40), ("C", 30), ("B", 30), ("A", 1)])]
    top = aggregates.top_symbols(aggregates.volume_by_symbol(trades_df(spark, rows)))
    assert [r["symbol"] for r in top.orderBy("rank").collect()] == ["G", "F", "E", "D", "B"]
    big = [("S", "I", 2_000_000_000, ts(i), 0, i) for i in range(3)]
    text = aggregates.leaderboard_text(aggregates.top_symbols(aggregates.volume_by_symbol(trades_df(spark, big))))
    assert text.first()["leaderboard"] == "0) S: 6,000,000,000"


def test_interval_join_bounds(spark):
    w = 20 * 60 * 1000
    left = spark.createDataFrame([("c1", "x", ts(0)), ("c1", "y", ts(0)), ("c2", "z", ts(0)), (None, "n", ts(0)),
                                  ("c3", "t", None)], "k string, lid string, lt timestamp")
    right = spark.createDataFrame([("c1", "a", ts(1200)), ("c1", "b", ts(-1200)), ("c2", "c", ts(1200.001)),
                                   (None, "n2", ts(0)), ("c3", "u", ts(0))], "k string, rid string, rt timestamp")
    got = sorted((r["lid"], r["rid"]) for r in joins.interval_join(left, right, "k", "lt", "rt", w).collect())
    assert got == [("x", "a"), ("x", "b"), ("y", "a"), ("y", "b")]


def test_session_counts_gap_is_inclusive(spark):
    df = spark.createDataFrame([("k", ts(0)), ("k", ts(20)), ("k", ts(41)), (None, ts(0))],
                               "key string, event_time timestamp")
    got = sorted((r["key"] or "", r["summaryCount"]) for r in
                 windows.session_counts(df, ["key"], gap_seconds=20).collect())
    assert got == [("", 1), ("k", 1), ("k", 2)]


def test_tumbling_counts_align_to_epoch(spark):
    df = spark.createDataFrame([("k", ts(0)), ("k", ts(-10)), ("k", ts(3600))], "key string, event_time timestamp")
    got = {(r["window_start"], r["summaryCount"]) for r in windows.tumbling_counts(df, ["key"]).collect()}
    assert got == {(dt.datetime(2020, 5, 13, 8, 53, 20), 3)}


def stat_rows(spark, prices, shares=None, key="K"):
    shares = shares or [1] * len(prices)
    rows = [(key, float(p), int(v), ts(i), 0, i) for i, (p, v) in enumerate(zip(prices, shares))]
    return spark.createDataFrame(rows, "record_key string, sharePrice double, shares int, record_ts timestamp, "
                                       "record_partition int, record_offset long")


def test_moving_averages_and_differentials(spark):
    df = stat_rows(spark, range(1, 23))
    out = analytics.trade_statistics(df, chunk_rows=3).orderBy("trade_number").collect()
    assert [r["currentAveragePrice"] for r in out[:19]] == [None] * 19
    assert [r["currentAveragePrice"] for r in out[19:]] == [10.5, 11.5, 12.5]
    assert [r["priceDifferential"] for r in out[:20]] == [0.0] * 20
    assert math.isclose(out[20]["priceDifferential"], 100.0)
    assert math.isclose(out[21]["priceDifferential"], (22 / 11.5 - 1) * 100)


def test_alerts_threshold(spark):
    base = [100.0] * 20
    rises = analytics.performance_snapshot(stat_rows(spark, base + [100.03]))
    small = analytics.performance_snapshot(stat_rows(spark, base + [100.01]))
    falls = analytics.performance_snapshot(stat_rows(spark, base + [50.0]))
    assert analytics.alerting(rises).count() == 1
    assert analytics.alerting(small).count() == 0
    assert analytics.alerting(falls).count() == 0
    zero = analytics.performance_snapshot(stat_rows(spark, [0.0] * 21)).first()
    assert zero["priceDifferential"] is None and zero["shareDifferential"] == 0.0


def brute_force_statistics(df):
    w = Window.partitionBy("record_key").orderBy("record_ts", "record_partition", "record_offset")
    j = F.row_number().over(w)
    return df.select("record_offset", j.alias("j"),
                     F.avg("sharePrice").over(w.rowsBetween(-19, 0)).alias("a"),
                     F.avg("sharePrice").over(w.rowsBetween(-20, -1)).alias("m"))


@pytest.mark.parametrize("chunk_rows", [1, 5, 64])
def test_chunked_lookback_equals_one_window(spark, chunk_rows):
    # Several keys, a hot one, repeated times and a null key.
    rows = []
    for i in range(300):
        key = "HOT" if i % 3 else f"k{i % 7}"
        key = None if i % 50 == 0 else key
        rows.append((key, float((i * 37) % 101), i % 9, ts(i // 4), i % 2, i))
    df = spark.createDataFrame(rows, "record_key string, sharePrice double, shares int, record_ts timestamp, "
                                     "record_partition int, record_offset long")
    keyed = df.where(F.col("record_key").isNotNull())
    got = {r["record_offset"]: (r["trade_number"], r["currentAveragePrice"], r["priceDifferential"], r["sharePrice"])
           for r in analytics.trade_statistics(keyed, chunk_rows=chunk_rows).collect()}
    want = {r["record_offset"]: (r["j"], r["a"], r["m"]) for r in brute_force_statistics(keyed).collect()}
    assert set(got) == set(want)
    for off, (j, a, m) in want.items():
        gj, ga, gd, price = got[off]
        assert gj == j
        if j >= 20:
            assert math.isclose(ga, a, rel_tol=1e-9)
        if j > 20:
            if m == 0:
                assert gd is None
            else:
                assert math.isclose(gd, (price / m - 1) * 100, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("chunk_rows", [1, 7, 4096])
def test_chunked_running_sum_equals_one_window(spark, chunk_rows):
    rows = [(None if i % 11 == 0 else ("H" if i % 2 else f"c{i % 5}"), i - 40, ts(i // 3), 0, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v long, record_ts timestamp, record_partition int, record_offset long")
    got = {r["record_offset"]: r["total"] for r in sequences.running_sum(df, "k", "v", "total",
                                                                          chunk_rows=chunk_rows).collect()}
    w = Window.partitionBy("k").orderBy("record_ts", "record_partition", "record_offset")
    want = {r[0]: r[1] for r in df.select("record_offset", F.sum("v").over(w.rowsBetween(
        Window.unboundedPreceding, 0))).collect()}
    assert got == want


@pytest.mark.parametrize("chunk_rows", [1, 7, 4096])
def test_running_sum_goes_on_from_earlier_totals(spark, chunk_rows):
    rows = [(None if i % 11 == 0 else ("H" if i % 2 else f"c{i % 5}"), i - 40, ts(i // 3), 0, i) for i in range(200)]
    schema = "k string, v long, record_ts timestamp, record_partition int, record_offset long"
    whole = sequences.running_sum(spark.createDataFrame(rows, schema), "k", "v", "total", chunk_rows=chunk_rows)
    before = spark.createDataFrame(rows[:90], schema).groupBy("k").agg(F.sum("v").alias("total"))
    # A customer that does not come again adds no row.
    before = before.unionByName(spark.createDataFrame([("gone", 5)], "k string, total long"))
    rest = sequences.running_sum(spark.createDataFrame(rows[90:], schema), "k", "v", "total",
                                 chunk_rows=chunk_rows, before=before)
    assert rest.columns == whole.columns
    assert sorted(map(tuple, rest.collect()), key=lambda r: r[4]) == sorted(
        map(tuple, whole.where("record_offset >= 90").collect()), key=lambda r: r[4])


def test_carry_forward_invalid_times(spark):
    rows = [(0, 1, -1), (0, 2, 100), (0, 3, -1), (0, 4, 200), (1, 1, -5), (1, 2, 7)]
    df = spark.createDataFrame(rows, "p int, o long, t long")
    out = sequences.carry_forward(df, "p", "o", "t", F.col("t") >= 0, "fixed", chunk_size=2)
    got = sorted((r["p"], r["o"], r["fixed"]) for r in out.collect())
    assert got == [(0, 1, None), (0, 2, 100), (0, 3, 100), (0, 4, 200), (1, 1, None), (1, 2, 7)]


def test_correlated_purchase_merge(spark):
    df = spark.createDataFrame([("c", None, 2.0, 3, ts(0), "e", "tv", 1.5, 2, ts(60))],
                               "c_customerId string, c_itemPurchased string, c_price double, c_quantity int, "
                               "c_event_time timestamp, e_customerId string, e_itemPurchased string, "
                               "e_price double, e_quantity int, e_event_time timestamp")
    r = df.select(*joins.correlated_purchase()).first()
    assert r["customerId"] == "c" and r["itemsPurchased"] == ["tv"] and r["totalAmount"] == 9.0
    assert r["firstPurchaseTime"] == ts(0) and r["secondPurchaseTime"] == ts(60)


@pytest.mark.parametrize("chunk_seconds", [7, 30, 86_400])
def test_chunked_sessions_equal_one_pass(spark, chunk_seconds):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        key = "hot" if i % 3 else rnd.choice(["a", "b", None])
        rows.append((key, ts(rnd.randint(0, 400))))
    rows += [("edge", ts(0)), ("edge", ts(20)), ("edge", ts(40)), ("edge", ts(61))]
    df = spark.createDataFrame(rows, "key string, event_time timestamp")
    got = [tuple(r) for r in windows.session_counts(df, ["key"], gap_seconds=20,
                                                    chunk_seconds=chunk_seconds).collect()]
    # One pass per key, in Python.
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    want = []
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 20:
                want.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((k, start, prev, n))
    assert sorted(got, key=repr) == sorted(want, key=repr)
