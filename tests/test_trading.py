"""Lots, redeliveries and store sales on small built rows."""

import datetime as dt

from tillticker.plans import sales, trading
from tillticker.schemas import LOG_SCHEMAS

DAY = dt.datetime(2026, 3, 2)


def land_trades(spark, folder, trades):
    """Trades (account, shares, price, bought) a minute apart."""
    rows = [(i, 0, DAY, "S", "S", None, None, account, shares, price, DAY + dt.timedelta(minutes=i), bought)
            for i, (account, shares, price, bought) in enumerate(trades)]
    spark.createDataFrame(rows, LOG_SCHEMAS["trade_log"]).write.parquet(f"{folder}/trade_log.parquet")


def test_sales_take_the_oldest_lots_first(spark, scratch):
    land_trades(spark, scratch, [
        ("a", 10, 1.0, True), ("a", 5, 2.0, True), ("a", 12, 4.0, False), ("a", 9, 5.0, False),
        ("short", 3, 8.0, False), ("short", 3, 6.0, True), ("none", 0, 1.0, True), (None, 4, 1.0, True)])
    expected = {(2, 0, 10, 30.0), (2, 1, 2, 4.0), (3, 1, 3, 9.0), (4, 5, 3, 6.0)}
    for chunk_rows in (1, 2, 4096):
        lots = trading.realized_gains(spark, scratch, chunk_rows)
        assert {tuple(r) for r in lots.select("sell_offset", "buy_offset", "shares", "gain").collect()} == expected


def test_redeliveries_point_to_the_first_arrival(spark):
    rows = [(7, 0, DAY, "k", None), (3, 1, DAY, "k", None), (9, 0, DAY + dt.timedelta(days=20), "k", None),
            (4, 0, DAY, "k", "text"), (5, 0, DAY, None, None), (6, 0, DAY, None, None), (8, 0, DAY, "K", None)]
    found = sales.redeliveries(spark.createDataFrame(rows, LOG_SCHEMAS["news_items"]))
    assert sorted(map(tuple, found.collect())) == [(3, 7), (6, 5), (9, 7)]


def test_customers_are_counted_anew_at_each_level(spark, scratch):
    purchase = lambda i, who, department, store: (
        i, 0, DAY, None, None, who, None, "item", department, None, 2, 1.5, DAY, None, store)
    spark.createDataFrame([purchase(0, "a", "Coffee", "s"), purchase(1, "a", "books", "s"), purchase(2, None, None, "s"),
                           purchase(3, "b", "coffee", None)],
                          LOG_SCHEMAS["purchase_log"]).write.parquet(f"{scratch}/purchase_log.parquet")
    rows = {(r.level, r.storeId, r.department): (r.purchases, r.customers, r.revenue)
            for r in sales.daily_store_sales(spark, scratch).collect()}
    assert rows == {
        ("department", "s", "coffee"): (1, 1, 3.0), ("department", "s", "books"): (1, 1, 3.0),
        ("department", "s", None): (1, 0, 3.0), ("department", None, "coffee"): (1, 1, 3.0),
        ("store", "s", None): (3, 1, 9.0), ("store", None, None): (1, 1, 3.0), ("day", None, None): (4, 2, 12.0)}
