"""Command-line entry points: each feed runs as its own application.

    python -m tillticker.apps FEED --source DIR --out DIR [--print N]
    python -m tillticker.apps FEED --stream --landing DIR --out DIR --checkpoint DIR [--trigger SECONDS]

Batch mode replays the landed logs under ``--source`` and writes the
feed's outputs below ``--out``, with the line printed for each record below
``lines``; ``--print N`` also shows the first N of them.  Stream mode runs the feed's streaming job
over files landing in ``--landing`` until stopped (or, with
``--available-now``, until the landed files are processed), keeping its
position and state in ``--checkpoint`` so a restart resumes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillticker.functions.lines import printed
from tillticker.plans import beer, ingest, market, retail, topics
from tillticker.session import build_session
from tillticker.sources.json_codec import to_json_object
from tillticker.schemas import PURCHASE_COLUMNS
from tillticker.sources.logs import read_log, stream_log
from tillticker.streaming import changes, jobs


TICK = ["price", "symbol"]
SALE = ["currency", "totalSale", "numberCases", "beerType"]


def _write(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written rows, so that no job runs twice."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def _json_lines(df: DataFrame) -> DataFrame:
    return df.select(to_json_object(PURCHASE_COLUMNS).alias("value"))


def run_batch(spark: SparkSession, feed: str, source: str, out: str, show: int = 0) -> None:
    """Run one feed over the landed logs and write its outputs, and below ``lines`` the
    line that it prints for each record.  ``show`` also shows the first lines."""
    lines: dict[str, DataFrame] = {}
    if feed == "ticker_table_feed":
        _write(market.ticker_table_feed(spark, source), f"{out}/stocks_table")
        updates = _write(market.ticker_changelog(spark, source), f"{out}/stocks_table_changes")
        lines["StocksStream"] = market.ticks(spark, source).select(printed("StocksStream", "record_key", TICK))
        lines["StocksTable"] = updates.select(printed("StocksTable", "record_key", TICK))
    elif feed == "industry_leaderboard_feed":
        board = _write(market.industry_leaderboard_feed(spark, source), f"{out}/stock_volume_by_company")
        lines["sales-update"] = board.select(printed("sales-update", "industry", ["leaderboard"]))
    elif feed == "trade_news_feed":
        news = _write(market.trade_news_feed(spark, source), f"{out}/trade_news")
        lines["with-news"] = news.select(printed("with-news", "industry", ["report"]))
    elif feed == "stock_alert_feed":
        alerts = _write(market.stock_alert_feed(spark, source), f"{out}/stock_performance", fmt="json")
        lines["StockPerformance"] = alerts.select(
            printed("StockPerformance", "record_key", alerts.columns[1:], tap=True))
    elif feed == "currency_routing_feed":
        routed = _write(beer.currency_routing_feed(spark, source), f"{out}/beer", partition_by=["route"])
        for route, label in beer.ROUTE_LABELS.items():
            lines[label] = routed.where(F.col("route") == route).select(printed(label, None, SALE, tap=True))
    elif feed in ("family_names_feed", "uppercase_feed"):
        name = {"family_names_feed": "names", "uppercase_feed": "uppercase"}[feed]
        records = topics.text_feeds(read_log(spark, source, "text_records")).where(F.col("feed") == name)
        lines[name] = _write(records.drop("feed"), f"{out}/{name}").select("line")
    elif feed in ("masked_purchase_feed", "rewards_feed"):
        masked = retail.masked(retail.purchases(spark, source))
        _write(_json_lines(masked), f"{out}/purchases", fmt="text")
        lines["purchases"] = masked.select(printed("purchases", None, PURCHASE_COLUMNS))
        if feed == "rewards_feed":
            retail.write_colocated(masked, f"{out}/customer_trx", 8)
            rewards = _write(retail.rewards_feed(spark, source), f"{out}/rewards")
            lines["rewards"] = rewards.select(printed("rewards", "customerId", rewards.columns[1:]))
    elif feed == "retail_fan_out":
        rows = _write(retail.fan_out_rows(retail.purchases(spark, source)), f"{out}/retail", partition_by=["output"])
        lines["retail"] = rows.select(retail.fan_out_line())
    elif feed == "purchase_correlation_feed":
        pairs = _write(retail.purchase_correlation_feed(spark, source), f"{out}/correlated_purchases")
        lines["joined"] = pairs.select(printed("joined", "customerId", pairs.columns[2:]))
    elif feed in ("purchase_ingest", "trade_ingest"):
        dec = ingest.decoded(spark, source)
        _write(ingest.accepted_purchases(dec), f"{out}/purchases")
        _write(ingest.accepted_trades(dec), f"{out}/trades")
        _write(ingest.rejects(dec), f"{out}/quarantine")
    else:
        raise SystemExit(f"unknown feed {feed!r}")
    for label, printed_lines in lines.items():
        written = _write(printed_lines, f"{out}/lines/{label}")
        if show:
            written.show(show, truncate=False)


STREAMED_LOGS = {
    "ticker_table_feed": "ticker_updates", "industry_leaderboard_feed": "trade_log", "stock_alert_feed": "trade_log",
    "currency_routing_feed": "beer_orders", "family_names_feed": "text_records", "uppercase_feed": "text_records",
    "masked_purchase_feed": "purchase_log", "rewards_feed": "purchase_log", "purchase_correlation_feed": "purchase_log",
    "retail_fan_out": "purchase_log", "purchase_ingest": "inbound_messages", "trade_ingest": "inbound_messages"}


def start_stream(spark: SparkSession, feed: str, landing: str, out: str, checkpoint: str,
                 trigger: dict) -> list[StreamingQuery]:
    """Start the streaming queries of one feed.

    ``landing`` is the folder of the feed's log.  The trade news read two
    logs, from its folders ``trade_log`` and ``news_items``.  Each record's printed
    line is the column ``line`` of its output.
    """
    if feed == "trade_news_feed":
        logs = (stream_log(spark, f"{landing}/{name}", name) for name in ("trade_log", "news_items"))
        return [changes.news_at_change_stream(*logs, out, checkpoint, trigger=trigger)]
    if feed not in STREAMED_LOGS:
        raise SystemExit(f"{feed} has no streaming form")
    s = stream_log(spark, landing, STREAMED_LOGS[feed])
    if feed == "ticker_table_feed":
        arrived = s.select("record_key", "tick.*")
        return [jobs.latest_ticker_stream(s, f"{out}/table", f"{checkpoint}/table", trigger),
                changes.ticker_changes_stream(s, f"{out}/changes", f"{checkpoint}/changes", trigger=trigger),
                jobs.lines_stream(arrived, printed("StocksStream", "record_key", TICK), f"{out}/lines",
                                  f"{checkpoint}/lines", trigger)]
    if feed == "industry_leaderboard_feed":
        return [jobs.top_symbols_stream(s, f"{out}/totals", f"{out}/ranking", checkpoint, trigger=trigger,
                                        leaderboard_root=f"{out}/leaderboard", updates_root=f"{out}/updates")]
    if feed == "stock_alert_feed":
        # Ticks need a running clock; what has landed is judged once, after all of it.
        if "availableNow" in trigger:
            return [jobs.performance_snapshot_stream(s, f"{out}/snapshot", f"{checkpoint}/snapshot", trigger,
                                                     alerts_root=f"{out}/alerts")]
        return [jobs.alert_ticks_stream(s, f"{out}/ticks", f"{checkpoint}/ticks")]
    if feed == "currency_routing_feed":
        return [jobs.currency_routing_stream(s, out, checkpoint, trigger)]
    if feed in ("family_names_feed", "uppercase_feed"):
        topic = {"family_names_feed": "family_names", "uppercase_feed": "shouts"}[feed]
        return [jobs.text_feeds_stream(s.where(F.col("topic") == topic), out, checkpoint, trigger)]
    if feed == "masked_purchase_feed":
        return [jobs.masked_purchases_stream(s, out, checkpoint, trigger=trigger)]
    if feed == "rewards_feed":
        return [jobs.running_rewards_stream(s, f"{out}/rewards", f"{checkpoint}/rewards", trigger),
                jobs.masked_purchases_stream(s, out, f"{checkpoint}/purchases", trigger=trigger)]
    if feed == "purchase_correlation_feed":
        return [jobs.purchase_pairs_stream(s, out, checkpoint, trigger=trigger)]
    if feed == "retail_fan_out":
        return [jobs.retail_fan_out_stream(s, out, checkpoint, trigger)]
    return [jobs.message_ingest_stream(s, out, checkpoint, trigger)]


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one feed in batch or stream mode."""
    p = argparse.ArgumentParser(prog="python -m tillticker.apps", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("feed")
    p.add_argument("--source", help="folder of landed logs (batch mode)")
    p.add_argument("--out", required=True)
    p.add_argument("--print", dest="show", type=int, default=0)
    p.add_argument("--stream", action="store_true")
    p.add_argument("--landing")
    p.add_argument("--checkpoint")
    p.add_argument("--trigger", type=int, default=15, help="seconds between micro-batches")
    p.add_argument("--available-now", action="store_true")
    args = p.parse_args(argv)
    spark = build_session(f"tillticker-{args.feed}")
    if not args.stream:
        run_batch(spark, args.feed, args.source, args.out, args.show)
        return 0
    trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger} seconds"}
    queries = start_stream(spark, args.feed, args.landing, args.out, args.checkpoint, trigger)
    if not args.available_now:
        spark.streams.awaitAnyTermination()  # none ends by itself, so one that does has failed
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
