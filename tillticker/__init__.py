"""tillticker: Spark jobs over retail till and stock-market event logs.

The library turns landed message logs (purchases, trades, ticker prices,
industry news, beer sales, plain-text topics and raw JSON) into the
tables and feeds a retail or trading desk works from: masked purchase
streams, reward balances, correlated purchases, share-volume
leaderboards, windowed trade counts with news, moving-average alerts and
currency routing.  Every job is a plain function over DataFrames, so it
runs as a batch replay of a log or as a Structured Streaming query.
"""

__version__ = "0.1.0"
