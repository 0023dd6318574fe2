-- Price bars of 15 minutes per symbol.
WITH t AS (
  SELECT *, coalesce(transactionTimestamp, record_ts) AS e FROM trade_log WHERE symbol IS NOT NULL),
r AS (
  SELECT *, epoch_us(e) - ((epoch_us(e) % 900000000) + 900000000) % 900000000 AS bar FROM t),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar ORDER BY e, record_ts, record_partition, record_offset) AS up,
         row_number() OVER (PARTITION BY symbol, bar
                            ORDER BY e DESC, record_ts DESC, record_partition DESC, record_offset DESC) AS down
  FROM r)
SELECT symbol, make_timestamp(bar) AS bar_start, max(sharePrice) FILTER (up = 1) AS open, max(sharePrice) AS high,
       min(sharePrice) AS low, max(sharePrice) FILTER (down = 1) AS close, CAST(sum(shares) AS BIGINT) AS volume,
       count(*) AS trades, sum(sharePrice * shares) / nullif(sum(shares), 0) AS averagePrice
FROM n GROUP BY symbol, bar
