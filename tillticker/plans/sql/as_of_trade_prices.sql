-- Each trade with the ticker price of its symbol at the time.
WITH t AS (
  SELECT record_offset, symbol, coalesce(transactionTimestamp, record_ts) AS event_time, sharePrice FROM trade_log),
m AS (
  SELECT t.*, u.tick.price AS tickerPrice,
         row_number() OVER (PARTITION BY t.record_offset
                            ORDER BY u.record_ts DESC NULLS LAST, u.record_partition DESC, u.record_offset DESC) AS rn
  FROM t LEFT JOIN ticker_updates u ON u.record_key = t.symbol AND u.record_ts <= t.event_time)
SELECT record_offset, symbol, event_time, sharePrice, tickerPrice,
       (sharePrice / nullif(tickerPrice, 0) - 1) * 100 AS deviation
FROM m WHERE rn = 1
