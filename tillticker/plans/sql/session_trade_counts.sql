-- Trades per (customer, ticker, industry) and session of events at most 20,000 s apart.
WITH t AS (
  SELECT customerId, symbol AS stockTicker, industry,
         coalesce(transactionTimestamp, record_ts) AS et
  FROM trade_log),
g AS (
  SELECT *, CASE WHEN lag(et) OVER w IS NULL OR epoch_us(et) - epoch_us(lag(et) OVER w) > 20000000000
                 THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY customerId, stockTicker, industry ORDER BY et)),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY customerId, stockTicker, industry ORDER BY et
                              ROWS UNBOUNDED PRECEDING) AS sid
  FROM g)
SELECT customerId, stockTicker, industry, timezone('UTC', min(et)) AS session_start,
       timezone('UTC', max(et)) AS session_end, count(*) AS summaryCount
FROM s GROUP BY customerId, stockTicker, industry, sid
