-- Windowed trade counts keyed by industry.
WITH t AS (
  SELECT customerId, symbol AS stockTicker, industry,
         epoch_us(coalesce(transactionTimestamp, record_ts)) AS us
  FROM trade_log),
w AS (
  SELECT customerId, stockTicker, industry, us - ((us % 20000000000) + 20000000000) % 20000000000 AS start_us
  FROM t)
SELECT industry AS record_key, customerId, stockTicker, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 20000000000) AS window_end, count(*) AS summaryCount
FROM w GROUP BY customerId, stockTicker, industry, start_us
