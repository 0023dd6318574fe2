-- Windowed trade counts with the industry's latest headline.
WITH t AS (
  SELECT customerId, symbol AS stockTicker, industry,
         epoch_us(coalesce(transactionTimestamp, record_ts)) AS us
  FROM trade_log WHERE industry IS NOT NULL),
w AS (
  SELECT customerId, stockTicker, industry, us - ((us % 20000000000) + 20000000000) % 20000000000 AS start_us
  FROM t),
c AS (
  SELECT customerId, stockTicker, industry, start_us, count(*) AS summaryCount
  FROM w GROUP BY customerId, stockTicker, industry, start_us),
ranked AS (
  SELECT record_key, headline,
         row_number() OVER (PARTITION BY record_key
                            ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) AS rn
  FROM news_items WHERE record_key IS NOT NULL),
n AS (SELECT record_key AS industry, headline FROM ranked WHERE rn = 1 AND headline IS NOT NULL)
SELECT c.customerId, c.stockTicker, c.industry, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 20000000000) AS window_end, summaryCount, n.headline AS news,
       CAST(summaryCount AS VARCHAR) || ' shares purchased ' || coalesce(c.stockTicker, 'null')
         || ' related news [' || coalesce(n.headline, 'null') || ']' AS report
FROM c LEFT JOIN n ON c.industry = n.industry
