-- Windowed trade counts with the headline current at the record time of each count's latest trade.
WITH t AS (
  SELECT customerId, symbol AS stockTicker, industry, record_ts, record_partition, record_offset,
         epoch_us(coalesce(transactionTimestamp, record_ts)) AS us
  FROM trade_log WHERE industry IS NOT NULL),
w AS (
  SELECT *, us - ((us % 20000000000) + 20000000000) % 20000000000 AS start_us FROM t),
c AS (
  SELECT customerId, stockTicker, industry, start_us, count(*) AS summaryCount, max(record_ts) AS u
  FROM w GROUP BY customerId, stockTicker, industry, start_us),
m AS (
  SELECT c.customerId, c.stockTicker, c.industry, c.start_us, c.summaryCount, n.headline,
         row_number() OVER (PARTITION BY c.customerId, c.stockTicker, c.industry, c.start_us
                            ORDER BY n.record_ts DESC, n.record_partition DESC, n.record_offset DESC) AS rn,
         n.record_offset AS news_offset
  FROM c LEFT JOIN news_items n ON n.record_key = c.industry AND n.record_ts <= c.u)
SELECT customerId, stockTicker, industry, make_timestamp(start_us) AS window_start, summaryCount,
       headline AS news,
       CAST(summaryCount AS VARCHAR) || ' shares purchased ' || coalesce(stockTicker, 'null')
         || ' related news [' || coalesce(headline, 'null') || ']' AS report
FROM m WHERE rn = 1
