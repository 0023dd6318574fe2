-- Symbol totals regrouped by each symbol's first industry.
WITH totals AS (
WITH ordered AS (
  SELECT symbol, shares, industry,
         row_number() OVER (PARTITION BY symbol ORDER BY record_ts, record_partition, record_offset) AS rn
  FROM trade_log WHERE symbol IS NOT NULL)
SELECT symbol, sum(CAST(shares AS BIGINT)) AS shares, max(CASE WHEN rn = 1 THEN industry END) AS industry
FROM ordered GROUP BY symbol)
SELECT industry, count(*) AS symbols, sum(shares) AS shares
FROM totals WHERE industry IS NOT NULL GROUP BY industry
