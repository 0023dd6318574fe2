-- Per industry, its five most traded symbols as '0) S: 1,234 1) T: 5'.
WITH totals AS (
WITH ordered AS (
  SELECT symbol, shares, industry,
         row_number() OVER (PARTITION BY symbol ORDER BY record_ts, record_partition, record_offset) AS rn
  FROM trade_log WHERE symbol IS NOT NULL)
SELECT symbol, sum(CAST(shares AS BIGINT)) AS shares, max(CASE WHEN rn = 1 THEN industry END) AS industry
FROM ordered GROUP BY symbol),
ranked AS (
  SELECT industry, symbol, shares,
         row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS rank
  FROM totals WHERE industry IS NOT NULL)
SELECT industry,
       string_agg(CAST(rank - 1 AS VARCHAR) || ') ' || symbol || ': ' || format('{:,}', shares), ' '
                  ORDER BY rank) AS leaderboard
FROM ranked WHERE rank <= 5 GROUP BY industry
