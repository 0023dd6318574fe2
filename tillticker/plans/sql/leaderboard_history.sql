-- Every published leaderboard: per industry and 15 s interval with trades, the top five over all trades so far.
WITH ordered AS (
  SELECT symbol, industry,
         row_number() OVER (PARTITION BY symbol ORDER BY record_ts, record_partition, record_offset) AS rn
  FROM trade_log WHERE symbol IS NOT NULL),
first_industry AS (SELECT symbol, industry FROM ordered WHERE rn = 1 AND industry IS NOT NULL),
d AS (
  SELECT t.symbol, f.industry, (epoch_us(t.record_ts) - ((epoch_us(t.record_ts) % 15000000) + 15000000) % 15000000) AS k,
         sum(CAST(t.shares AS BIGINT)) AS delta
  FROM trade_log t JOIN first_industry f ON t.symbol = f.symbol
  GROUP BY 1, 2, 3),
cum AS (
  SELECT symbol, industry, k, sum(delta) OVER (PARTITION BY symbol ORDER BY k) AS total,
         lead(k) OVER (PARTITION BY symbol ORDER BY k) AS next_k
  FROM d),
q AS (SELECT DISTINCT industry, k FROM d),
alive AS (
  SELECT q.industry, q.k, c.symbol, c.total,
         row_number() OVER (PARTITION BY q.industry, q.k ORDER BY c.total DESC, c.symbol) AS rank
  FROM q JOIN cum c ON c.industry = q.industry AND c.k <= q.k AND (c.next_k IS NULL OR c.next_k > q.k))
SELECT industry, make_timestamp(k) AS interval_start,
       string_agg(CAST(rank - 1 AS VARCHAR) || ') ' || symbol || ': ' || format('{:,}', total), ' ' ORDER BY rank)
         AS leaderboard
FROM alive WHERE rank <= 5 GROUP BY industry, k
