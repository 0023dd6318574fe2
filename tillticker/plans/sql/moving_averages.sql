-- Means of price and volume over each key's last twenty trades.
WITH s AS (
  SELECT record_offset, record_key,
         row_number() OVER w AS j,
         avg(sharePrice) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
         avg(CAST(shares AS DOUBLE)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av
  FROM trade_log WHERE record_key IS NOT NULL
  WINDOW w AS (PARTITION BY record_key ORDER BY record_ts, record_partition, record_offset))
SELECT record_offset, record_key, j AS trade_number,
       CASE WHEN j >= 20 THEN ap END AS currentAveragePrice,
       CASE WHEN j >= 20 THEN av END AS currentAverageVolume
FROM s
