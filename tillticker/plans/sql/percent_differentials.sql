-- Percent change of price and volume against the previous twenty trades' mean.
WITH s AS (
  SELECT record_offset, record_key, sharePrice, shares,
         row_number() OVER w AS j,
         avg(sharePrice) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mp,
         avg(CAST(shares AS DOUBLE)) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mv
  FROM trade_log WHERE record_key IS NOT NULL
  WINDOW w AS (PARTITION BY record_key ORDER BY record_ts, record_partition, record_offset))
SELECT record_offset, record_key,
       CASE WHEN j <= 20 THEN 0.0 WHEN mp = 0 THEN NULL ELSE (sharePrice / mp - 1) * 100 END AS priceDifferential,
       CASE WHEN j <= 20 THEN 0.0 WHEN mv = 0 THEN NULL ELSE (shares / mv - 1) * 100 END AS shareDifferential
FROM s
