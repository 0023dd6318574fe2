-- Keys whose latest differential reaches 0.02 percent, after the whole log.
SELECT * FROM (
WITH s AS (
  SELECT record_key, sharePrice, shares,
         row_number() OVER w AS j,
         count(*) OVER (PARTITION BY record_key) AS n,
         avg(sharePrice) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
         avg(CAST(shares AS DOUBLE)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av,
         avg(sharePrice) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mp,
         avg(CAST(shares AS DOUBLE)) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mv
  FROM trade_log WHERE record_key IS NOT NULL
  WINDOW w AS (PARTITION BY record_key ORDER BY record_ts, record_partition, record_offset))
SELECT record_key, n AS trades, sharePrice AS currentPrice, shares AS currentShareVolume,
       CASE WHEN j >= 20 THEN ap END AS currentAveragePrice,
       CASE WHEN j >= 20 THEN av END AS currentAverageVolume,
       CASE WHEN j <= 20 THEN 0.0 WHEN mp = 0 THEN NULL ELSE (sharePrice / mp - 1) * 100 END AS priceDifferential,
       CASE WHEN j <= 20 THEN 0.0 WHEN mv = 0 THEN NULL ELSE (shares / mv - 1) * 100 END AS shareDifferential
FROM s WHERE j = n
) WHERE priceDifferential >= 0.02 OR shareDifferential >= 0.02
