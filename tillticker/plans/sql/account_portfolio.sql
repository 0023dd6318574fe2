-- Holdings of each account at the latest ticker price.
WITH h AS (
  SELECT customerId, symbol, CAST(sum(CASE WHEN purchase THEN shares ELSE -shares END) AS BIGINT) AS netShares,
         sum(CASE WHEN purchase THEN shares ELSE -shares END * sharePrice) AS netCost
  FROM trade_log WHERE customerId IS NOT NULL AND symbol IS NOT NULL GROUP BY customerId, symbol),
p AS (
  SELECT record_key, tick.price AS price FROM ticker_updates WHERE record_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_key
                             ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) = 1)
SELECT customerId, symbol, netShares, netCost, price, netShares * price AS marketValue,
       netShares * price - netCost AS gain
FROM h LEFT JOIN p ON record_key = symbol
