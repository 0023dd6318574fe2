-- Each symbol's first trade with the shares of all its trades summed.
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY record_ts, record_partition, record_offset) AS rn,
         sum(CAST(shares AS BIGINT)) OVER (PARTITION BY symbol) AS total
  FROM trade_log WHERE symbol IS NOT NULL)
SELECT symbol, sector, industry, customerId, total AS shares, sharePrice,
       timezone('UTC', transactionTimestamp) AS transactionTimestamp, purchase
FROM ordered WHERE rn = 1
