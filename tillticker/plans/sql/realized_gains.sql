-- Sales matched with purchases of the same account and stock, first in first out.
WITH t AS (
  SELECT *, sum(shares) OVER (PARTITION BY customerId, symbol, purchase
                              ORDER BY coalesce(transactionTimestamp, record_ts), record_ts, record_partition, record_offset
                              ROWS UNBOUNDED PRECEDING) AS hi
  FROM trade_log WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND shares > 0),
m AS (
  SELECT s.record_offset AS sell_offset, b.record_offset AS buy_offset, s.customerId, s.symbol,
         CAST(least(s.hi, b.hi) - greatest(s.hi - s.shares, b.hi - b.shares) AS BIGINT) AS shares,
         s.sharePrice - b.sharePrice AS each
  FROM t s JOIN t b ON s.customerId = b.customerId AND s.symbol = b.symbol
   AND s.hi - s.shares < b.hi AND b.hi - b.shares < s.hi
  WHERE NOT s.purchase AND b.purchase)
SELECT sell_offset, buy_offset, customerId, symbol, shares, shares * each AS gain FROM m
