-- Purchases and trades whose payload had already arrived under another offset.
WITH p AS (
  SELECT record_offset, first_value(record_offset) OVER (
           PARTITION BY firstName, lastName, customerId, creditCardNumber, itemPurchased, department, employeeId,
                        quantity, price, purchaseDate, zipCode, storeId
           ORDER BY record_ts, record_partition, record_offset) AS original_offset
  FROM purchase_log),
t AS (
  SELECT record_offset, first_value(record_offset) OVER (
           PARTITION BY record_key, symbol, sector, industry, customerId, shares, sharePrice, transactionTimestamp, purchase
           ORDER BY record_ts, record_partition, record_offset) AS original_offset
  FROM trade_log)
SELECT 'purchase_log' AS log, * FROM p WHERE record_offset <> original_offset
UNION ALL SELECT 'trade_log', * FROM t WHERE record_offset <> original_offset
