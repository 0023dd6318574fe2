-- Coffee and electronics purchases of one customer at most 20 minutes apart.
WITH p AS (
  SELECT record_offset, customerId, lower(department) AS d,
         CAST(floor(epoch_us(purchaseDate) / 1000) AS BIGINT) AS ms
  FROM purchase_log
  WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL AND lower(department) IN ('coffee', 'electronics'))
SELECT c.record_offset AS coffee_offset, e.record_offset AS electronics_offset, c.customerId,
       e.ms - c.ms AS gap_ms
FROM p c JOIN p e ON c.customerId = e.customerId AND c.d = 'coffee' AND e.d = 'electronics'
 AND abs(e.ms - c.ms) <= 1200000
