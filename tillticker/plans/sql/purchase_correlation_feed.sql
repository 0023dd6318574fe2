-- Coffee / electronics pairs merged into correlated purchases.
WITH p AS (
  SELECT record_offset, customerId, lower(department) AS d, itemPurchased, price * quantity AS amt,
         CAST(floor(epoch_us(purchaseDate) / 1000) AS BIGINT) AS ms
  FROM purchase_log
  WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL AND lower(department) IN ('coffee', 'electronics'))
SELECT c.record_offset AS coffee_offset, e.record_offset AS electronics_offset, c.customerId,
       list_filter([c.itemPurchased, e.itemPurchased], lambda x: x IS NOT NULL) AS itemsPurchased,
       c.amt + e.amt AS totalAmount,
       make_timestamp(c.ms * 1000) AS firstPurchaseTime, make_timestamp(e.ms * 1000) AS secondPurchaseTime
FROM p c JOIN p e ON c.customerId = e.customerId AND c.d = 'coffee' AND e.d = 'electronics'
 AND abs(e.ms - c.ms) <= 1200000
