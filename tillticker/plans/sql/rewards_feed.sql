-- Running reward points per customer in arrival order.
SELECT record_offset, customerId, price * quantity AS purchaseTotal,
       CAST(trunc(price * quantity) AS BIGINT) AS rewardsPoints,
       sum(CAST(trunc(price * quantity) AS BIGINT)) OVER (
         PARTITION BY customerId ORDER BY record_ts, record_partition, record_offset
         ROWS UNBOUNDED PRECEDING) AS totalRewardPoints,
       0 AS daysFromLastPurchase
FROM purchase_log
