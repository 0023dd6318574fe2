-- Each purchase's total and whole points (truncated toward zero).
SELECT record_offset, customerId, price * quantity AS purchaseTotal,
       CAST(trunc(price * quantity) AS BIGINT) AS rewardsPoints,
       CAST(trunc(price * quantity) AS BIGINT) AS totalRewardPoints, 0 AS daysFromLastPurchase
FROM purchase_log
