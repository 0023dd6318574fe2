-- Each customer's purchase count and reward balance.
SELECT customerId, count(*) AS purchases, sum(CAST(trunc(price * quantity) AS BIGINT)) AS totalRewardPoints
FROM purchase_log GROUP BY customerId
