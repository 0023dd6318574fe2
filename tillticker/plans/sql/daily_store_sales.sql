-- Sales per UTC day, store and department, with subtotals per store and day.
WITH p AS (
  SELECT CAST(make_timestamp(epoch_us(purchaseDate)) AS DATE) AS day, storeId, lower(department) AS department,
         customerId, price * quantity AS amount
  FROM purchase_log)
SELECT CASE WHEN grouping(storeId) = 1 THEN 'day' WHEN grouping(department) = 1 THEN 'store' ELSE 'department' END AS level,
       day, storeId, department, count(*) AS purchases, count(DISTINCT customerId) AS customers, sum(amount) AS revenue
FROM p GROUP BY GROUPING SETS ((day, storeId, department), (day, storeId), (day))
