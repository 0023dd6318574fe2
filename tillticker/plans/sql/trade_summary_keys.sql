-- Each trade's summary key.
SELECT record_offset, customerId, symbol AS stockTicker, industry,
       CAST(NULL AS VARCHAR) AS customerName, CAST(NULL AS VARCHAR) AS companyName
FROM trade_log
