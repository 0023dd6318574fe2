-- Beer sales routed by currency, invalid record times repaired from the partition's previous valid one.
SELECT record_offset,
       CASE WHEN currency = 'DOLLAR' THEN 'international' ELSE 'domestic' END AS route,
       timezone('UTC', last_value(CASE WHEN epoch_us(record_ts) >= 0 THEN record_ts END IGNORE NULLS)
         OVER (PARTITION BY record_partition ORDER BY record_offset ROWS UNBOUNDED PRECEDING)) AS event_time,
       CASE WHEN currency = 'DOLLAR' THEN 'EURO' ELSE currency END AS currency,
       CASE WHEN currency = 'DOLLAR' THEN 10.0 ELSE totalSale END AS totalSale,
       numberCases, beerType
FROM beer_orders
