-- Latest tick per symbol key after the whole ticker log; a null tick deletes.
WITH ranked AS (
  SELECT record_key, tick, record_offset,
         row_number() OVER (PARTITION BY record_key
                            ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) AS rn
  FROM ticker_updates
  WHERE record_key IS NOT NULL)
SELECT record_key, tick.price AS price, tick.symbol AS symbol, record_offset
FROM ranked WHERE rn = 1 AND tick IS NOT NULL
