-- Per key and 15 s commit interval, the key's last state in it; deletes flagged.
WITH t AS (
  SELECT record_key, tick, record_ts, record_partition, record_offset,
         epoch_us(record_ts) - ((epoch_us(record_ts) % 15000000) + 15000000) % 15000000 AS start_us
  FROM ticker_updates WHERE record_key IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY record_key, start_us
                               ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) AS rn
  FROM t)
SELECT record_key, make_timestamp(start_us) AS interval_start, tick.price AS price, tick.symbol AS symbol,
       tick IS NULL AS deleted
FROM r WHERE rn = 1
