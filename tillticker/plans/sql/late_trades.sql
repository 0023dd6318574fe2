-- Trades more than 24 hours behind the latest trade time that had arrived before them.
WITH t AS (
  SELECT record_offset, coalesce(transactionTimestamp, record_ts) AS event_time,
         max(coalesce(transactionTimestamp, record_ts)) OVER (
           ORDER BY record_ts, record_partition, record_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM trade_log)
SELECT record_offset, event_time, latest_before,
       make_timestamp(epoch_us(event_time) - ((epoch_us(event_time) % 20000000000) + 20000000000) % 20000000000)
         AS window_start
FROM t WHERE epoch_us(latest_before) - epoch_us(event_time) > 86400000000
