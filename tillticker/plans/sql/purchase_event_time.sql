-- Purchase times at milliseconds and arrival lateness.
SELECT record_offset,
       make_timestamp(CAST(floor(epoch_us(purchaseDate) / 1000) AS BIGINT) * 1000) AS event_time,
       CAST(floor(epoch_us(record_ts) / 1000) AS BIGINT) - CAST(floor(epoch_us(purchaseDate) / 1000) AS BIGINT) AS lateness_ms
FROM purchase_log
