-- Trade time, else record time.
SELECT record_offset, timezone('UTC', coalesce(transactionTimestamp, record_ts)) AS event_time,
       transactionTimestamp IS NULL AS from_record
FROM trade_log
