-- Record time as event time (the text log has no invalid times).
SELECT record_offset, timezone('UTC', record_ts) AS event_time FROM text_records
