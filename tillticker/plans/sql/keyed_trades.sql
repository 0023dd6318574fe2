-- Trades that carry a record key.
SELECT record_offset, record_key, symbol FROM trade_log WHERE record_key IS NOT NULL
