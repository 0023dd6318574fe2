-- Each trade as symbol, shares and industry.
SELECT record_offset, symbol, shares, industry FROM trade_log
