-- With no saved marks and the earliest policy, every trade record.
SELECT record_offset, record_partition FROM trade_log
