-- Console lines of the shouts topic.
SELECT record_offset, '[Yelling app]: ' || coalesce(record_key, 'null') || ', ' || coalesce(value, 'null') AS line
FROM text_records WHERE topic = 'shouts'
