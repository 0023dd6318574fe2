-- Log lines of the family-names topic.
SELECT record_offset,
       '--[print-fam] Key: [' || coalesce(record_key, 'null') || '], Value: [' || coalesce(value, 'null') || ']' AS line
FROM text_records WHERE topic = 'family_names'
