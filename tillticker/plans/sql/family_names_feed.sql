-- Family names with their length in code points.
SELECT record_offset, value || ' (' || CAST(length(value) AS VARCHAR) || ')' AS value
FROM text_records WHERE topic = 'family_names'
