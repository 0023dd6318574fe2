-- Keyed news lines split at the first colon.
SELECT record_offset, substr(value, 1, instr(value, ':') - 1) AS news_key,
       substr(value, instr(value, ':') + 1) AS news_text
FROM text_records WHERE topic = 'news_lines' AND instr(value, ':') > 0
