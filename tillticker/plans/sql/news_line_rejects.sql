-- News lines set aside: no key separator, or no text at all.
SELECT record_offset, value
FROM text_records WHERE topic = 'news_lines' AND (value IS NULL OR instr(value, ':') = 0)
