-- Latest headline per industry key; a null headline deletes.
WITH ranked AS (
  SELECT record_key, headline, record_offset,
         row_number() OVER (PARTITION BY record_key
                            ORDER BY record_ts DESC, record_partition DESC, record_offset DESC) AS rn
  FROM news_items
  WHERE record_key IS NOT NULL)
SELECT record_key, headline, record_offset
FROM ranked WHERE rn = 1 AND headline IS NOT NULL
