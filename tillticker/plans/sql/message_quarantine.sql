-- Raw purchase and trade messages that cannot be decoded, with the reason.
WITH r AS (
  SELECT DISTINCT ON (record_offset) record_offset, record_ts, topic, record_key, value
  FROM inbound_messages ORDER BY record_offset),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                 THEN value::JSON END AS doc
  FROM r),
f AS (
  SELECT *,
    json_extract_string(doc, '$.quantity') AS q_txt, json_extract_string(doc, '$.price') AS p_txt,
    json_extract_string(doc, '$.shares') AS s_txt, json_extract_string(doc, '$.sharePrice') AS sp_txt,
    json_extract_string(doc, '$.purchaseDate') AS pd_txt,
    json_extract_string(doc, '$.transactionTimestamp') AS tt_txt
  FROM j),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(pd_txt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$')
         THEN epoch_us(TRY_CAST(pd_txt AS TIMESTAMPTZ))
         WHEN regexp_matches(pd_txt, '^[A-Z][a-z]{2} \d{1,2}, \d{4} \d{1,2}:\d{2}:\d{2} [AP]M$')
         THEN epoch_us(try_strptime(pd_txt, '%b %d, %Y %I:%M:%S %p')) END AS pd_us,
    CASE WHEN regexp_matches(tt_txt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$')
         THEN epoch_us(TRY_CAST(tt_txt AS TIMESTAMPTZ)) END AS tt_us
  FROM f),
d AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null value'
         WHEN doc IS NULL THEN 'not a complete JSON object'
         WHEN topic = 'retail_purchases' AND ((q_txt IS NOT NULL AND TRY_CAST(q_txt AS INTEGER) IS NULL)
                                           OR (p_txt IS NOT NULL AND TRY_CAST(p_txt AS DOUBLE) IS NULL))
           THEN 'numeric field is not a number'
         WHEN topic = 'retail_purchases' AND pd_txt IS NULL THEN 'missing purchaseDate'
         WHEN topic = 'retail_purchases' AND pd_us IS NULL THEN 'unreadable purchaseDate'
         WHEN topic = 'market_trades' AND ((s_txt IS NOT NULL AND TRY_CAST(s_txt AS INTEGER) IS NULL)
                                        OR (sp_txt IS NOT NULL AND TRY_CAST(sp_txt AS DOUBLE) IS NULL))
           THEN 'numeric field is not a number'
         WHEN topic = 'market_trades' AND tt_txt IS NOT NULL AND tt_us IS NULL
           THEN 'unreadable transactionTimestamp'
    END AS reason
  FROM t)
SELECT record_offset, topic, value, reason
FROM d WHERE topic IN ('retail_purchases', 'market_trades') AND reason IS NOT NULL
