-- The outputs each purchase feeds, with the time key of expensive purchases.
SELECT 'purchases' AS output, record_offset, CAST(NULL AS BIGINT) AS record_key FROM purchase_log
UNION ALL SELECT 'patterns', record_offset, NULL FROM purchase_log
UNION ALL SELECT 'rewards', record_offset, NULL FROM purchase_log
UNION ALL SELECT 'expensive_purchases', record_offset, CAST(floor(epoch_us(purchaseDate) / 1000) AS BIGINT)
  FROM purchase_log WHERE price > 5.0
UNION ALL SELECT 'coffee', record_offset, NULL FROM purchase_log WHERE lower(department) = 'coffee'
UNION ALL SELECT 'electronics', record_offset, NULL FROM purchase_log WHERE lower(department) = 'electronics'
