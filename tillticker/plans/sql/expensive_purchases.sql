-- Purchases with unit price above 5, keyed by purchase time in epoch milliseconds.
SELECT record_offset, CAST(floor(epoch_us(purchaseDate) / 1000) AS BIGINT) AS record_key, customerId,
       CASE WHEN creditCardNumber IS NULL THEN NULL WHEN len(string_split(creditCardNumber, '-')) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || string_split(creditCardNumber, '-')[4] END AS creditCardNumber,
       price, quantity, timezone('UTC', purchaseDate) AS purchaseDate
FROM purchase_log WHERE price > 5.0
