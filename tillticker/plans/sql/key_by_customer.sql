-- Purchases masked and keyed by customer.
SELECT record_offset, customerId AS record_key,
       CASE WHEN creditCardNumber IS NULL THEN NULL WHEN len(string_split(creditCardNumber, '-')) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || string_split(creditCardNumber, '-')[4] END AS creditCardNumber,
       department, timezone('UTC', purchaseDate) AS purchaseDate
FROM purchase_log
