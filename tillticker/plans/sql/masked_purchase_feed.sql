-- Every purchase with its card masked.
SELECT record_offset, firstName, lastName, customerId,
       CASE WHEN creditCardNumber IS NULL THEN NULL WHEN len(string_split(creditCardNumber, '-')) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || string_split(creditCardNumber, '-')[4] END AS creditCardNumber,
       itemPurchased, department, employeeId, quantity, price, timezone('UTC', purchaseDate) AS purchaseDate,
       zipCode, storeId
FROM purchase_log
