-- Each purchase as zip code, item, time and amount.
SELECT record_offset, zipCode, itemPurchased AS item, timezone('UTC', purchaseDate) AS date,
       price * quantity AS amount
FROM purchase_log
