-- Distinct non-null destination currencies, as stored.
SELECT DISTINCT destination_currency AS currency
FROM exchange_txns
WHERE destination_currency IS NOT NULL
ORDER BY currency
