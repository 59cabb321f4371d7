-- Trimmed transaction ids found in more than one row.
SELECT trim(txn_id, ' ') AS txn_id, count(*) AS n
FROM exchange_txns
WHERE txn_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
