-- Staged transactions: five text columns trimmed of spaces, stamped with the run time.
SELECT trim(txn_id, ' ') AS txn_id,
       trim(user_id, ' ') AS user_id,
       trim(status, ' ') AS status,
       trim(source_currency, ' ') AS source_currency,
       trim(destination_currency, ' ') AS destination_currency,
       created_at,
       source_amount,
       destination_amount,
       current_timestamp AS loaded_at
FROM exchange_txns
