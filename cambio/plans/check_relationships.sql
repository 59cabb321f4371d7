-- Staged transactions whose user id is not a user of the latest extract.
WITH users AS (
    SELECT DISTINCT trim(user_id, ' ') AS user_id
    FROM user_extracts
    WHERE load_at = (SELECT max(load_at) FROM user_extracts)
)
SELECT trim(t.txn_id, ' ') AS txn_id, trim(t.user_id, ' ') AS user_id
FROM exchange_txns t
WHERE t.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = trim(t.user_id, ' '))
