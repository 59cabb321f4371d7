-- Staged users: rows of the latest extract, user id trimmed of spaces, stamped with the run time.
SELECT trim(user_id, ' ') AS user_id,
       kyc_level,
       created_at,
       updated_at,
       current_timestamp AS loaded_at
FROM user_extracts
WHERE load_at = (SELECT max(load_at) FROM user_extracts)
