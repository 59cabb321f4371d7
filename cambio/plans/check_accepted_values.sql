-- Latest-extract rows whose KYC level is outside 0..3.
SELECT trim(user_id, ' ') AS user_id, kyc_level
FROM user_extracts
WHERE load_at = (SELECT max(load_at) FROM user_extracts)
  AND kyc_level IS NOT NULL AND kyc_level NOT IN (0, 1, 2, 3)
