-- Each key's row from the latest load in which it was valid (merging loads in order, no deletes).
WITH rows_ AS (
    SELECT DISTINCT load_at, trim(user_id, ' ') AS user_id, kyc_level, created_at, updated_at FROM user_extracts
), valid AS (
    SELECT load_at, user_id
    FROM rows_ GROUP BY load_at, user_id
    HAVING count(*) = 1 AND NOT bool_or(user_id = '' OR kyc_level IS NULL OR updated_at IS NULL)
), latest AS (
    SELECT user_id, max(load_at) AS load_at FROM valid GROUP BY user_id
)
SELECT r.user_id, r.kyc_level, r.created_at, r.updated_at, r.load_at
FROM rows_ r JOIN latest l ON r.user_id = l.user_id AND r.load_at = l.load_at
