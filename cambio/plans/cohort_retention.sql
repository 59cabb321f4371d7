-- Active users per account-opening month and month of a completed transaction.
WITH users AS (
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
), active AS (
    SELECT DISTINCT u.user_id, date_trunc('month', u.created_at) AS cohort_month, date_trunc('month', t.created_at) AS activity_month
    FROM users u JOIN exchange_txns t ON trim(t.user_id, ' ') = u.user_id AND trim(t.status, ' ') = 'completed'
)
SELECT cohort_month::TIMESTAMPTZ AS cohort_month, activity_month::TIMESTAMPTZ AS activity_month,
       (SELECT count(*) FROM users u WHERE date_trunc('month', u.created_at) = a.cohort_month) AS cohort_users,
       count(*) AS active_users
FROM active a
WHERE activity_month >= cohort_month
GROUP BY ALL
