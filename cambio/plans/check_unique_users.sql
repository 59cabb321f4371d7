-- Trimmed user ids found in more than one row of the latest extract.
SELECT trim(user_id, ' ') AS user_id, count(*) AS n
FROM user_extracts
WHERE load_at = (SELECT max(load_at) FROM user_extracts) AND user_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
