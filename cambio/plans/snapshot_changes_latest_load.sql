-- Versions the latest extract inserts and closes: the snapshot of all loads
-- against the snapshot of every load but the latest.
WITH rows__before AS (
    SELECT DISTINCT load_at, trim(user_id, ' ') AS user_id, kyc_level, created_at, updated_at
    FROM user_extracts WHERE load_at < (SELECT max(load_at) FROM user_extracts)
), keys__before AS (
    SELECT load_at, user_id, count(*) AS n,
           bool_or(user_id = '' OR kyc_level IS NULL OR updated_at IS NULL) AS bad
    FROM rows__before GROUP BY load_at, user_id
), present_before AS (
    SELECT k.load_at, k.user_id, (k.n = 1 AND NOT k.bad) AS ok, r.kyc_level, r.created_at, r.updated_at
    FROM keys__before k
    LEFT JOIN rows__before r ON r.load_at = k.load_at AND r.user_id = k.user_id AND k.n = 1 AND NOT k.bad
), loads_before AS (
    SELECT load_at, row_number() OVER (ORDER BY load_at) AS no
    FROM (SELECT DISTINCT load_at FROM user_extracts WHERE load_at < (SELECT max(load_at) FROM user_extracts))
), islands_before AS (
    -- consecutive loads_before in which a key is present_before share one island
    SELECT p.*, l.no, l.no - row_number() OVER (PARTITION BY p.user_id ORDER BY l.no) AS island
    FROM present_before p JOIN loads_before l USING (load_at)
), bounded_before AS (
    SELECT i.*, nxt.load_at AS island_end
    FROM (SELECT *, max(no) OVER (PARTITION BY user_id, island) AS last_no FROM islands_before) i
    LEFT JOIN loads_before nxt ON nxt.no = i.last_no + 1
), opened_before AS (
    SELECT *,
           max(CASE WHEN ok THEN updated_at END) OVER (
               PARTITION BY user_id, island ORDER BY no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM bounded_before
), snapshot_before AS (
    SELECT user_id, kyc_level, created_at, updated_at,
           md5(user_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || strftime(load_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           updated_at AS scd_updated_at,
           updated_at AS scd_valid_from,
           coalesce(lead(updated_at) OVER (PARTITION BY user_id, island ORDER BY no), island_end) AS scd_valid_to
    FROM opened_before
    WHERE ok AND (best_before IS NULL OR updated_at > best_before)
),
rows__after AS (
    SELECT DISTINCT load_at, trim(user_id, ' ') AS user_id, kyc_level, created_at, updated_at
    FROM user_extracts
), keys__after AS (
    SELECT load_at, user_id, count(*) AS n,
           bool_or(user_id = '' OR kyc_level IS NULL OR updated_at IS NULL) AS bad
    FROM rows__after GROUP BY load_at, user_id
), present_after AS (
    SELECT k.load_at, k.user_id, (k.n = 1 AND NOT k.bad) AS ok, r.kyc_level, r.created_at, r.updated_at
    FROM keys__after k
    LEFT JOIN rows__after r ON r.load_at = k.load_at AND r.user_id = k.user_id AND k.n = 1 AND NOT k.bad
), loads_after AS (
    SELECT load_at, row_number() OVER (ORDER BY load_at) AS no
    FROM (SELECT DISTINCT load_at FROM user_extracts)
), islands_after AS (
    -- consecutive loads_after in which a key is present_after share one island
    SELECT p.*, l.no, l.no - row_number() OVER (PARTITION BY p.user_id ORDER BY l.no) AS island
    FROM present_after p JOIN loads_after l USING (load_at)
), bounded_after AS (
    SELECT i.*, nxt.load_at AS island_end
    FROM (SELECT *, max(no) OVER (PARTITION BY user_id, island) AS last_no FROM islands_after) i
    LEFT JOIN loads_after nxt ON nxt.no = i.last_no + 1
), opened_after AS (
    SELECT *,
           max(CASE WHEN ok THEN updated_at END) OVER (
               PARTITION BY user_id, island ORDER BY no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM bounded_after
), snapshot_after AS (
    SELECT user_id, kyc_level, created_at, updated_at,
           md5(user_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || strftime(load_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           updated_at AS scd_updated_at,
           updated_at AS scd_valid_from,
           coalesce(lead(updated_at) OVER (PARTITION BY user_id, island ORDER BY no), island_end) AS scd_valid_to
    FROM opened_after
    WHERE ok AND (best_before IS NULL OR updated_at > best_before)
)
SELECT a.user_id, a.kyc_level, a.scd_valid_from, a.scd_valid_to, 'insert' AS change
FROM snapshot_after a WHERE a.scd_id NOT IN (SELECT scd_id FROM snapshot_before)
UNION ALL
SELECT a.user_id, a.kyc_level, a.scd_valid_from, a.scd_valid_to, 'close' AS change
FROM snapshot_after a JOIN snapshot_before b USING (scd_id)
WHERE b.scd_valid_to IS NULL AND a.scd_valid_to IS NOT NULL
