-- Numbered, contiguous KYC ranges per user; the last range stays open.
WITH rows_ AS (
    SELECT DISTINCT load_at, trim(user_id, ' ') AS user_id, kyc_level, created_at, updated_at
    FROM user_extracts
), keys_ AS (
    SELECT load_at, user_id, count(*) AS n,
           bool_or(user_id = '' OR kyc_level IS NULL OR updated_at IS NULL) AS bad
    FROM rows_ GROUP BY load_at, user_id
), present AS (
    SELECT k.load_at, k.user_id, (k.n = 1 AND NOT k.bad) AS ok, r.kyc_level, r.created_at, r.updated_at
    FROM keys_ k
    LEFT JOIN rows_ r ON r.load_at = k.load_at AND r.user_id = k.user_id AND k.n = 1 AND NOT k.bad
), loads AS (
    SELECT load_at, row_number() OVER (ORDER BY load_at) AS no
    FROM (SELECT DISTINCT load_at FROM user_extracts)
), islands AS (
    -- consecutive loads in which a key is present share one island
    SELECT p.*, l.no, l.no - row_number() OVER (PARTITION BY p.user_id ORDER BY l.no) AS island
    FROM present p JOIN loads l USING (load_at)
), bounded AS (
    SELECT i.*, nxt.load_at AS island_end
    FROM (SELECT *, max(no) OVER (PARTITION BY user_id, island) AS last_no FROM islands) i
    LEFT JOIN loads nxt ON nxt.no = i.last_no + 1
), opened AS (
    SELECT *,
           max(CASE WHEN ok THEN updated_at END) OVER (
               PARTITION BY user_id, island ORDER BY no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM bounded
), snapshot AS (
    SELECT user_id, kyc_level, created_at, updated_at,
           md5(user_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || strftime(load_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           updated_at AS scd_updated_at,
           updated_at AS scd_valid_from,
           coalesce(lead(updated_at) OVER (PARTITION BY user_id, island ORDER BY no), island_end) AS scd_valid_to
    FROM opened
    WHERE ok AND (best_before IS NULL OR updated_at > best_before)
), history AS (
    SELECT user_id, kyc_level, updated_at AS valid_from,
           coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
           row_number() OVER w AS kyc_version
    FROM snapshot
    WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, scd_valid_to IS NULL, scd_valid_to, scd_id)
)
SELECT user_id, kyc_level, valid_from, valid_to, valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' AS is_current, CAST(kyc_version AS INTEGER) AS kyc_version
FROM history
