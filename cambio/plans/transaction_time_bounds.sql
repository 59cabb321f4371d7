-- Midnight of the first transaction day to midnight after the last one.
SELECT date_trunc('day', min(created_at)) AS start_ts,
       date_trunc('day', max(created_at)) + INTERVAL 1 DAY AS end_ts
FROM exchange_txns
