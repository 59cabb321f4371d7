-- Null counts of the required staged columns.
WITH u AS (SELECT * FROM user_extracts WHERE load_at = (SELECT max(load_at) FROM user_extracts))
SELECT 'stg_users' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM u
UNION ALL SELECT 'stg_users', 'kyc_level', count(*) FILTER (WHERE kyc_level IS NULL) FROM u
UNION ALL SELECT 'stg_users', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM u
UNION ALL SELECT 'stg_users', 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM u
UNION ALL SELECT 'stg_transactions', 'txn_id', count(*) FILTER (WHERE txn_id IS NULL) FROM exchange_txns
UNION ALL SELECT 'stg_transactions', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM exchange_txns
UNION ALL SELECT 'stg_transactions', 'status', count(*) FILTER (WHERE status IS NULL) FROM exchange_txns
UNION ALL SELECT 'stg_transactions', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM exchange_txns
UNION ALL SELECT 'stg_transactions', 'source_amount', count(*) FILTER (WHERE source_amount IS NULL) FROM exchange_txns
UNION ALL SELECT 'stg_rates', 'open_time', count(*) FILTER (WHERE open_time IS NULL) FROM rate_candles
UNION ALL SELECT 'stg_rates', 'close_rate', count(*) FILTER (WHERE "close" IS NULL) FROM rate_candles
UNION ALL SELECT 'stg_rates', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM rate_candles
UNION ALL SELECT 'stg_rates', 'base_currency', count(*) FILTER (WHERE base_currency IS NULL) FROM rate_candles
UNION ALL SELECT 'stg_rates', 'quote_currency', count(*) FILTER (WHERE quote_currency IS NULL) FROM rate_candles
