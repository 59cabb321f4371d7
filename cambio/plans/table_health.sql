-- Rows, latest time and whole seconds behind the latest user load, per raw table.
WITH t AS (
    SELECT 'user_extracts' AS dataset, count(*) AS "rows", max(load_at) AS latest FROM user_extracts
    UNION ALL SELECT 'exchange_txns', count(*), max(created_at) FROM exchange_txns
    UNION ALL SELECT 'rate_candles', count(*), max(open_time) FROM rate_candles
    UNION ALL SELECT 'candle_pages', count(*), max(fetched_at) FROM candle_pages
    UNION ALL SELECT 'pair_listings', count(*), max(fetched_at) FROM pair_listings
)
SELECT dataset, "rows", latest,
       CAST(floor((epoch_us((SELECT max(load_at) FROM user_extracts)) - epoch_us(latest)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM t
