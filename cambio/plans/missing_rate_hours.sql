-- Hours of the transaction range in which a USDT-quoted currency has no candle.
WITH rates AS (
    SELECT DISTINCT trim(base_currency, ' ') AS base_currency, open_time AS hour_start
    FROM rate_candles WHERE trim(quote_currency, ' ') = 'USDT'
), bounds AS (
    SELECT date_trunc('day', min(created_at)) AS s, date_trunc('day', max(created_at)) + INTERVAL 1 DAY AS e
    FROM exchange_txns
), grid AS (
    SELECT base_currency,
           unnest(generate_series((SELECT s FROM bounds), (SELECT e FROM bounds) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT base_currency FROM rates)
)
SELECT g.base_currency, g.hour_start
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.base_currency = g.base_currency AND r.hour_start = g.hour_start)
