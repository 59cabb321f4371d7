-- 30-day request windows (at most 50) per supported symbol other than the peg.
WITH currencies AS (
    SELECT DISTINCT destination_currency AS currency FROM exchange_txns WHERE destination_currency IS NOT NULL
), ok AS (
    SELECT fetched_at, body FROM pair_listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY' ELSE false END
), latest AS (
    SELECT from_json(json_extract(body, '$.symbols'),
                     '[{"symbol": "VARCHAR", "status": "VARCHAR", "baseAsset": "VARCHAR", "quoteAsset": "VARCHAR"}]') AS symbols
    FROM ok ORDER BY fetched_at DESC LIMIT 1
), entries AS (
    SELECT unnest(symbols) AS s, generate_subscripts(symbols, 1) AS pos FROM latest
), pairs AS (
    SELECT s.baseAsset AS currency, arg_max(s.symbol, pos) AS symbol
    FROM entries WHERE s.status = 'TRADING' AND s.quoteAsset = 'USDT' GROUP BY 1
), symbols AS (
    SELECT p.symbol FROM currencies c JOIN pairs p USING (currency) WHERE c.currency <> 'USDT'
), bounds AS (
    SELECT epoch_ms(date_trunc('day', min(created_at))) AS s,
           epoch_ms(date_trunc('day', max(created_at)) + INTERVAL 1 DAY) AS e
    FROM exchange_txns
), numbered AS (
    SELECT symbol, unnest(range(0, 50)) AS k FROM symbols
), windows AS (
    SELECT symbol, CAST(k AS INTEGER) AS window_no, (SELECT s FROM bounds) + k * 2592000000 AS start_ms
    FROM numbered
    WHERE (SELECT s FROM bounds) + k * 2592000000 < (SELECT e FROM bounds)
)
SELECT symbol, window_no, CAST(start_ms AS BIGINT) AS start_ms,
       CAST(least(start_ms + 2592000000, (SELECT e FROM bounds)) AS BIGINT) AS end_ms
FROM windows
