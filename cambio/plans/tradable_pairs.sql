-- USDT trading pairs of the latest listing with a symbols array; the last entry of a base asset wins.
WITH ok AS (
    SELECT fetched_at, body
    FROM pair_listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY' ELSE false END
), latest AS (
    SELECT from_json(json_extract(body, '$.symbols'),
                     '[{"symbol": "VARCHAR", "status": "VARCHAR", "baseAsset": "VARCHAR", "quoteAsset": "VARCHAR"}]') AS symbols
    FROM ok
    ORDER BY fetched_at DESC
    LIMIT 1
), entries AS (
    SELECT unnest(symbols) AS s, generate_subscripts(symbols, 1) AS pos FROM latest
), qualifying AS (
    SELECT s.baseAsset AS currency, s.symbol AS symbol, pos
    FROM entries
    WHERE s.status = 'TRADING' AND s.quoteAsset = 'USDT'
)
SELECT currency, arg_max(symbol, pos) AS symbol
FROM qualifying
GROUP BY currency
