-- Transaction currencies with their USDT symbol; USDT is the peg series.
WITH currencies AS (
    SELECT DISTINCT destination_currency AS currency FROM exchange_txns WHERE destination_currency IS NOT NULL
), ok AS (
    SELECT fetched_at, body
    FROM pair_listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY' ELSE false END
), latest AS (
    SELECT from_json(json_extract(body, '$.symbols'),
                     '[{"symbol": "VARCHAR", "status": "VARCHAR", "baseAsset": "VARCHAR", "quoteAsset": "VARCHAR"}]') AS symbols
    FROM ok ORDER BY fetched_at DESC LIMIT 1
), entries AS (
    SELECT unnest(symbols) AS s, generate_subscripts(symbols, 1) AS pos FROM latest
), pairs AS (
    SELECT s.baseAsset AS currency, arg_max(s.symbol, pos) AS symbol
    FROM entries WHERE s.status = 'TRADING' AND s.quoteAsset = 'USDT'
    GROUP BY 1
)
SELECT c.currency,
       CASE WHEN c.currency = 'USDT' THEN 'USDTUSDT' ELSE p.symbol END AS symbol,
       (c.currency = 'USDT' OR p.symbol IS NOT NULL) AS supported
FROM currencies c LEFT JOIN pairs p USING (currency)
ORDER BY c.currency
