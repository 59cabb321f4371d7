-- Candles per transaction currency and whether it loaded, failed or is unsupported.
WITH pages AS (
    SELECT symbol, base_currency, page_no, fetched_at, body
    FROM candle_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), candles AS (
    SELECT symbol, base_currency, page_no, fetched_at, unnest(from_json(body, '[["VARCHAR"]]')) AS c FROM pages
), cells AS (
    SELECT *,
           list_transform(c, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN trim(x) END) AS n
    FROM candles
), decoded AS (
    SELECT CAST(epoch_ms(TRY_CAST(n[1] AS BIGINT)) AS TIMESTAMPTZ) AS open_time,
           TRY_CAST(n[2] AS DECIMAL(38, 10)) AS "open",
           TRY_CAST(n[3] AS DECIMAL(38, 10)) AS high,
           TRY_CAST(n[4] AS DECIMAL(38, 10)) AS low,
           TRY_CAST(n[5] AS DECIMAL(38, 10)) AS "close",
           TRY_CAST(n[6] AS DECIMAL(38, 10)) AS volume,
           CAST(epoch_ms(TRY_CAST(n[7] AS BIGINT)) AS TIMESTAMPTZ) AS close_time,
           TRY_CAST(n[8] AS DECIMAL(38, 10)) AS quote_asset_volume,
           TRY_CAST(n[9] AS INTEGER) AS number_of_trades,
           TRY_CAST(n[10] AS DECIMAL(38, 10)) AS taker_buy_base_asset_volume,
           TRY_CAST(n[11] AS DECIMAL(38, 10)) AS taker_buy_quote_asset_volume,
           TRY_CAST(n[12] AS INTEGER) AS "ignore",
           symbol, base_currency, 'USDT' AS quote_currency, page_no, fetched_at
    FROM cells
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at DESC, page_no DESC) AS rk
    FROM decoded
),
pairs_ok AS (
    SELECT fetched_at, body FROM pair_listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY' ELSE false END
), pairs_latest AS (
    SELECT from_json(json_extract(body, '$.symbols'),
                     '[{"symbol": "VARCHAR", "status": "VARCHAR", "baseAsset": "VARCHAR", "quoteAsset": "VARCHAR"}]') AS symbols
    FROM pairs_ok ORDER BY fetched_at DESC LIMIT 1
), pairs_entries AS (
    SELECT unnest(symbols) AS s, generate_subscripts(symbols, 1) AS pos FROM pairs_latest
), pairs AS (
    SELECT s.baseAsset AS currency, arg_max(s.symbol, pos) AS symbol
    FROM pairs_entries WHERE s.status = 'TRADING' AND s.quoteAsset = 'USDT' GROUP BY 1
), currencies AS (
    SELECT DISTINCT destination_currency AS currency FROM exchange_txns WHERE destination_currency IS NOT NULL
), bounds AS (
    SELECT date_trunc('day', min(created_at)) AS s, date_trunc('day', max(created_at)) + INTERVAL 1 DAY AS e
    FROM exchange_txns
), coins AS (
    SELECT k.open_time, k."open", k.high, k.low, k."close", k.volume, k.close_time, k.quote_asset_volume,
           k.number_of_trades, k.taker_buy_base_asset_volume, k.taker_buy_quote_asset_volume, k."ignore",
           k.symbol, c.currency AS base_currency, 'USDT' AS quote_currency
    FROM ranked k
    JOIN pairs p ON p.symbol = k.symbol
    JOIN currencies c ON c.currency = p.currency
    WHERE k.rk = 1 AND k.open_time >= (SELECT s FROM bounds) AND k.open_time < (SELECT e FROM bounds)
), peg AS (
    SELECT unnest(generate_series(s, e - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS open_time FROM bounds
    WHERE EXISTS (SELECT 1 FROM currencies WHERE currency = 'USDT')
), built AS (
    SELECT * FROM coins
    UNION ALL
    SELECT open_time, CAST(1 AS DECIMAL(38, 10)), CAST(1 AS DECIMAL(38, 10)), CAST(1 AS DECIMAL(38, 10)),
           CAST(1 AS DECIMAL(38, 10)), CAST(0 AS DECIMAL(38, 10)), open_time + INTERVAL 3599 SECOND,
           CAST(0 AS DECIMAL(38, 10)), 0, CAST(0 AS DECIMAL(38, 10)), CAST(0 AS DECIMAL(38, 10)), 0,
           'USDTUSDT', 'USDT', 'USDT'
    FROM peg
), classified AS (
    SELECT c.currency,
           CASE WHEN c.currency = 'USDT' THEN 'USDTUSDT' ELSE p.symbol END AS symbol,
           (c.currency = 'USDT' OR p.symbol IS NOT NULL) AS supported
    FROM currencies c LEFT JOIN pairs p USING (currency)
), counts AS (
    SELECT base_currency AS currency, count(*) AS candles FROM built GROUP BY 1
)
SELECT k.currency, k.symbol, k.supported, coalesce(n.candles, 0) AS candles,
       CASE WHEN NOT k.supported THEN 'unsupported' WHEN coalesce(n.candles, 0) > 0 THEN 'loaded' ELSE 'failed' END AS outcome
FROM classified k LEFT JOIN counts n USING (currency)
ORDER BY k.currency
