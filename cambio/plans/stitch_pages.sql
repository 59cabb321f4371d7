-- One candle per (symbol, open_time): the latest landed page, then the highest page number.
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
)
SELECT open_time, "open", high, low, "close", volume, close_time, quote_asset_volume, number_of_trades,
       taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "ignore", symbol, base_currency, quote_currency
FROM ranked WHERE rk = 1
