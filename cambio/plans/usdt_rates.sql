-- Reciprocal USDT rates, 1 / close rounded half up to 27 places, computed on
-- unscaled integers: with c = close * 10^10, the rate scaled by 10^27 is
-- (2 * 10^37 + c) div (2 * c).
WITH candles AS (
    SELECT open_time AS hour_start,
           trim(base_currency, ' ') AS base_currency,
           "close" AS close_rate,
           CAST(replace(CAST("close" AS VARCHAR), '.', '') AS HUGEINT) AS c
    FROM rate_candles
    WHERE trim(quote_currency, ' ') = 'USDT'
), scaled AS (
    SELECT *,
           CASE WHEN c > 0 THEN (CAST('20000000000000000000000000000000000000' AS HUGEINT) + c) // (2 * c)
                WHEN c < 0 THEN -((CAST('20000000000000000000000000000000000000' AS HUGEINT) - c) // (-2 * c))
           END AS r
    FROM candles
), texts AS (
    SELECT *, lpad(CAST(abs(r) AS VARCHAR), 28, '0') AS digits FROM scaled
)
SELECT hour_start,
       base_currency,
       close_rate,
       CAST(CASE WHEN r IS NULL THEN NULL
                 ELSE (CASE WHEN r < 0 THEN '-' ELSE '' END) || left(digits, length(digits) - 27) || '.' || right(digits, 27)
            END AS DECIMAL(38, 27)) AS usdt_to_base_rate,
       CAST(CASE WHEN r IS NULL THEN '1'
                 ELSE (CASE WHEN r < 0 THEN '-' ELSE '' END) || left(digits, length(digits) - 27) || '.' || right(digits, 27)
            END AS DECIMAL(38, 27)) AS effective_usdt_rate
FROM texts
