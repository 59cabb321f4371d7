-- Hourly USDT/USDT candles over the transaction range when USDT is a destination currency.
WITH bounds AS (
    SELECT date_trunc('day', min(created_at)) AS s, date_trunc('day', max(created_at)) + INTERVAL 1 DAY AS e
    FROM exchange_txns
), hours AS (
    SELECT unnest(generate_series(s, e - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS open_time FROM bounds
)
SELECT open_time,
       CAST(1 AS DECIMAL(38, 10)) AS "open", CAST(1 AS DECIMAL(38, 10)) AS high,
       CAST(1 AS DECIMAL(38, 10)) AS low, CAST(1 AS DECIMAL(38, 10)) AS "close",
       CAST(0 AS DECIMAL(38, 10)) AS volume,
       open_time + INTERVAL 3599 SECOND AS close_time,
       CAST(0 AS DECIMAL(38, 10)) AS quote_asset_volume,
       0 AS number_of_trades,
       CAST(0 AS DECIMAL(38, 10)) AS taker_buy_base_asset_volume,
       CAST(0 AS DECIMAL(38, 10)) AS taker_buy_quote_asset_volume,
       0 AS "ignore",
       'USDTUSDT' AS symbol, 'USDT' AS base_currency, 'USDT' AS quote_currency
FROM hours
WHERE EXISTS (SELECT 1 FROM exchange_txns WHERE destination_currency = 'USDT')
