-- USDT prices as the close itself; a missing or non-positive close is no rate.
SELECT open_time AS hour_start,
       trim(base_currency, ' ') AS base_currency,
       "close" AS close_rate,
       CASE WHEN "close" > 0 THEN "close" END AS effective_usdt_rate
FROM rate_candles
WHERE trim(quote_currency, ' ') = 'USDT'
