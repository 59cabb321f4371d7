-- Staged candles: OHLC renamed to *_rate, pair codes trimmed, unused measures dropped.
SELECT open_time,
       close_time,
       "open" AS open_rate,
       high AS high_rate,
       low AS low_rate,
       "close" AS close_rate,
       volume,
       trim(symbol, ' ') AS symbol,
       trim(base_currency, ' ') AS base_currency,
       trim(quote_currency, ' ') AS quote_currency,
       current_timestamp AS loaded_at
FROM rate_candles
