-- A lossless round trip returns the candles exactly as stored.
SELECT * FROM rate_candles
