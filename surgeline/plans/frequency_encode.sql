-- Rows per symbol over the whole stored history.
SELECT pump_index, resolution, timezone('UTC', date) AS date, symbol, count(*) OVER (PARTITION BY symbol) AS symbol_freq
FROM feature_history
