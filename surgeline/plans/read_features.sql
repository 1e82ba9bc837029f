-- Distinct valid feature rows.
SELECT DISTINCT timezone('UTC', date) AS date, pump_index, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max, hour_sin, hour_cos, minute_sin, minute_cos, symbol, gt, resolution
FROM feature_history
WHERE gt IN (0, 1) AND resolution IN ('5s', '15s', '25s')
  AND hour_sin BETWEEN -1 AND 1 AND hour_cos BETWEEN -1 AND 1 AND minute_sin BETWEEN -1 AND 1 AND minute_cos BETWEEN -1 AND 1
