-- Feature rows with missing and infinite features set to 0.
SELECT pump_index, resolution, timezone('UTC', date) AS date, CASE WHEN isfinite(std_rush_order) THEN std_rush_order ELSE 0.0 END AS std_rush_order, CASE WHEN isfinite(avg_rush_order) THEN avg_rush_order ELSE 0.0 END AS avg_rush_order, CASE WHEN isfinite(std_trades) THEN std_trades ELSE 0.0 END AS std_trades, CASE WHEN isfinite(std_volume) THEN std_volume ELSE 0.0 END AS std_volume, CASE WHEN isfinite(avg_volume) THEN avg_volume ELSE 0.0 END AS avg_volume, CASE WHEN isfinite(std_price) THEN std_price ELSE 0.0 END AS std_price, CASE WHEN isfinite(avg_price) THEN avg_price ELSE 0.0 END AS avg_price, CASE WHEN isfinite(avg_price_max) THEN avg_price_max ELSE 0.0 END AS avg_price_max, CASE WHEN isfinite(hour_sin) THEN hour_sin ELSE 0.0 END AS hour_sin, CASE WHEN isfinite(hour_cos) THEN hour_cos ELSE 0.0 END AS hour_cos, CASE WHEN isfinite(minute_sin) THEN minute_sin ELSE 0.0 END AS minute_sin, CASE WHEN isfinite(minute_cos) THEN minute_cos ELSE 0.0 END AS minute_cos, gt FROM feature_history
