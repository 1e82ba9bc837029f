-- Inputs of feature set 13: pump_index, then the twelve cleaned features.
SELECT pump_index, resolution, timezone('UTC', date) AS date, gt, [pump_index::DOUBLE, CASE WHEN isfinite(std_rush_order) THEN std_rush_order ELSE 0.0 END, CASE WHEN isfinite(avg_rush_order) THEN avg_rush_order ELSE 0.0 END, CASE WHEN isfinite(std_trades) THEN std_trades ELSE 0.0 END, CASE WHEN isfinite(std_volume) THEN std_volume ELSE 0.0 END, CASE WHEN isfinite(avg_volume) THEN avg_volume ELSE 0.0 END, CASE WHEN isfinite(std_price) THEN std_price ELSE 0.0 END, CASE WHEN isfinite(avg_price) THEN avg_price ELSE 0.0 END, CASE WHEN isfinite(avg_price_max) THEN avg_price_max ELSE 0.0 END, CASE WHEN isfinite(hour_sin) THEN hour_sin ELSE 0.0 END, CASE WHEN isfinite(hour_cos) THEN hour_cos ELSE 0.0 END, CASE WHEN isfinite(minute_sin) THEN minute_sin ELSE 0.0 END, CASE WHEN isfinite(minute_cos) THEN minute_cos ELSE 0.0 END] AS inputs FROM feature_history
