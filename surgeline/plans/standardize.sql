-- Features scaled by training means and population deviations per resolution.
WITH c AS (SELECT pump_index, resolution, date, gt, CASE WHEN isfinite(std_rush_order) THEN std_rush_order ELSE 0.0 END AS std_rush_order, CASE WHEN isfinite(avg_rush_order) THEN avg_rush_order ELSE 0.0 END AS avg_rush_order, CASE WHEN isfinite(std_trades) THEN std_trades ELSE 0.0 END AS std_trades, CASE WHEN isfinite(std_volume) THEN std_volume ELSE 0.0 END AS std_volume, CASE WHEN isfinite(avg_volume) THEN avg_volume ELSE 0.0 END AS avg_volume, CASE WHEN isfinite(std_price) THEN std_price ELSE 0.0 END AS std_price, CASE WHEN isfinite(avg_price) THEN avg_price ELSE 0.0 END AS avg_price, CASE WHEN isfinite(avg_price_max) THEN avg_price_max ELSE 0.0 END AS avg_price_max, CASE WHEN isfinite(hour_sin) THEN hour_sin ELSE 0.0 END AS hour_sin, CASE WHEN isfinite(hour_cos) THEN hour_cos ELSE 0.0 END AS hour_cos, CASE WHEN isfinite(minute_sin) THEN minute_sin ELSE 0.0 END AS minute_sin, CASE WHEN isfinite(minute_cos) THEN minute_cos ELSE 0.0 END AS minute_cos FROM feature_history),
s AS (SELECT resolution, avg(std_rush_order) AS m1, CASE WHEN stddev_pop(std_rush_order) <> 0 THEN stddev_pop(std_rush_order) ELSE 1.0 END AS d1, avg(avg_rush_order) AS m2, CASE WHEN stddev_pop(avg_rush_order) <> 0 THEN stddev_pop(avg_rush_order) ELSE 1.0 END AS d2, avg(std_trades) AS m3, CASE WHEN stddev_pop(std_trades) <> 0 THEN stddev_pop(std_trades) ELSE 1.0 END AS d3, avg(std_volume) AS m4, CASE WHEN stddev_pop(std_volume) <> 0 THEN stddev_pop(std_volume) ELSE 1.0 END AS d4, avg(avg_volume) AS m5, CASE WHEN stddev_pop(avg_volume) <> 0 THEN stddev_pop(avg_volume) ELSE 1.0 END AS d5, avg(std_price) AS m6, CASE WHEN stddev_pop(std_price) <> 0 THEN stddev_pop(std_price) ELSE 1.0 END AS d6, avg(avg_price) AS m7, CASE WHEN stddev_pop(avg_price) <> 0 THEN stddev_pop(avg_price) ELSE 1.0 END AS d7, avg(avg_price_max) AS m8, CASE WHEN stddev_pop(avg_price_max) <> 0 THEN stddev_pop(avg_price_max) ELSE 1.0 END AS d8, avg(hour_sin) AS m9, CASE WHEN stddev_pop(hour_sin) <> 0 THEN stddev_pop(hour_sin) ELSE 1.0 END AS d9, avg(hour_cos) AS m10, CASE WHEN stddev_pop(hour_cos) <> 0 THEN stddev_pop(hour_cos) ELSE 1.0 END AS d10, avg(minute_sin) AS m11, CASE WHEN stddev_pop(minute_sin) <> 0 THEN stddev_pop(minute_sin) ELSE 1.0 END AS d11, avg(minute_cos) AS m12, CASE WHEN stddev_pop(minute_cos) <> 0 THEN stddev_pop(minute_cos) ELSE 1.0 END AS d12 FROM c WHERE date < TIMESTAMPTZ '2020-05-29 00:00:00+00' GROUP BY resolution)
SELECT pump_index, resolution, timezone('UTC', date) AS date, gt, [(std_rush_order - m1) / d1, (avg_rush_order - m2) / d2, (std_trades - m3) / d3, (std_volume - m4) / d4, (avg_volume - m5) / d5, (std_price - m6) / d6, (avg_price - m7) / d7, (avg_price_max - m8) / d8, (hour_sin - m9) / d9, (hour_cos - m10) / d10, (minute_sin - m11) / d11, (minute_cos - m12) / d12] AS z FROM c JOIN s USING (resolution)
