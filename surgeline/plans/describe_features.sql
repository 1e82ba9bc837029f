-- Summary statistics of finite feature values per resolution.
WITH l AS (UNPIVOT (SELECT resolution, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max, hour_sin, hour_cos, minute_sin, minute_cos FROM feature_history) ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max, hour_sin, hour_cos, minute_sin, minute_cos INTO NAME feature VALUE value),
v AS (SELECT *, CASE WHEN isfinite(value) THEN value END AS v FROM l)
SELECT resolution, feature, count(v)::BIGINT AS count, count(*) FILTER (WHERE NOT isfinite(value))::BIGINT AS non_finite,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM v GROUP BY ALL
