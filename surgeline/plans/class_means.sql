-- Mean of finite market-feature values per resolution and class.
WITH l AS (UNPIVOT (SELECT resolution, gt, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max FROM feature_history) ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max INTO NAME feature VALUE value)
SELECT resolution, gt, feature, count(*) FILTER (WHERE isfinite(value))::BIGINT AS n,
       count(*) FILTER (WHERE NOT isfinite(value))::BIGINT AS non_finite, avg(value) FILTER (WHERE isfinite(value)) AS mean
FROM l GROUP BY ALL
