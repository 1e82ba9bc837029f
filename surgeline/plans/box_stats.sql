-- Box-plot statistics of finite market-feature values by resolution and class.
WITH l AS (UNPIVOT (SELECT resolution, gt, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max FROM feature_history) ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max INTO NAME feature VALUE value),
f AS (SELECT * FROM l WHERE isfinite(value)),
q AS (
    SELECT resolution, gt, feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM f GROUP BY ALL
),
j AS (
    SELECT f.*, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
    FROM f JOIN q USING (resolution, gt, feature)
),
w AS (
    SELECT resolution, gt, feature, min(value) FILTER (WHERE value >= lo AND value <= hi) AS whisker_low,
           max(value) FILTER (WHERE value >= lo AND value <= hi) AS whisker_high,
           count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
    FROM j GROUP BY ALL
)
SELECT resolution, gt, feature, n::BIGINT AS n, q1, median, q3, whisker_low, whisker_high, outliers::BIGINT AS outliers
FROM q JOIN w USING (resolution, gt, feature)
