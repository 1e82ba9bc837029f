-- Pearson correlation of every feature pair over rows where both are finite.
WITH r AS (SELECT row_number() OVER () AS rid, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max, hour_sin, hour_cos, minute_sin, minute_cos FROM feature_history),
l AS (UNPIVOT r ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max, hour_sin, hour_cos, minute_sin, minute_cos INTO NAME feature VALUE value),
pos AS (SELECT * FROM (VALUES ('std_rush_order', 1), ('avg_rush_order', 2), ('std_trades', 3), ('std_volume', 4), ('avg_volume', 5), ('std_price', 6), ('avg_price', 7), ('avg_price_max', 8), ('hour_sin', 9), ('hour_cos', 10), ('minute_sin', 11), ('minute_cos', 12)) AS t(feature, p)),
lp AS (SELECT l.rid, l.feature, l.value, pos.p FROM l JOIN pos USING (feature)),
pr AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM lp a JOIN lp b ON a.rid = b.rid AND a.p < b.p
    WHERE isfinite(a.value) AND isfinite(b.value)
),
s AS (
    SELECT feature_a, feature_b, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sa, stddev_samp(y) AS sb
    FROM pr GROUP BY ALL
),
ap AS (SELECT a.feature AS feature_a, b.feature AS feature_b FROM pos a JOIN pos b ON a.p < b.p),
rr AS (
    SELECT ap.feature_a, ap.feature_b, coalesce(n, 0)::BIGINT AS n,
           CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN c / (sa * sb) END AS r
    FROM ap LEFT JOIN s USING (feature_a, feature_b)
)
SELECT feature_a, feature_b, n, r, coalesce(abs(r) > 0.95, false) AS high FROM rr
