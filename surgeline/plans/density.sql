-- Gaussian kernel density (Scott bandwidth) on 200 points per market feature and class.
WITH l AS (UNPIVOT (SELECT gt, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max FROM feature_history) ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max INTO NAME feature VALUE value),
f AS (SELECT * FROM l WHERE isfinite(value)),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM f GROUP BY feature),
g AS (
    SELECT feature, gt, count(*) AS n, stddev_samp(value) AS s FROM f GROUP BY ALL
    HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
x AS (SELECT feature, point, lo + point * (hi - lo) / 199 AS x FROM (SELECT feature, lo, hi, unnest(range(0, 200)) AS point FROM r))
SELECT g.feature, g.gt, x.point::INTEGER AS point, x.x,
       avg(exp(-0.5 * pow((x.x - f.value) / (g.s * pow(g.n, -0.2)), 2)) / sqrt(2 * pi()) / (g.s * pow(g.n, -0.2))) AS density
FROM g JOIN x USING (feature) JOIN f ON f.feature = g.feature AND f.gt = g.gt
GROUP BY ALL
