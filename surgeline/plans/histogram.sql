-- Fifty equal-width bins per market feature over the table's finite range.
WITH l AS (UNPIVOT (SELECT resolution, gt, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max FROM feature_history) ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max INTO NAME feature VALUE value),
f AS (SELECT * FROM l WHERE isfinite(value)),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM f GROUP BY feature),
b AS (
    SELECT f.feature, f.resolution, f.gt, r.lo, r.hi,
           CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((f.value - r.lo) / ((r.hi - r.lo) / 50)), 49)::INTEGER END AS bin
    FROM f JOIN r USING (feature)
)
SELECT feature, resolution, gt, bin, lo + bin * ((hi - lo) / 50) AS "left", lo + (bin + 1) * ((hi - lo) / 50) AS "right",
       count(*)::BIGINT AS count
FROM b GROUP BY ALL
