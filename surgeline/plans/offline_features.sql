-- Offline features: 5 s buy bars per trade file, 700-bar frames, 10-bar price means.
WITH u AS (
    SELECT DISTINCT ON (file_name, trade_id)
        file_name, trade_id, "timestamp" AS ms, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side = 'buy'
),
per_ms AS (
    SELECT file_name, ms - ms % 5000 AS b, ms, count(*) AS n, sum(price) AS ps, max(price) AS mx, sum(qv) AS qv
    FROM u GROUP BY ALL
),
bars AS (
    SELECT file_name, b, sum(n) AS buys, count(*) FILTER (WHERE n >= 2) AS rush, sum(qv) AS vol,
           sum(ps) / sum(n) AS mean_price, max(mx) AS max_price
    FROM per_ms GROUP BY ALL
),
st AS (
    SELECT file_name, b,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(rush) OVER wn END AS s1,
        CASE WHEN count(*) OVER wn >= 700 THEN avg(rush) OVER wn END AS s2,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(buys) OVER wn END AS s3,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(vol) OVER wn END AS s4,
        CASE WHEN count(*) OVER wn >= 700 THEN avg(vol) OVER wn END AS s5,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(mean_price) OVER wn END AS s6,
        CASE WHEN count(*) OVER wp >= 10 THEN avg(mean_price) OVER wp END AS s7,
        CASE WHEN count(*) OVER wp >= 10 THEN avg(max_price) OVER wp END AS s8
    FROM bars
    WINDOW wn AS (PARTITION BY file_name ORDER BY b ROWS BETWEEN 699 PRECEDING AND CURRENT ROW),
           wp AS (PARTITION BY file_name ORDER BY b ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
pr AS (
    SELECT *,
        lag(s1) OVER w AS p1, lag(s2) OVER w AS p2, lag(s3) OVER w AS p3, lag(s4) OVER w AS p4,
        lag(s5) OVER w AS p5, lag(s6) OVER w AS p6, lag(s7) OVER w AS p7, lag(s8) OVER w AS p8
    FROM st WINDOW w AS (PARTITION BY file_name ORDER BY b)
),
ch AS (
    SELECT file_name, make_timestamp(b * 1000) AS date,
        CASE WHEN s1 IS NULL OR p1 IS NULL THEN NULL WHEN p1 = 0 THEN CASE WHEN s1 > 0 THEN 'inf'::DOUBLE END ELSE s1 / p1 - 1 END AS std_rush_order,
        CASE WHEN s2 IS NULL OR p2 IS NULL THEN NULL WHEN p2 = 0 THEN CASE WHEN s2 > 0 THEN 'inf'::DOUBLE END ELSE s2 / p2 - 1 END AS avg_rush_order,
        CASE WHEN s3 IS NULL OR p3 IS NULL THEN NULL WHEN p3 = 0 THEN CASE WHEN s3 > 0 THEN 'inf'::DOUBLE END ELSE s3 / p3 - 1 END AS std_trades,
        CASE WHEN s4 IS NULL OR p4 IS NULL THEN NULL WHEN p4 = 0 THEN CASE WHEN s4 > 0 THEN 'inf'::DOUBLE END ELSE s4 / p4 - 1 END AS std_volume,
        CASE WHEN s5 IS NULL OR p5 IS NULL THEN NULL WHEN p5 = 0 THEN CASE WHEN s5 > 0 THEN 'inf'::DOUBLE END ELSE s5 / p5 - 1 END AS avg_volume,
        CASE WHEN s6 IS NULL OR p6 IS NULL THEN NULL WHEN p6 = 0 THEN CASE WHEN s6 > 0 THEN 'inf'::DOUBLE END ELSE s6 / p6 - 1 END AS std_price,
        CASE WHEN s7 IS NULL OR p7 IS NULL THEN NULL WHEN p7 = 0 THEN CASE WHEN s7 > 0 THEN 'inf'::DOUBLE END ELSE s7 / p7 - 1 END AS avg_price,
        CASE WHEN s8 IS NULL OR p8 IS NULL THEN NULL WHEN p8 = 0 THEN CASE WHEN s8 > 0 THEN 'inf'::DOUBLE END ELSE s8 / p8 - 1 END AS avg_price_max
    FROM pr
)
SELECT file_name, date, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price,
       avg_price, avg_price_max,
       sin(2 * pi() * hour(date) / 23) AS hour_sin, cos(2 * pi() * hour(date) / 23) AS hour_cos,
       sin(2 * pi() * minute(date) / 59) AS minute_sin, cos(2 * pi() * minute(date) / 59) AS minute_cos
FROM ch
WHERE std_rush_order IS NOT NULL AND avg_rush_order IS NOT NULL AND std_trades IS NOT NULL
  AND std_volume IS NOT NULL AND avg_volume IS NOT NULL AND std_price IS NOT NULL
  AND avg_price IS NOT NULL AND avg_price_max IS NOT NULL
