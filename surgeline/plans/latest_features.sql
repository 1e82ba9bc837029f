-- Live-profile features of each symbol's newest bucket, computed over every dense 5 s bar.
WITH ua AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
u AS (SELECT * FROM ua WHERE side = 'buy'),
m AS (SELECT symbol, ms - ms % 5000 AS b, ms, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT symbol, b, count(*) FILTER (WHERE n >= 2) AS rush FROM m GROUP BY ALL),
a AS (
    SELECT symbol, ms - ms % 5000 AS b, count(*) AS buys, sum(qv) AS qv, avg(price) AS mp, max(price) AS mx
    FROM u GROUP BY ALL
),
bars AS (SELECT * FROM a JOIN r USING (symbol, b)),
g AS (
    SELECT symbol, unnest(range(lo, hi + 5000, 5000)) AS b
    FROM (SELECT symbol, min(b) AS lo, max(b) AS hi FROM bars GROUP BY symbol)
),
d AS (
    SELECT g.symbol, g.b, coalesce(rush, 0) AS rush, coalesce(buys, 0) AS buys, coalesce(qv, 0.0) AS qv, mp, mx
    FROM g LEFT JOIN bars USING (symbol, b)
),
st AS (
    SELECT symbol, b,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(rush) OVER wn END AS s1,
        CASE WHEN count(*) OVER wn >= 700 THEN avg(rush) OVER wn END AS s2,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(buys) OVER wn END AS s3,
        CASE WHEN count(*) OVER wn >= 700 THEN stddev_samp(qv) OVER wn END AS s4,
        CASE WHEN count(*) OVER wn >= 700 THEN avg(qv) OVER wn END AS s5,
        CASE WHEN count(mp) OVER wn >= 700 THEN stddev_samp(mp) OVER wn END AS s6,
        CASE WHEN count(mp) OVER wp >= 10 THEN avg(mp) OVER wp END AS s7,
        CASE WHEN count(mx) OVER wp >= 10 THEN avg(mx) OVER wp END AS s8
    FROM d
    WINDOW wn AS (PARTITION BY symbol ORDER BY b ROWS BETWEEN 699 PRECEDING AND CURRENT ROW),
           wp AS (PARTITION BY symbol ORDER BY b ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
ff AS (
    SELECT symbol, b,
        last_value(s1 IGNORE NULLS) OVER wu AS f1, last_value(s2 IGNORE NULLS) OVER wu AS f2,
        last_value(s3 IGNORE NULLS) OVER wu AS f3, last_value(s4 IGNORE NULLS) OVER wu AS f4,
        last_value(s5 IGNORE NULLS) OVER wu AS f5, last_value(s6 IGNORE NULLS) OVER wu AS f6,
        last_value(s7 IGNORE NULLS) OVER wu AS f7, last_value(s8 IGNORE NULLS) OVER wu AS f8
    FROM st
    WINDOW wu AS (PARTITION BY symbol ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pr AS (
    SELECT *, lag(f1) OVER w AS p1, lag(f2) OVER w AS p2, lag(f3) OVER w AS p3, lag(f4) OVER w AS p4,
              lag(f5) OVER w AS p5, lag(f6) OVER w AS p6, lag(f7) OVER w AS p7, lag(f8) OVER w AS p8
    FROM ff WINDOW w AS (PARTITION BY symbol ORDER BY b)
),
newest AS (SELECT * FROM pr QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY b DESC) = 1),
clk AS (SELECT symbol, make_timestamp(max(ms) * 1000) AS t FROM ua GROUP BY symbol)
SELECT n.symbol, make_timestamp(b * 1000) AS date,
    coalesce(CASE WHEN f1 IS NULL OR p1 IS NULL THEN NULL WHEN p1 = 0 THEN CASE WHEN f1 > 0 THEN 'inf'::DOUBLE END ELSE f1 / p1 - 1 END, 0.0) AS std_rush_order,
    coalesce(CASE WHEN f2 IS NULL OR p2 IS NULL THEN NULL WHEN p2 = 0 THEN CASE WHEN f2 > 0 THEN 'inf'::DOUBLE END ELSE f2 / p2 - 1 END, 0.0) AS avg_rush_order,
    coalesce(CASE WHEN f3 IS NULL OR p3 IS NULL THEN NULL WHEN p3 = 0 THEN CASE WHEN f3 > 0 THEN 'inf'::DOUBLE END ELSE f3 / p3 - 1 END, 0.0) AS std_trades,
    coalesce(CASE WHEN f4 IS NULL OR p4 IS NULL THEN NULL WHEN p4 = 0 THEN CASE WHEN f4 > 0 THEN 'inf'::DOUBLE END ELSE f4 / p4 - 1 END, 0.0) AS std_volume,
    coalesce(CASE WHEN f5 IS NULL OR p5 IS NULL THEN NULL WHEN p5 = 0 THEN CASE WHEN f5 > 0 THEN 'inf'::DOUBLE END ELSE f5 / p5 - 1 END, 0.0) AS avg_volume,
    coalesce(CASE WHEN f6 IS NULL OR p6 IS NULL THEN NULL WHEN p6 = 0 THEN CASE WHEN f6 > 0 THEN 'inf'::DOUBLE END ELSE f6 / p6 - 1 END, 0.0) AS std_price,
    coalesce(CASE WHEN f7 IS NULL OR p7 IS NULL THEN NULL WHEN p7 = 0 THEN CASE WHEN f7 > 0 THEN 'inf'::DOUBLE END ELSE f7 / p7 - 1 END, 0.0) AS avg_price,
    coalesce(CASE WHEN f8 IS NULL OR p8 IS NULL THEN NULL WHEN p8 = 0 THEN CASE WHEN f8 > 0 THEN 'inf'::DOUBLE END ELSE f8 / p8 - 1 END, 0.0) AS avg_price_max,
    sin(2 * pi() * hour(t) / 23) AS hour_sin, cos(2 * pi() * hour(t) / 23) AS hour_cos,
    sin(2 * pi() * minute(t) / 59) AS minute_sin, cos(2 * pi() * minute(t) / 59) AS minute_cos
FROM newest n JOIN clk USING (symbol)
