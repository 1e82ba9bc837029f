-- Labelled offline features of registered episodes at 5 s (700 bars), 15 s and 25 s (900 bars).
WITH n0 AS (SELECT DISTINCT file_name FROM trades),
n1 AS (
    SELECT file_name, regexp_matches(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$') AS ok,
           regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 1) AS coin,
           regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 2) AS date_text,
           regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 3) || ':' || regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 4) AS hour_text,
           try_strptime(regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 2) || ' ' || regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 3) || ':'
                        || regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 4), '%Y-%m-%d %H:%M') AS et
    FROM n0
),
n AS (
    SELECT file_name, CASE WHEN ok AND et IS NOT NULL THEN coin END AS coin,
           CASE WHEN ok AND et IS NOT NULL THEN et END AS event_time, date_text, hour_text
    FROM n1
),
ep0 AS (
    SELECT n.* FROM n
    WHERE n.event_time IS NOT NULL AND EXISTS (
        SELECT 1 FROM pump_events p
        WHERE p.exchange = 'binance' AND p.symbol = n.coin AND p.date = n.date_text AND p.hour = n.hour_text)
),
ep AS (SELECT *, (row_number() OVER (ORDER BY event_time, coin, file_name) - 1)::INTEGER AS pump_index FROM ep0),
res AS (SELECT * FROM (VALUES ('5s', 5000), ('15s', 15000), ('25s', 25000)) AS t(resolution, w)),
u AS (
    SELECT DISTINCT ON (file_name, trade_id) file_name, trade_id, "timestamp" AS ms, price, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side = 'buy'
      AND file_name IN (SELECT file_name FROM ep)
),
per_ms AS (
    SELECT resolution, file_name, ms - ms % w AS b, ms, count(*) AS n, sum(price) AS ps, max(price) AS mx, sum(qv) AS qv
    FROM u CROSS JOIN res GROUP BY ALL
),
bars AS (
    SELECT resolution, file_name, b, sum(n) AS buys, count(*) FILTER (WHERE n >= 2) AS rush, sum(qv) AS vol,
           sum(ps) / sum(n) AS mean_price, max(mx) AS max_price
    FROM per_ms GROUP BY ALL
),
st0 AS (
    SELECT resolution, file_name, b,
        count(*) OVER w7 AS c7, count(*) OVER w9 AS c9,
        stddev_samp(rush) OVER w7 AS a1, avg(rush) OVER w7 AS a2, stddev_samp(buys) OVER w7 AS a3,
        stddev_samp(vol) OVER w7 AS a4, avg(vol) OVER w7 AS a5, stddev_samp(mean_price) OVER w7 AS a6,
        stddev_samp(rush) OVER w9 AS b1, avg(rush) OVER w9 AS b2, stddev_samp(buys) OVER w9 AS b3,
        stddev_samp(vol) OVER w9 AS b4, avg(vol) OVER w9 AS b5, stddev_samp(mean_price) OVER w9 AS b6,
        CASE WHEN count(*) OVER wp >= 10 THEN avg(mean_price) OVER wp END AS s7,
        CASE WHEN count(*) OVER wp >= 10 THEN avg(max_price) OVER wp END AS s8
    FROM bars
    WINDOW w7 AS (PARTITION BY resolution, file_name ORDER BY b ROWS BETWEEN 699 PRECEDING AND CURRENT ROW),
           w9 AS (PARTITION BY resolution, file_name ORDER BY b ROWS BETWEEN 899 PRECEDING AND CURRENT ROW),
           wp AS (PARTITION BY resolution, file_name ORDER BY b ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
st AS (
    SELECT resolution, file_name, b, s7, s8,
        CASE WHEN resolution = '5s' THEN CASE WHEN c7 >= 700 THEN a1 END ELSE CASE WHEN c9 >= 900 THEN b1 END END AS s1,
        CASE WHEN resolution = '5s' THEN CASE WHEN c7 >= 700 THEN a2 END ELSE CASE WHEN c9 >= 900 THEN b2 END END AS s2,
        CASE WHEN resolution = '5s' THEN CASE WHEN c7 >= 700 THEN a3 END ELSE CASE WHEN c9 >= 900 THEN b3 END END AS s3,
        CASE WHEN resolution = '5s' THEN CASE WHEN c7 >= 700 THEN a4 END ELSE CASE WHEN c9 >= 900 THEN b4 END END AS s4,
        CASE WHEN resolution = '5s' THEN CASE WHEN c7 >= 700 THEN a5 END ELSE CASE WHEN c9 >= 900 THEN b5 END END AS s5,
        CASE WHEN resolution = '5s' THEN CASE WHEN c7 >= 700 THEN a6 END ELSE CASE WHEN c9 >= 900 THEN b6 END END AS s6
    FROM st0
),
pr AS (
    SELECT *, lag(s1) OVER w AS p1, lag(s2) OVER w AS p2, lag(s3) OVER w AS p3, lag(s4) OVER w AS p4,
              lag(s5) OVER w AS p5, lag(s6) OVER w AS p6, lag(s7) OVER w AS p7, lag(s8) OVER w AS p8
    FROM st WINDOW w AS (PARTITION BY resolution, file_name ORDER BY b)
),
ch AS (
    SELECT resolution, file_name, b, make_timestamp(b * 1000) AS date,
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
SELECT ch.resolution, ch.date, ep.pump_index, std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume,
       std_price, avg_price, avg_price_max,
       sin(2 * pi() * hour(ch.date) / 23) AS hour_sin, cos(2 * pi() * hour(ch.date) / 23) AS hour_cos,
       sin(2 * pi() * minute(ch.date) / 59) AS minute_sin, cos(2 * pi() * minute(ch.date) / 59) AS minute_cos,
       ep.coin AS symbol,
       CASE WHEN epoch_ms(ep.event_time) >= ch.b AND epoch_ms(ep.event_time) < ch.b + res.w THEN 1 ELSE 0 END AS gt
FROM ch JOIN ep USING (file_name) JOIN res USING (resolution)
WHERE std_rush_order IS NOT NULL AND avg_rush_order IS NOT NULL AND std_trades IS NOT NULL
  AND std_volume IS NOT NULL AND avg_volume IS NOT NULL AND std_price IS NOT NULL
  AND avg_price IS NOT NULL AND avg_price_max IS NOT NULL
  AND ch.date >= ep.event_time - INTERVAL 24 HOURS AND ch.date <= ep.event_time + INTERVAL 24 HOURS
