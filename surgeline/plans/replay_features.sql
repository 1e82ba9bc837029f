-- Replay-profile features for every dense 5 s bar of every replay file.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM replay_lines),
f AS (
    SELECT file_name, line_no, body, trim(string_split(body, ',')[1]) AS ts, trim(string_split(body, ',')[2]) AS side,
           TRY_CAST(trim(string_split(body, ',')[3]) AS DOUBLE) AS pr, TRY_CAST(trim(string_split(body, ',')[4]) AS DOUBLE) AS am
    FROM l
),
k AS (
    SELECT * FROM f
    WHERE line_no <> 1 AND NOT starts_with(body, '#') AND body <> '' AND regexp_matches(ts, '^[0-9]+$')
      AND TRY_CAST(ts AS BIGINT) IS NOT NULL
),
v AS (
    SELECT file_name, line_no, nullif(regexp_extract(file_name, '^replay[_ ]([^_ ]+)', 1), '') AS symbol,
           TRY_CAST(ts AS BIGINT) AS ms, side,
           CASE WHEN isnan(pr) THEN NULL ELSE pr END AS price, CASE WHEN isnan(am) THEN NULL ELSE am END AS amount
    FROM k
),
bu AS (SELECT * FROM v WHERE side = 'buy'),
m AS (SELECT file_name, ms - ms % 5000 AS b, ms, count(*) AS n FROM bu GROUP BY ALL),
r AS (SELECT file_name, b, count(*) FILTER (WHERE n >= 2) AS rush FROM m GROUP BY ALL),
a AS (
    SELECT file_name, ms - ms % 5000 AS b, count(*) AS buys, sum(amount) AS vol, avg(price) AS mp, max(price) AS mx
    FROM bu GROUP BY ALL
),
bars AS (SELECT * FROM a JOIN r USING (file_name, b)),
g AS (
    SELECT file_name, unnest(range(lo, hi + 5000, 5000)) AS b
    FROM (SELECT file_name, min(b) AS lo, max(b) AS hi FROM bars GROUP BY file_name)
),
d AS (
    SELECT g.file_name, g.b, coalesce(rush, 0) AS rush, coalesce(buys, 0) AS buys,
           CASE WHEN bars.b IS NULL THEN 0.0 ELSE vol END AS vol, mp, mx
    FROM g LEFT JOIN bars USING (file_name, b)
),
st AS (
    SELECT file_name, b,
        stddev_samp(rush) OVER wn AS s1, avg(rush) OVER wn AS s2, stddev_samp(buys) OVER wn AS s3,
        stddev_samp(vol) OVER wn AS s4, avg(vol) OVER wn AS s5, stddev_samp(mp) OVER wn AS s6,
        avg(mp) OVER wp AS s7, avg(mx) OVER wp AS s8
    FROM d
    WINDOW wn AS (PARTITION BY file_name ORDER BY b ROWS BETWEEN 699 PRECEDING AND CURRENT ROW),
           wp AS (PARTITION BY file_name ORDER BY b ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
pr AS (
    SELECT *, lag(s1) OVER w AS p1, lag(s2) OVER w AS p2, lag(s3) OVER w AS p3, lag(s4) OVER w AS p4,
              lag(s5) OVER w AS p5, lag(s6) OVER w AS p6, lag(s7) OVER w AS p7, lag(s8) OVER w AS p8
    FROM st WINDOW w AS (PARTITION BY file_name ORDER BY b)
)
SELECT file_name, make_timestamp(b * 1000) AS date,
    CASE WHEN s1 IS NULL OR p1 IS NULL THEN 0.0 WHEN p1 = 0 THEN CASE WHEN s1 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s1 / p1 - 1) THEN s1 / p1 - 1 ELSE 0.0 END AS std_rush_order,
    CASE WHEN s2 IS NULL OR p2 IS NULL THEN 0.0 WHEN p2 = 0 THEN CASE WHEN s2 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s2 / p2 - 1) THEN s2 / p2 - 1 ELSE 0.0 END AS avg_rush_order,
    CASE WHEN s3 IS NULL OR p3 IS NULL THEN 0.0 WHEN p3 = 0 THEN CASE WHEN s3 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s3 / p3 - 1) THEN s3 / p3 - 1 ELSE 0.0 END AS std_trades,
    CASE WHEN s4 IS NULL OR p4 IS NULL THEN 0.0 WHEN p4 = 0 THEN CASE WHEN s4 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s4 / p4 - 1) THEN s4 / p4 - 1 ELSE 0.0 END AS std_volume,
    CASE WHEN s5 IS NULL OR p5 IS NULL THEN 0.0 WHEN p5 = 0 THEN CASE WHEN s5 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s5 / p5 - 1) THEN s5 / p5 - 1 ELSE 0.0 END AS avg_volume,
    CASE WHEN s6 IS NULL OR p6 IS NULL THEN 0.0 WHEN p6 = 0 THEN CASE WHEN s6 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s6 / p6 - 1) THEN s6 / p6 - 1 ELSE 0.0 END AS std_price,
    CASE WHEN s7 IS NULL OR p7 IS NULL THEN 0.0 WHEN p7 = 0 THEN CASE WHEN s7 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s7 / p7 - 1) THEN s7 / p7 - 1 ELSE 0.0 END AS avg_price,
    CASE WHEN s8 IS NULL OR p8 IS NULL THEN 0.0 WHEN p8 = 0 THEN CASE WHEN s8 > 0 THEN 0.0 ELSE 0.0 END WHEN isfinite(s8 / p8 - 1) THEN s8 / p8 - 1 ELSE 0.0 END AS avg_price_max,
    sin(2 * pi() * hour(make_timestamp(b * 1000)) / 23) AS hour_sin, cos(2 * pi() * hour(make_timestamp(b * 1000)) / 23) AS hour_cos,
    sin(2 * pi() * minute(make_timestamp(b * 1000)) / 59) AS minute_sin, cos(2 * pi() * minute(make_timestamp(b * 1000)) / 59) AS minute_cos
FROM pr
