-- Relative change of the forward-filled mean price over dense bars.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side = 'buy'
),
m AS (SELECT symbol, ms - ms % 5000 AS b, ms, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT symbol, b, count(*) FILTER (WHERE n >= 2) AS rush FROM m GROUP BY ALL),
a AS (
    SELECT symbol, ms - ms % 5000 AS b, count(*) AS buys, sum(qv) AS qv, sum(amount) AS amt,
           avg(price) AS mp, max(price) AS mx
    FROM u GROUP BY ALL
),
bars AS (SELECT * FROM a JOIN r USING (symbol, b)),
g AS (
    SELECT symbol, unnest(range(lo, hi + 5000, 5000)) AS b
    FROM (SELECT symbol, min(b) AS lo, max(b) AS hi FROM bars GROUP BY symbol)
),
d AS (SELECT g.symbol, g.b, mp FROM g LEFT JOIN bars USING (symbol, b)),
f AS (
    SELECT symbol, b,
           last_value(mp IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM d
),
l AS (SELECT symbol, b, p, lag(p) OVER (PARTITION BY symbol ORDER BY b) AS pp FROM f)
SELECT symbol, make_timestamp(b * 1000) AS date,
       CASE WHEN p IS NULL OR pp IS NULL THEN NULL WHEN pp = 0 THEN CASE WHEN p > 0 THEN 'inf'::DOUBLE END
            ELSE p / pp - 1 END AS price_change
FROM l
