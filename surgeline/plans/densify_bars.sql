-- Dense five-second buy bars between each symbol's first and last bar.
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
)
SELECT g.symbol, make_timestamp(g.b * 1000) AS date, coalesce(buys, 0)::BIGINT AS buys,
       coalesce(rush, 0)::BIGINT AS rush, coalesce(qv, 0.0) AS quote_volume, coalesce(amt, 0.0) AS amount,
       mp AS mean_price, mx AS max_price
FROM g LEFT JOIN bars USING (symbol, b)
