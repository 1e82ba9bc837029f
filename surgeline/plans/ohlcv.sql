-- One-minute candles over both sides, empty minutes included.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
c AS (
    SELECT symbol, ms - ms % 60000 AS b, arg_min(price, row(ms, trade_id)) AS o, max(price) AS h,
           min(price) AS l, arg_max(price, row(ms, trade_id)) AS c, sum(qv) AS v, count(*) AS n
    FROM u GROUP BY ALL
),
g AS (
    SELECT symbol, unnest(range(lo, hi + 60000, 60000)) AS b
    FROM (SELECT symbol, min(b) AS lo, max(b) AS hi FROM c GROUP BY symbol)
)
SELECT g.symbol, make_timestamp(g.b * 1000) AS minute, o AS open, h AS high, l AS low, c AS close,
       coalesce(v, 0.0) AS volume, coalesce(n, 0)::BIGINT AS trades
FROM g LEFT JOIN c USING (symbol, b)
