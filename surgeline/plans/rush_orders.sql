-- Rush orders: per symbol and 5 s bucket, buys and milliseconds holding two or more buys.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side = 'buy'
),
m AS (SELECT symbol, ms - ms % 5000 AS b, ms, count(*) AS n FROM u GROUP BY ALL)
SELECT symbol, make_timestamp(b * 1000) AS date, sum(n)::BIGINT AS buys,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS rush
FROM m GROUP BY symbol, b
