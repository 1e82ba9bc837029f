-- Detection gate per symbol.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
lastms AS (SELECT symbol, max(ms) AS m FROM u GROUP BY symbol),
s AS (SELECT u.* FROM u JOIN lastms USING (symbol) WHERE ms > m - 70 * 60000 AND ms <= m),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ms DESC, trade_id DESC) AS rn FROM s),
t AS (
    SELECT symbol,
           CASE WHEN count(*) >= 100 THEN avg(price) FILTER (WHERE rn <= 100) < avg(price) ELSE false END AS bearish,
           coalesce(sum(qv) FILTER (WHERE side = 'buy'), 0.0) AS bv, coalesce(sum(qv), 0.0) AS tv
    FROM r GROUP BY symbol
),
p AS (SELECT symbol, bearish, CASE WHEN tv > 0 THEN 100.0 * bv / tv ELSE 0.0 END AS buy_pct FROM t)
SELECT symbol, bearish, buy_pct,
       CASE WHEN bearish THEN 'bearish' WHEN buy_pct < 40 THEN 'low_buy_pressure' ELSE 'open' END AS gate
FROM p
