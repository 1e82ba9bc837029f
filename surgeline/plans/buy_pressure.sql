-- Buy share of quote volume in the retention horizon.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
lastms AS (SELECT symbol, max(ms) AS m FROM u GROUP BY symbol),
s AS (SELECT u.* FROM u JOIN lastms USING (symbol) WHERE ms > m - 70 * 60000 AND ms <= m),
v AS (
    SELECT symbol, coalesce(sum(qv) FILTER (WHERE side = 'buy'), 0.0) AS bv, coalesce(sum(qv), 0.0) AS tv
    FROM s GROUP BY symbol
)
SELECT symbol, bv AS buy_volume, tv AS total_volume, CASE WHEN tv > 0 THEN 100.0 * bv / tv ELSE 0.0 END AS buy_pct
FROM v
