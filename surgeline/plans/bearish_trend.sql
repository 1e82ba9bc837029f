-- Latest 100 prices against the retention-horizon mean.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
lastms AS (SELECT symbol, max(ms) AS m FROM u GROUP BY symbol),
s AS (SELECT u.* FROM u JOIN lastms USING (symbol) WHERE ms > m - 70 * 60000 AND ms <= m),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ms DESC, trade_id DESC) AS rn FROM s)
SELECT symbol, count(*)::BIGINT AS trades, avg(price) AS overall_mean,
       CASE WHEN count(*) >= 100 THEN avg(price) FILTER (WHERE rn <= 100) END AS recent_mean,
       CASE WHEN count(*) >= 100 THEN avg(price) FILTER (WHERE rn <= 100) < avg(price) ELSE false END AS bearish
FROM r GROUP BY symbol
