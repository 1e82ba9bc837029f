-- Raw trades in each buffer against each detector's need.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
lastms AS (SELECT symbol, max(ms) AS m FROM u GROUP BY symbol),
s AS (SELECT u.* FROM u JOIN lastms USING (symbol) WHERE ms > m - 70 * 60000 AND ms <= m),
h AS (SELECT symbol, count(*) AS have FROM s GROUP BY symbol),
d AS (SELECT * FROM (VALUES ('5s', 700), ('25s', 4500)) AS t(resolution, required))
SELECT symbol, resolution, have::BIGINT AS have, required::BIGINT AS required, have >= required AS ready,
       CASE WHEN have >= required THEN 100 ELSE floor(100 * have / required)::INTEGER END AS progress
FROM h CROSS JOIN d
