-- Trades in the 70 minutes up to each symbol's latest usable trade.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
lastms AS (SELECT symbol, max(ms) AS m FROM u GROUP BY symbol),
s AS (SELECT u.* FROM u JOIN lastms USING (symbol) WHERE ms > m - 70 * 60000 AND ms <= m)
SELECT symbol, trade_id, make_timestamp(ms * 1000) AS time, side, price, amount FROM s
