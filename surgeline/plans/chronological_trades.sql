-- The first 1000 usable trades in symbol, time and trade id order.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
)
SELECT row_number() OVER (ORDER BY symbol, ms, trade_id)::BIGINT AS rn, symbol, trade_id,
       make_timestamp(ms * 1000) AS time, side, price, amount
FROM u ORDER BY rn LIMIT 1000
