-- Latest trade per symbol.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
)
SELECT symbol, make_timestamp(max(ms) * 1000) AS last_time, arg_max(price, row(ms, trade_id)) AS last_price,
       count(*)::BIGINT AS trades
FROM u GROUP BY symbol
