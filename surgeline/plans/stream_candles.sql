-- Streamed one-minute candles: minutes holding a trade, both sides.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
)
SELECT symbol, make_timestamp((ms - ms % 60000) * 1000) AS minute, arg_min(price, row(ms, trade_id)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, row(ms, trade_id)) AS close, sum(qv) AS volume,
       count(*)::BIGINT AS trades
FROM u GROUP BY symbol, ms - ms % 60000
