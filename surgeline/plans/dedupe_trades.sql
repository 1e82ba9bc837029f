-- One usable trade per (symbol, time, price, amount); the smallest trade id survives.
WITH u AS (
    SELECT * FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
)
SELECT symbol, make_timestamp("timestamp" * 1000) AS time, price, amount, min(trade_id) AS trade_id,
       arg_min(side, trade_id) AS side
FROM u GROUP BY symbol, "timestamp", price, amount
