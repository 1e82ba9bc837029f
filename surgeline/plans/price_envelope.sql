-- Time range and 1%-padded price range of each cursor's trades.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
p AS (
    SELECT c.cursor_id, u.trade_id, make_timestamp(u.ms * 1000) AS time, u.side, u.price, u.amount
    FROM view_cursors c JOIN u ON u.symbol = c.symbol || '/BTC'
     AND u.ms BETWEEN epoch_ms(c.cursor_time) - c.width_minutes * 30000 AND epoch_ms(c.cursor_time) + c.width_minutes * 30000
)
SELECT cursor_id, min(time) AS first_time, max(time) AS last_time, min(price) * 0.99 AS low,
       max(price) * 1.01 AS high, count(*)::BIGINT AS trades
FROM p GROUP BY cursor_id
