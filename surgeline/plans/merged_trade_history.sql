-- Every trade of the stored files and the live feed, with the values of the row that comes first.
WITH a AS (
    SELECT symbol, trade_id, "timestamp" AS ms, side, price, amount, 0 AS feed, file_name, NULL AS received_at, NULL AS row_id FROM trades
    UNION ALL
    SELECT symbol, trade_id, "timestamp", side, price, amount, 1, NULL, received_at, row_id FROM live_polls
),
u AS (SELECT * FROM a WHERE ms IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')),
f AS (SELECT DISTINCT ON (symbol, trade_id) * FROM u ORDER BY symbol, trade_id, feed, file_name, received_at, row_id)
SELECT f.symbol, f.trade_id, make_timestamp(any_value(f.ms) * 1000) AS time, any_value(f.side) AS side, any_value(f.price) AS price,
    any_value(f.amount) AS amount, any_value(f.price * f.amount) AS quote_volume,
    CASE WHEN max(u.feed) = 0 THEN 'stored' WHEN min(u.feed) = 1 THEN 'live' ELSE 'both' END AS source,
    bool_or(u.ms <> f.ms OR u.side <> f.side OR u.price <> f.price OR u.amount <> f.amount) AS conflict
FROM f JOIN u ON u.symbol = f.symbol AND u.trade_id = f.trade_id
GROUP BY f.symbol, f.trade_id
