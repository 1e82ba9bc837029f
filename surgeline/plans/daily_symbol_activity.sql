-- Daily trading and rush-order screen per symbol.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
m AS (SELECT symbol, ms, count(*) FILTER (WHERE side = 'buy') AS nb FROM u GROUP BY ALL),
d AS (
    SELECT symbol, make_timestamp(ms * 1000)::DATE AS day, count(*) AS trades,
           count(*) FILTER (WHERE side = 'buy') AS buys, sum(qv) AS qv, sum(qv) FILTER (WHERE side = 'buy') AS bqv,
           min(price) AS low, max(price) AS high
    FROM u GROUP BY ALL
),
r AS (SELECT symbol, make_timestamp(ms * 1000)::DATE AS day, count(*) FILTER (WHERE nb >= 2) AS rush_ms FROM m GROUP BY ALL)
SELECT d.symbol, d.day, trades::BIGINT AS trades, buys::BIGINT AS buys, rush_ms::BIGINT AS rush_ms, qv AS quote_volume,
       CASE WHEN qv <> 0 THEN coalesce(bqv, 0.0) / qv END AS buy_share, low, high
FROM d JOIN r USING (symbol, day)
