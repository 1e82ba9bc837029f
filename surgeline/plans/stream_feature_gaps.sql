-- Buckets holding trades that every poll delivered behind its watermark.
WITH p AS (
    SELECT DISTINCT received_at, symbol, trade_id, "timestamp" AS ms FROM live_polls
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND amount IS NOT NULL AND NOT isnan(amount) AND side IN ('buy', 'sell')
),
w AS (
    SELECT received_at, max(max(ms)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS mark
    FROM p GROUP BY received_at
),
t AS (
    SELECT symbol, trade_id, ms, ms - ms % 5000 AS b, bool_and(coalesce(ms < mark, false)) AS late
    FROM p JOIN w USING (received_at) GROUP BY ALL
),
s AS (
    SELECT DISTINCT symbol, trade_id, "timestamp" AS ms, "timestamp" - "timestamp" % 5000 AS b FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND amount IS NOT NULL AND NOT isnan(amount) AND side IN ('buy', 'sell')
),
k AS (SELECT symbol, b, count(*) AS stored FROM s GROUP BY ALL)
SELECT t.symbol, make_timestamp(t.b * 1000) AS date, count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late,
    coalesce(any_value(k.stored), 0) AS stored, count(*) FILTER (WHERE late AND s.ms IS NULL) AS unstored
FROM t LEFT JOIN s USING (symbol, trade_id, ms) LEFT JOIN k ON k.symbol = t.symbol AND k.b = t.b
GROUP BY t.symbol, t.b HAVING count(*) FILTER (WHERE late) > 0
