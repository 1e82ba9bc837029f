-- Marker size per stored trade.
WITH u AS (
    SELECT DISTINCT ON (file_name, trade_id) file_name, trade_id, amount
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
)
SELECT file_name, trade_id, least(greatest(amount, 0.0), 1.0) * 10 + 2 AS intensity FROM u
