-- Pairs of stored files sharing (symbol, trade_id).
WITH f AS (SELECT symbol, trade_id, file_name, min("timestamp") AS lo, max("timestamp") AS hi FROM trades GROUP BY ALL)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(DISTINCT a.trade_id)::BIGINT AS shared,
       make_timestamp(min(least(a.lo, b.lo)) * 1000) AS first_time, make_timestamp(max(greatest(a.hi, b.hi)) * 1000) AS last_time
FROM f a JOIN f b ON a.symbol = b.symbol AND a.trade_id = b.trade_id AND a.file_name < b.file_name
GROUP BY ALL
