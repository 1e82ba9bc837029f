-- The 15 symbols with most pump rows.
WITH c AS (SELECT symbol, count(*) AS pumps FROM feature_history WHERE gt = 1 GROUP BY symbol)
SELECT (row_number() OVER (ORDER BY pumps DESC, symbol))::INTEGER AS rank, symbol, pumps::BIGINT AS pumps
FROM c ORDER BY rank LIMIT 15
