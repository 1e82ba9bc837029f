-- The 10 symbols with most rows.
WITH c AS (SELECT symbol, count(*) AS rows FROM feature_history GROUP BY symbol)
SELECT (row_number() OVER (ORDER BY rows DESC, symbol))::INTEGER AS rank, symbol, rows::BIGINT AS rows
FROM c ORDER BY rank LIMIT 10
