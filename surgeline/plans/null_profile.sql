-- Null and non-null counts of every trade column.
SELECT column_name, data_type, rows::BIGINT AS rows, non_null::BIGINT AS non_null, (rows - non_null)::BIGINT AS nulls FROM (
    SELECT 'trade_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("trade_id") AS non_null FROM trades
    UNION ALL
    SELECT 'file_name' AS column_name, 'string' AS data_type, count(*) AS rows, count("file_name") AS non_null FROM trades
    UNION ALL
    SELECT 'symbol' AS column_name, 'string' AS data_type, count(*) AS rows, count("symbol") AS non_null FROM trades
    UNION ALL
    SELECT 'timestamp' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("timestamp") AS non_null FROM trades
    UNION ALL
    SELECT 'datetime' AS column_name, 'string' AS data_type, count(*) AS rows, count("datetime") AS non_null FROM trades
    UNION ALL
    SELECT 'side' AS column_name, 'string' AS data_type, count(*) AS rows, count("side") AS non_null FROM trades
    UNION ALL
    SELECT 'price' AS column_name, 'double' AS data_type, count(*) AS rows, count("price") AS non_null FROM trades
    UNION ALL
    SELECT 'amount' AS column_name, 'double' AS data_type, count(*) AS rows, count("amount") AS non_null FROM trades
    UNION ALL
    SELECT 'btc_volume' AS column_name, 'double' AS data_type, count(*) AS rows, count("btc_volume") AS non_null FROM trades
)
