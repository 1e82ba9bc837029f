-- Planned ranges whose file is not stored, plain or gzip.
WITH e AS (
    SELECT DISTINCT symbol, try_strptime(date || ' ' || hour, '%Y-%m-%d %H:%M') AS event_time
    FROM pump_events WHERE exchange = 'binance'
),
plan AS (
    SELECT symbol, event_time, epoch_ms(event_time) - 12 * 86400000 AS start_ms,
           epoch_ms(event_time) + 7 * 86400000 AS end_ms,
           symbol || '_' || strftime(event_time, '%Y-%m-%d %H.%M') || '.csv' AS file_name
    FROM e WHERE event_time IS NOT NULL AND symbol IS NOT NULL
),
s AS (SELECT DISTINCT file_name FROM trades)
SELECT * FROM plan
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.file_name = plan.file_name OR s.file_name = plan.file_name || '.gz')
