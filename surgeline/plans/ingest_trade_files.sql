-- Typed trades, one per (file_name, trade_id), of usable rows in parsable files.
WITH n0 AS (SELECT DISTINCT file_name FROM trades),
n1 AS (
    SELECT file_name, regexp_matches(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$') AS ok,
           regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 1) AS coin,
           regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 2) AS date_text,
           regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 3) || ':' || regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 4) AS hour_text,
           try_strptime(regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 2) || ' ' || regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 3) || ':'
                        || regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$', 4), '%Y-%m-%d %H:%M') AS et
    FROM n0
),
n AS (
    SELECT file_name, CASE WHEN ok AND et IS NOT NULL THEN coin END AS coin,
           CASE WHEN ok AND et IS NOT NULL THEN et END AS event_time, date_text, hour_text
    FROM n1
),
u AS (
    SELECT DISTINCT ON (file_name, trade_id) * FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
)
SELECT u.file_name, n.coin, n.event_time, u.trade_id, u.symbol, make_timestamp(u."timestamp" * 1000) AS time,
       u.side, u.price, u.amount, u.price * u.amount AS quote_volume
FROM u JOIN n ON n.file_name = u.file_name
WHERE n.event_time IS NOT NULL
