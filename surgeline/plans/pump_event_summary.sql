-- Event study of each registered episode.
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
ep0 AS (
    SELECT n.* FROM n
    WHERE n.event_time IS NOT NULL AND EXISTS (
        SELECT 1 FROM pump_events p
        WHERE p.exchange = 'binance' AND p.symbol = n.coin AND p.date = n.date_text AND p.hour = n.hour_text)
),
ep AS (SELECT *, (row_number() OVER (ORDER BY event_time, coin, file_name) - 1)::INTEGER AS pump_index FROM ep0),
u AS (
    SELECT DISTINCT ON (file_name, trade_id) file_name, trade_id, "timestamp" AS ts, side, price, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
t AS (SELECT u.*, ep.coin, ep.event_time, epoch_ms(ep.event_time) AS at_ms FROM u JOIN ep USING (file_name)),
pre AS (SELECT file_name, arg_max(price, row(ts, trade_id)) AS pre_price FROM t WHERE ts < at_ms GROUP BY file_name),
agg AS (
    SELECT file_name, coin, event_time,
           max(price) FILTER (WHERE ts >= at_ms AND ts < at_ms + 3600000) AS peak,
           coalesce(sum(qv) FILTER (WHERE ts >= at_ms - 3600000 AND ts < at_ms), 0.0) AS vb,
           coalesce(sum(qv) FILTER (WHERE ts >= at_ms AND ts < at_ms + 3600000), 0.0) AS va
    FROM t GROUP BY ALL
),
r AS (
    SELECT file_name, count(*) FILTER (WHERE n >= 2) AS rush
    FROM (SELECT file_name, ts, count(*) AS n FROM t WHERE side = 'buy' AND ts >= at_ms AND ts < at_ms + 3600000 GROUP BY ALL)
    GROUP BY file_name
)
SELECT coin, event_time, pre_price, peak AS peak_price, CASE WHEN pre_price > 0 THEN peak / pre_price - 1 END AS gain,
       vb AS volume_before, va AS volume_after, coalesce(rush, 0)::BIGINT AS rush_ms_after
FROM agg LEFT JOIN pre USING (file_name) LEFT JOIN r USING (file_name)
