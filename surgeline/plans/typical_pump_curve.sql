-- Course of the registered pumps by minute: every episode's latest price at each minute's end, against that before the event.
WITH names AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$',
        ['coin', 'day', 'hour', 'minute', 'gz']) AS p
    FROM trades
),
ep AS (
    SELECT file_name, epoch_ms(strptime(p.day || ' ' || p.hour || ':' || p.minute, '%Y-%m-%d %H:%M')) AS at_ms
    FROM names WHERE EXISTS (
        SELECT 1 FROM pump_events e
        WHERE e.exchange = 'binance' AND e.symbol = p.coin AND e.date = p.day AND e.hour = p.hour || ':' || p.minute)
),
t AS (
    SELECT DISTINCT ON (file_name, trade_id) file_name, trade_id, "timestamp" AS ms, at_ms, side, price, price * amount AS qv
    FROM trades JOIN ep USING (file_name)
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
pre AS (SELECT file_name, any_value(at_ms) AS at_ms, arg_max(price, row(ms, trade_id)) AS price FROM t WHERE ms < at_ms GROUP BY file_name),
m AS (SELECT unnest(range(-30, 30)) AS minute),
x AS (
    SELECT m.minute, pre.file_name,
        arg_max(t.price, row(t.ms, t.trade_id)) / any_value(pre.price) - 1 AS rise,
        coalesce(sum(t.qv) FILTER (WHERE t.ms >= pre.at_ms + m.minute * 60000), 0) AS volume
    FROM pre CROSS JOIN m LEFT JOIN t ON t.file_name = pre.file_name AND t.ms < pre.at_ms + (m.minute + 1) * 60000
    WHERE pre.price > 0 GROUP BY ALL
),
r AS (
    SELECT file_name, floor((ms - at_ms) / 60000) AS minute, count(*) AS rush
    FROM (SELECT file_name, at_ms, ms FROM t WHERE side = 'buy' GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL
),
s AS (SELECT x.*, sum(volume) OVER (PARTITION BY file_name) AS total, coalesce(rush, 0) AS rush FROM x LEFT JOIN r USING (file_name, minute))
SELECT m.minute::INTEGER AS minute, count(rise) AS episodes, avg(rise) AS mean_rise, median(rise) AS median_rise,
    avg(volume / total) FILTER (WHERE total > 0) AS volume_share, avg(rush) AS rush_ms
FROM m LEFT JOIN s USING (minute) GROUP BY m.minute
