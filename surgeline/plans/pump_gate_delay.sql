-- The market gate at each of 720 polls after every registered event, from all trades of the 70 minutes before the poll.
WITH names AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '^([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.csv(\.gz)?$',
        ['coin', 'day', 'hour', 'minute', 'gz']) AS p
    FROM trades
),
ep AS (
    SELECT file_name, p.coin AS coin, strptime(p.day || ' ' || p.hour || ':' || p.minute, '%Y-%m-%d %H:%M') AS event_time,
        epoch_ms(event_time) AS at_ms
    FROM names WHERE EXISTS (
        SELECT 1 FROM pump_events e
        WHERE e.exchange = 'binance' AND e.symbol = p.coin AND e.date = p.day AND e.hour = p.hour || ':' || p.minute)
),
t AS (
    SELECT DISTINCT ON (file_name, trade_id) file_name, trade_id, "timestamp" AS ms, at_ms, side, price, price * amount AS qv
    FROM trades JOIN ep USING (file_name)
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side IN ('buy', 'sell')
),
top AS (SELECT file_name, arg_min(ms, row(-price, ms)) AS peak_ms FROM t WHERE ms >= at_ms AND ms < at_ms + 3600000 GROUP BY file_name),
polls AS (SELECT file_name, at_ms + k * 5000 AS poll_ms FROM ep CROSS JOIN (SELECT unnest(range(1, 721)) AS k)),
held AS (
    SELECT p.file_name, p.poll_ms, t.price, t.qv, t.side, t.ms,
        row_number() OVER (PARTITION BY p.file_name, p.poll_ms ORDER BY t.ms DESC, t.trade_id DESC) AS newest
    FROM polls p LEFT JOIN t ON t.file_name = p.file_name AND t.ms > p.poll_ms - 4200000 AND t.ms <= p.poll_ms
),
sums AS (
    SELECT file_name, poll_ms, count(ms) AS n, avg(price) AS mean, avg(price) FILTER (WHERE newest <= 100) AS recent,
        coalesce(sum(qv), 0) AS volume, coalesce(sum(qv) FILTER (WHERE side = 'buy'), 0) AS bought
    FROM held GROUP BY ALL
),
states AS (
    SELECT file_name, poll_ms, coalesce(poll_ms <= peak_ms, false) AS rising, peak_ms,
        CASE WHEN n = 0 THEN 'no_trades' WHEN n >= 100 AND recent < mean AND mean - recent > 1e-9 * mean THEN 'bearish'
             WHEN volume <= 0 OR bought < 0.4 * volume THEN 'low_buy_pressure' ELSE 'open' END AS state
    FROM sums LEFT JOIN top USING (file_name)
)
SELECT coin, event_time, make_timestamp(any_value(peak_ms) * 1000) AS peak_time, count(*) FILTER (WHERE rising) AS rising_polls,
    count(*) FILTER (WHERE rising AND state = 'no_trades') AS no_trades, count(*) FILTER (WHERE rising AND state = 'bearish') AS bearish,
    count(*) FILTER (WHERE rising AND state = 'low_buy_pressure') AS low_buy_pressure, count(*) FILTER (WHERE rising AND state = 'open') AS open,
    make_timestamp(min(poll_ms) FILTER (WHERE state = 'open') * 1000) AS first_open
FROM states JOIN ep USING (file_name) GROUP BY file_name, coin, event_time
