WITH s AS (SELECT DISTINCT symbol, model, resolution, bucket_start, gt, coalesce(prediction_prob > 0.5, false) AS alert FROM scored_buckets),
marked AS (
    SELECT *, gt = 1 AND coalesce(lag(gt) OVER w, 0) = 0 AS starts
    FROM s WINDOW w AS (PARTITION BY symbol, model, resolution ORDER BY bucket_start)
),
events AS (
    SELECT symbol, model, resolution, bucket_start AS event_start,
        lead(bucket_start) OVER (PARTITION BY symbol, model, resolution ORDER BY bucket_start) AS next_start
    FROM marked WHERE starts
),
pumps AS (
    SELECT e.symbol, e.model, e.resolution, e.event_start, max(s.bucket_start) AS last_pump
    FROM events e JOIN s USING (symbol, model, resolution)
    WHERE s.gt = 1 AND s.bucket_start < e.event_start GROUP BY ALL
)
SELECT e.symbol, e.model, e.resolution, e.event_start,
    min(s.bucket_start) FILTER (s.alert AND s.bucket_start >= e.event_start AND (e.next_start IS NULL OR s.bucket_start < e.next_start)) AS first_alert,
    CAST(floor((epoch_us(first_alert) - epoch_us(e.event_start)) / 1000000) AS BIGINT) AS delay_seconds,
    count(*) FILTER (s.alert AND s.bucket_start < e.event_start AND (p.last_pump IS NULL OR s.bucket_start > p.last_pump)) AS false_alerts
FROM events e
JOIN s USING (symbol, model, resolution)
LEFT JOIN pumps p ON p.symbol = e.symbol AND p.model = e.model AND p.resolution = e.resolution AND p.event_start = e.event_start
GROUP BY e.symbol, e.model, e.resolution, e.event_start
