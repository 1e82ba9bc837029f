-- Alerts less than 300 s apart form an incident; gt rows around it make it a real pump.
WITH r AS (SELECT DISTINCT * FROM scored_buckets),
a AS (
    SELECT *, CASE WHEN bucket_start - lag(bucket_start) OVER w < INTERVAL 300 SECONDS THEN 0 ELSE 1 END AS opens
    FROM r WHERE prediction_prob > 0.5 AND NOT isnan(prediction_prob)
    WINDOW w AS (PARTITION BY symbol, model ORDER BY bucket_start, resolution)
),
n AS (SELECT *, sum(opens) OVER (PARTITION BY symbol, model ORDER BY bucket_start, resolution) AS incident FROM a),
i AS (
    SELECT symbol, model, min(bucket_start) AS first_alert, max(bucket_start) AS last_alert, count(*) AS alerts,
        count(DISTINCT resolution) AS resolutions, max(prediction_prob) AS peak_prob
    FROM n GROUP BY symbol, model, incident
)
SELECT *, EXISTS (
    SELECT 1 FROM r WHERE r.symbol = i.symbol AND gt = 1 AND r.bucket_start BETWEEN i.first_alert - INTERVAL 300 SECONDS AND i.last_alert
) AS pump
FROM i
