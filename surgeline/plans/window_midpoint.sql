-- Logged forest probability at row n div 2 of each cursor's window.
WITH s AS (SELECT DISTINCT * FROM scored_buckets WHERE model = 'forest'),
p AS (
    SELECT c.cursor_id, s.prediction_prob,
           row_number() OVER (PARTITION BY c.cursor_id ORDER BY s.bucket_start) - 1 AS rn,
           count(*) OVER (PARTITION BY c.cursor_id) AS n
    FROM view_cursors c JOIN s ON s.symbol = c.symbol AND s.resolution = c.resolution
     AND epoch_ms(s.bucket_start) BETWEEN epoch_ms(c.cursor_time) - c.width_minutes * 30000
                                      AND epoch_ms(c.cursor_time) + c.width_minutes * 30000
)
SELECT c.cursor_id, coalesce(max(n), 0)::BIGINT AS n,
       CASE WHEN max(n) IS NULL THEN 0.0 ELSE max(prediction_prob) FILTER (WHERE rn = floor(n / 2)) END AS midpoint_prob
FROM view_cursors c LEFT JOIN p USING (cursor_id) GROUP BY c.cursor_id
