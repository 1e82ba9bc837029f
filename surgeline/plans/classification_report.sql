-- Per-class metrics with macro and weighted averages.
WITH s AS (SELECT DISTINCT * FROM scored_buckets WHERE prediction_prob IS NOT NULL),
cm AS (
    SELECT model, resolution,
           count(*) FILTER (WHERE prediction_prob > 0.5 AND gt = 1) AS tp,
           count(*) FILTER (WHERE prediction_prob > 0.5 AND gt <> 1) AS fp,
           count(*) FILTER (WHERE prediction_prob <= 0.5 AND gt <> 1) AS tn,
           count(*) FILTER (WHERE prediction_prob <= 0.5 AND gt = 1) AS fn
    FROM s GROUP BY ALL
),
pc AS (
    SELECT model, resolution,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
           CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f0, tn + fp AS s0,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, tp + fn AS s1
    FROM cm
)
SELECT model, resolution, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM pc
UNION ALL SELECT model, resolution, '1', p1, r1, f1, s1::BIGINT FROM pc
UNION ALL SELECT model, resolution, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM pc
UNION ALL SELECT model, resolution, 'weighted avg',
    CASE WHEN s0 + s1 > 0 THEN (p0 * s0 + p1 * s1) / (s0 + s1) ELSE 0.0 END,
    CASE WHEN s0 + s1 > 0 THEN (r0 * s0 + r1 * s1) / (s0 + s1) ELSE 0.0 END,
    CASE WHEN s0 + s1 > 0 THEN (f0 * s0 + f1 * s1) / (s0 + s1) ELSE 0.0 END, (s0 + s1)::BIGINT FROM pc
