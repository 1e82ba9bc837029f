-- Accuracy and pump-class precision, recall and F1.
WITH s AS (SELECT DISTINCT * FROM scored_buckets WHERE prediction_prob IS NOT NULL),
cm AS (
    SELECT model, resolution,
           count(*) FILTER (WHERE prediction_prob > 0.5 AND gt = 1) AS tp,
           count(*) FILTER (WHERE prediction_prob > 0.5 AND gt <> 1) AS fp,
           count(*) FILTER (WHERE prediction_prob <= 0.5 AND gt <> 1) AS tn,
           count(*) FILTER (WHERE prediction_prob <= 0.5 AND gt = 1) AS fn
    FROM s GROUP BY ALL
),
bm AS (
    SELECT model, resolution,
           CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
    FROM cm
)
SELECT * FROM bm
